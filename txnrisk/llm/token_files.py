"""Compressed token-id files: range asymmetric numeral coding with one shared table.

A file holds the token ids of many texts in id order, cut into independent blocks. Each
block is coded by ``LANES`` interleaved coder states that share one static frequency table,
counted over the whole corpus, so a block is decoded with vector operations and any block
can be decoded without the others. Every block carries its own checkpoint (first token
position, number of tokens, document lengths) and a checksum of the decoded ids.

Blocks are rows of a Parquet folder: any file system that Spark writes to will do, the
column statistics of the checkpoints let a reader skip to the blocks it needs, and a lost
task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import store
from txnrisk.llm.tokens import encode_texts, load_tokenizer

SCALE_BITS = 20          # frequencies sum to 2**20; rare ids still get one slot each
LANES = 512              # coder states interleaved in one block
BLOCK_TOKENS = 1 << 18   # a block closes once it holds this many tokens
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63) and shed 32-bit words


class FrequencyTable:
    """Static frequencies of ids 0..n-1, each at least 1, summing to 2**SCALE_BITS."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        if len(counts) > total // 2:
            raise ValueError("vocabulary too large for the frequency scale")
        weights = counts.astype(np.float64) + 0.5
        spare = total - len(counts)
        freq = 1 + np.floor(weights / weights.sum() * spare).astype(np.int64)
        freq[int(np.argmax(freq))] += total - int(freq.sum())
        self.freq = freq.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Code one block: final states first, then the shed words in decoding order."""
    n = len(ids)
    rows = -(-n // LANES)
    state = np.full(LANES, LOW, np.uint64)
    words: list[np.ndarray] = []
    # With q = x // f, the new state q * 2**SCALE_BITS + x % f + start is x + q * spare + start.
    freq, start = table.freq[ids], table.start[ids]
    spare, limit = np.uint64(1 << SCALE_BITS) - freq, freq << np.uint64(63 - SCALE_BITS)
    for row in range(rows - 1, -1, -1):
        a, b = row * LANES, min(n, (row + 1) * LANES)
        x = state[:b - a]
        full = np.flatnonzero(x >= limit[a:b])
        if len(full):
            shed = x[full]
            words.append(shed.astype("<u4"))  # the low half
            x[full] = shed >> np.uint64(32)
        more = x // freq[a:b]
        more *= spare[a:b]
        x += more
        x += start[a:b]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(payload: bytes, n: int, table: FrequencyTable) -> np.ndarray:
    """The ``n`` ids of a block."""
    state = np.frombuffer(payload, "<u8", LANES).copy()
    words = np.frombuffer(payload, "<u4", offset=8 * LANES)
    out = np.empty(n, np.uint32)
    mask, at = np.uint64((1 << SCALE_BITS) - 1), 0
    for a in range(0, n, LANES):
        b = min(n, a + LANES)
        x = state[:b - a]
        slot = x & mask
        ids = table.symbol[slot.astype(np.int64)]
        out[a:b] = ids
        x = table.freq[ids] * (x >> np.uint64(SCALE_BITS)) + slot - table.start[ids]
        low = np.flatnonzero(x < LOW)
        if len(low):
            x[low] = (x[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
        state[:b - a] = x
    return out


def count_ids(texts: DataFrame, size: int) -> np.ndarray:
    """How often each id below ``size`` occurs in the whole corpus.

    Every task sums its own rows first, so at most ``size`` rows per task are shuffled and
    ``size`` rows (the vocabulary, a fixed bound) reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            total += np.bincount(ids, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])],
                                         ["id", "n"])

    rows = (texts.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


BLOCK_SCHEMA = ("part int, block long, first_doc long, last_doc long, n_tokens long, "
                "doc_ids binary, doc_lengths binary, ids_crc32 long, payload binary")
NULL_DOC = -2**63  # stands for a null id inside a block, and sorts first as nulls do


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode (doc_id, text) with a tokenizer and write the ids in ascending doc_id order.

    Texts are range-partitioned by id once, encoded, and stored; the stored ids are counted
    for the shared frequency table and then coded block by block without another shuffle.
    Blocks close between documents. A null text counts as empty and still has its end id; a
    null id sorts first; rows with equal ids stand next to each other. An empty table gives
    files without blocks.
    """
    spark = docs.sparkSession
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    texts = store(encode_texts(ordered, tokenizer_path, end_id)
                  .withColumn("part", F.spark_partition_id()), "token-ids")
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = load_tokenizer(file.read()).get_vocab_size()
    counts = count_ids(texts, vocabulary)
    spark.createDataFrame([(bytearray(counts.astype("<i8").tobytes()),)], "counts binary") \
        .coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(counts)

    def block(part: int, number: int, docs: list[tuple[int | None, bytes]],
              table: FrequencyTable) -> pa.RecordBatch:
        raw = b"".join(ids for _, ids in docs)
        keys = np.array([NULL_DOC if d is None else d for d, _ in docs], "<i8")
        lengths = np.array([len(ids) // 4 for _, ids in docs], "<i8")
        values = (part, number, int(keys[0]), int(keys[-1]), len(raw) // 4, keys.tobytes(),
                  lengths.tobytes(), zlib.crc32(raw),
                  encode_block(np.frombuffer(raw, "<u4"), table))
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                 pa.binary(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                          [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        table = FrequencyTable(shared.value)
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[int | None, bytes]] = []
        size, current = 0, None
        for batch in batches:
            for doc, ids, part in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if held and (part != current or size >= BLOCK_TOKENS):
                    yield block(current, number, held, table)
                    held, size, number = [], 0, number + 1
                current = part
                held.append((doc, ids))
                size += len(ids) // 4
        if held:
            yield block(current, number, held, table)

    (texts.select("doc_id", "ids", "part").mapInArrow(encode, BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: (doc_id, start, n_tokens, ids binary), ``start`` counting the ids
    of all documents before this one.

    A block whose decoded ids don't match its checksum raises an error. Only checkpoint
    columns are read to place the blocks: totals per written part are summed first, so the
    running sum sees one row per part, and blocks are then summed within their part.
    """
    counts = np.frombuffer(bytes(spark.read.parquet(f"{path}/table").first()[0]), "<i8")
    shared = spark.sparkContext.broadcast(counts)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .withColumn("part_start", F.sum("n").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))))
    starts = (blocks.select("part", "block", "first_doc", "last_doc", "n_tokens")
              .withColumn("before", F.sum("n_tokens").over(
                  Window.partitionBy("part").orderBy("first_doc", "last_doc", "block")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .join(parts, "part")
              .select("block", (F.coalesce("before", F.lit(0)) +
                                        F.coalesce("part_start", F.lit(0))).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                raw = decode_block(row["payload"], row["n_tokens"], table).tobytes()
                if zlib.crc32(raw) != row["ids_crc32"]:
                    raise ValueError(f"damaged block {row['block']} of part {row['part']}")
                keys = np.frombuffer(row["doc_ids"], "<i8")
                lengths = np.frombuffer(row["doc_lengths"], "<i8")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NULL_DOC), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths),
                     pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.drop("first_doc", "last_doc").join(starts, "block")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
