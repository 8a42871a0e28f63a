"""Removal of byte strings that already occur in an earlier document.

Equal 50-byte windows hold equal smallest gram hashes, so windows are dealt out by that hash
and equal ones always meet in one task, however many documents there are. Runs of windows
with one hash form a segment. Segments that are equal as a whole are settled by their
content hash; the others that share a gram are compared byte by byte: each shard of them
gets its Burrows-Wheeler transform, and the transforms are merged by refining how they
interleave. Blocks that are still together after 50 characters are the repeated strings.
A gram with more segments than one merge can hold, as at the edge of a passage that many
documents share, has its windows dealt out once more, by their own 50 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import store
from txnrisk.llm.words import powers, mixed, text_groups

LENGTH = 50
GRAM = 24
SHARD_BYTES = 1 << 17
MERGE_BYTES = 1 << 20  # segments compared at once, and the most that one gram may add
HELD_ROWS = 1 << 22  # segments a task gathers before it settles what it can
LAST = 2**63 - 1  # stands for a null id: after all others
ROW = np.dtype([("key", "<u8"), ("hash", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u4")])


def segments(texts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """Runs of 50-byte windows with one smallest gram hash; ``size`` counts their bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(lengths) - lengths
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return np.empty(0, ROW)
    up, down = powers(len(data) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    low = mixed((total[GRAM:] - total[:-GRAM]) * down[:len(data) - GRAM + 1])
    reach, width = 1, LENGTH - GRAM + 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    inside = np.zeros(windows + 1, np.int8)  # windows that don't cross documents
    long = lengths >= LENGTH
    np.add.at(inside, begin[long], 1)
    np.add.at(inside, begin[long] + lengths[long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    fresh = np.ones(windows, bool)
    fresh[1:] = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])
    fresh[begin[begin < windows]] = True
    first = np.flatnonzero(fresh)
    end = np.append(first[1:], windows) + LENGTH - 1
    first, end = first[inside[first]], end[inside[first]]
    owner = np.searchsorted(begin, first, "right") - 1
    rows = np.empty(len(first), ROW)
    rows["key"], rows["doc"] = low[first], docs[owner]
    rows["hash"] = mixed((total[end] - total[first]) * down[first])
    rows["start"], rows["size"] = first - begin[owner], end - first
    return rows


def blobs(rows: np.ndarray, buckets: int, kind: int) -> Iterator[tuple[int, int, bytes]]:
    """Rows of one kind, packed by bucket of their key."""
    bucket = (rows["key"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b, (low, high) in enumerate(zip(cut, cut[1:])):
        if high > low:
            part = rows[order[low:high]]
            yield b, kind, b"".join(part[name].tobytes() for name in ROW.names)


def unpack(blob: bytes) -> np.ndarray:
    rows = np.empty(len(blob) // ROW.itemsize, ROW)
    at = 0
    for name in ROW.names:
        size = len(rows) * ROW[name].itemsize
        rows[name] = np.frombuffer(blob[at:at + size], ROW[name])
        at += size
    return rows


def first_of_each(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by key, content and document, and which stand first for their content."""
    rows = rows[np.argsort(rows["key"])]
    again = rows["key"][1:] == rows["key"][:-1]
    several = np.flatnonzero(np.append(again, False) | np.append(False, again)[:len(rows)]) if len(rows) else []
    some = rows[several]  # most keys have one row, and need no further order
    rows[several] = some[np.lexsort((some["start"], some["doc"], some["size"], some["hash"], some["key"]))]
    first = np.ones(len(rows), bool)
    first[1:] = ((rows["key"][1:] != rows["key"][:-1]) | (rows["hash"][1:] != rows["hash"][:-1])
                 | (rows["size"][1:] != rows["size"][:-1]))
    return rows, first


def later_copies(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which rows repeat the content of a smaller document."""
    lead = np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
    return rows["doc"] > rows["doc"][lead]


def shared_keys(rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows, sorted by key, share their key with another document, and which of these
    have a key with more than ``most`` bytes."""
    begin = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1])[:len(rows)])
    several = np.minimum.reduceat(rows["doc"], begin) < np.maximum.reduceat(rows["doc"], begin)
    crowded = several & (np.add.reduceat(rows["size"].astype(np.int64), begin) > most)
    counts = np.diff(np.append(begin, len(rows)))
    return np.repeat(several, counts), np.repeat(crowded, counts)


def batch_of(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def stable_order(signs: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit values, two bytes at a time, which numpy sorts by counting."""
    order = np.argsort(signs.astype(np.uint16), kind="stable")
    for bits in (16, 32, 48):
        part = (signs >> np.uint64(bits)).astype(np.uint16)
        order = order.take(np.argsort(part.take(order), kind="stable"))
    return order


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order by the first 50 characters, and the eight characters before each suffix.

    The latter are a Burrows-Wheeler transform that keeps eight characters instead of one,
    so that merging takes seven rounds instead of fifty. The text is read as a circle.
    """
    ring = np.concatenate([text[-8:], text]).astype(np.uint64) if len(text) >= 8 else \
        np.resize(text, len(text) + 8).astype(np.uint64)
    before = np.zeros(len(text), np.uint64)
    for k in range(8):
        before = (before << np.uint64(8)) | ring[k:k + len(text)]
    order = np.arange(len(text))
    for step in (2, 8, 8, 8, 8, 8, 8):
        sign = before.take(order)
        order = order.take(np.argsort(sign.astype(np.uint16), kind="stable") if step == 2 else stable_order(sign))
        order = (order - step) % len(text)
    return order, before[order]


def merge(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards, given only their transforms.

    Returns, in merged order, each suffix's place in the concatenated shards and the number
    of its block; suffixes of a block agree on 50 characters. A round sorts by the
    characters before each suffix, stably, which extends the sorted prefix by as many: who
    was in order stays in order behind equal characters. Common prefixes end where a round
    parts a block.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s in shards])
    signs, block = np.concatenate(shards), np.zeros(len(source), np.int64)
    for step in (2, 8, 8, 8, 8, 8, 8):
        place = np.empty(len(source), np.int64)
        place[np.argsort(source, kind="stable")] = np.arange(len(source))
        sign = signs[place]
        sign = (sign & np.uint64(0xFFFF)).astype(np.uint16) if step == 2 else sign
        order = np.argsort(sign, kind="stable") if step == 2 else stable_order(sign)
        source, block, sign = source[order], block[order], sign[order]
        parted = np.ones(len(source), bool)
        parted[1:] = (sign[1:] != sign[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(parted)
    place = np.empty(len(source), np.int64)
    place[np.argsort(source, kind="stable")] = np.arange(len(source))
    return place, block


def repeated_windows(pieces: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Runs (doc, start, size in bytes) of windows that occur in a smaller document.

    ``pieces`` holds (doc, start, bytes) of segments, cut into shards of bounded size."""
    shards, docs, starts, valid, held, size = [], [], [], [], [], 0
    suffixes = []
    for n, piece in enumerate(pieces):
        held.append(piece)
        size += len(piece[2])
        if size >= SHARD_BYTES or n == len(pieces) - 1:
            order, signs = transform(np.frombuffer(b"".join(p[2] for p in held), np.uint8))
            lengths = np.array([len(p[2]) for p in held])
            within = np.arange(size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            shards.append(signs)
            docs.append(np.repeat(np.array([p[0] for p in held], np.int64), lengths)[order])
            starts.append((np.repeat(np.array([p[1] for p in held], np.int64), lengths) + within)[order])
            valid.append((within + LENGTH <= np.repeat(lengths, lengths))[order])
            held, size = [], 0
    if not shards:
        return []
    place, block = merge(shards)
    doc, start, valid = (np.concatenate(c)[place] for c in (docs, starts, valid))
    doc, start, block = doc[valid], start[valid], block[valid]
    if not len(doc):
        return []
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    doc, start = doc[doc > least], start[doc > least]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    fresh = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)])
    ends = np.append(fresh[1:], len(doc)) - 1
    return list(zip(doc[fresh].tolist(), start[fresh].tolist(),
                    (start[ends] - start[fresh] + LENGTH).tolist())) if len(doc) else []


def in_order(texts: DataFrame) -> DataFrame:
    """Add ``doc``, a number of its own for every row, in the order of ids: the id itself where it is
    unique, else the row's place in the sorted table, which is stored for that."""
    ids = texts.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if ids[0] == ids[1]:
        return texts.withColumn("doc", F.col("doc_id"))
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    return store(texts.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("doc", F.monotonically_increasing_id()), "ordered")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept binary) for every row of (doc_id, text).

    A byte goes if a 50-byte string covering it also starts in a document with a smaller
    id. Strings are judged on the input and never cross documents. Copies inside one batch
    are settled there, so a passage that a large part of the corpus shares reaches its task
    only once per batch. A null text counts as empty. Rows without an id come last, and rows that
    share an id, or have none, follow each other by a hash of their text, so of copies one stays whole.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = in_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    binary, big = pa.binary(), pa.int64()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in text_groups(batches, 1, 2 << 20):
            rows, first = first_of_each(segments(group, batch.column(0).to_numpy()))
            copies = later_copies(rows, first)
            yield batch_of([*blobs(rows[~copies], buckets, 0), *blobs(rows[copies], buckets, 1)],
                           ["bucket", "kind", "rows"], [big, pa.int32(), binary])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, most = [], 0, HELD_ROWS
        crowded = np.empty(0, np.uint64)

        def runs(rows: np.ndarray, kind: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(rows["doc"]), pa.array(np.full(len(rows), kind, np.int32)),
                 pa.array(rows["key"].view(np.int64)), pa.array(rows["start"].astype(np.int32)),
                 pa.array(rows["size"].astype(np.int32))], ["doc", "kind", "key", "start", "size"])

        def sort_out() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Copies of a smaller document, rows of crowded keys, and all others."""
            rows, first = first_of_each(np.concatenate(held))
            copies = later_copies(rows, first)
            later, rows = rows[copies], rows[~copies]
            many = shared_keys(rows, MERGE_BYTES)[1]
            return later, rows[many], rows[~many]

        for batch in batches:
            for kind, blob in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rows = unpack(blob)
                if kind:
                    yield runs(rows, 1)
                    continue
                if len(crowded):
                    known = np.isin(rows["key"], crowded)
                    yield runs(rows[known], 2)
                    rows = rows[~known]
                held.append(rows)
                count += len(rows)
                if count >= most:
                    later, many, rows = sort_out()
                    yield runs(later, 1)
                    yield runs(many, 2)
                    crowded = np.union1d(crowded, many["key"])
                    held, count, most = [rows], len(rows), max(most, 2 * len(rows))
        if held:
            later, many, rows = sort_out()
            yield runs(later, 1)
            yield runs(many, 2)
            yield runs(rows[shared_keys(rows, MERGE_BYTES)[0]], 0)

    found = store(texts.select("doc", "text").mapInArrow(deal, "bucket long, kind int, rows binary")
                  .repartition("bucket").select("bucket", "kind", "rows")
                  .mapInArrow(settle, "doc long, kind int, key long, start int, size int"), "segments")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                out += [(w["key"], doc, w["start"], raw[w["start"]:w["start"] + w["size"]]) for w in wanted]
            yield batch_of(out, ["key", "doc", "start", "piece"], [big, big, pa.int32(), binary])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            """Windows without their bytes where a smaller document among these rows has them too."""
            least: dict[bytes, int] = {}
            for doc, _, window in rows:
                if doc <= least.get(window, doc):
                    least[window] = doc
            return batch_of([(doc, start, None if doc > least[window] else window) for doc, start, window in rows],
                            ["doc", "start", "window"], [big, pa.int32(), binary])

        out = []
        for batch in batches:
            for _, doc, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                out += [(doc, start + k, piece[k:k + LENGTH]) for k in range(len(piece) - LENGTH + 1)]
                if len(out) >= SHARD_BYTES:
                    yield settled(out)
                    out = []
        yield settled(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            return batch_of(repeated_windows(pieces), ["doc", "start", "size"], [big, pa.int32(), pa.int32()])

        held, size, last = [], 0, None
        for batch in batches:
            for key, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= MERGE_BYTES and key != last:
                    yield runs(held)
                    held, size = [], 0
                held.append(piece)
                size += len(piece[2])
                last = key
        yield runs(held)

    def pieces(kind: int) -> DataFrame:
        wanted = (found.where(F.col("kind") == kind).groupBy("doc")
                  .agg(F.collect_list(F.struct("key", "start", "size")).alias("wanted")))
        return (texts.select("doc", "text").join(wanted, "doc").select("doc", "text", "wanted")
                .mapInArrow(cut, "key long, doc long, start int, piece binary"))

    shared = (pieces(0).repartition("key").sortWithinPartitions("key")
              .mapInArrow(compare, "doc long, start int, size int"))
    if not found.where("kind = 2").isEmpty():
        # A window that many documents share is settled among thousands of rows at a time first,
        # so the task it then meets in sees only the smallest document of each lot.
        dealt = store(pieces(2).mapInArrow(windows, "doc long, start int, window binary"), "windows")
        least = F.min("doc").over(Window.partitionBy("window"))
        others = dealt.where("window is not null").withColumn("least", least).where("doc > least").drop("least")
        shared = shared.union(dealt.where("window is null").union(others)
                              .select("doc", "start", F.lit(LENGTH).alias("size")))
    spans = (found.where("kind = 1").select("doc", "start", "size").union(shared)
             .groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                raw, at, removed, runs, kept = text.encode(), 0, 0, 0, []
                last = -1  # end of the removed run before
                for start, size in sorted((s["start"], s["size"]) for s in spans or []):
                    if start > last:
                        runs += 1
                        kept.append(raw[at:start])
                    last = max(last, start + size)
                    at = last
                kept.append(raw[at:])
                left = b"".join(kept)
                out.append((doc, len(raw), len(raw) - len(left), runs, left))
            yield batch_of(out, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], [big] * 4 + [binary])

    return (texts.join(spans, "doc", "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
