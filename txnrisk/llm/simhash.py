"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import store
from txnrisk.llm.components import connected_components

SEED = 42
GROUP_ROWS = 1 << 18  # most members of a block compared in one task with as many others


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    parts = (map(b" ".join, zip(*(words[k:] for k in range(shingle))))
             if len(words) >= shingle else [b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every whole text; a null text has no words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def block_keys(value: str, max_distance: int, blocks: int) -> F.Column:
    """One key per choice of blocks that can all be equal in two close fingerprints.

    ``max_distance`` differing bits touch at most as many of the blocks, so every close
    pair agrees on at least ``blocks - max_distance`` of them.
    """
    edges = np.linspace(0, 64, blocks + 1).round().astype(int).tolist()
    keys = []
    for number, kept in enumerate(combinations(range(blocks), blocks - max_distance)):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in kept)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).alias("n"), F.col(value).bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def linked_pairs(members: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect all members within ``max_distance`` bits, without listing all pairs.

    Walks each cluster: a member is compared only with those not reached yet, so dense
    clusters cost little more than one comparison per member.
    """
    rest = members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near]
                yield np.full(len(found), one), found
                frontier.extend(found)
                rest = rest[~near]


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3,
                    blocks: int = 5) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Copies are folded into
    one fingerprint first. Fingerprints are joined on pigeonhole block keys, and inside a
    key only as many verified links are emitted as connect its members. A very full key is
    cut into parts that are compared pair by pair, so no link is lost and no task holds an
    unbounded group. More ``blocks`` give longer keys for larger corpora and the same result.

    Null and empty texts have fingerprint 0 and are linked like any other. A null doc_id
    keeps its row and never names a component unless all its members are null.
    """
    prints = store(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    keyed = distinct.select("fingerprint", F.explode(block_keys("fingerprint", max_distance, blocks)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    groups = (keyed.join(shared, "key")
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                      "fingerprint")
              .repartition("part").sortWithinPartitions("part"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_part, held = None, np.empty(0, np.uint64)

        def edges(members: list[np.ndarray]) -> pa.RecordBatch:
            found = [pair for m in members for pair in linked_pairs(m, max_distance)]
            ends = [np.concatenate([f[k] for f in found] or [np.empty(0, np.uint64)]).astype(np.uint64)
                    .view(np.int64) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

        for batch in batches:
            part, value = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(part)) + 1
            pieces = np.split(value, cuts)
            if held_part is not None and part[0] == held_part:
                pieces[0] = np.concatenate([held, pieces[0]])
            elif held_part is not None:
                pieces.insert(0, held)
            held_part, held = part[-1], pieces.pop()
            yield edges(pieces)
        yield edges([held])

    roots = connected_components(groups.mapInArrow(link, "a long, b long"))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
