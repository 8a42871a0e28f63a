"""Packing of token pieces into fixed-length sequences with little waste.

Lengths are whole numbers up to the capacity, so the packing problem is fully described by
how many pieces there are of each length. The driver packs that histogram (at most
``capacity`` rows, whatever the corpus size) into bin patterns with repeat counts, and the
pieces then look up their own place by their rank among pieces of the same length. The
result is the packing of the whole corpus at once, not of one partition at a time.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnrisk.llm.common import store


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns (number of equal bins, [(length, copies), ...]) that hold every piece.

    Pieces above a third of the capacity fit at most twice into a bin, so they are matched
    greedily: the longest left goes with the longest other that still fits. Shorter pieces,
    longest first, then go into the tightest gap that takes them; equal bins are handled
    together, so the work depends on the number of lengths, not of pieces.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("lengths must lie between 1 and the capacity")
    bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    gaps: list[int] = []  # room left, ascending, of the patterns in bins

    def keep(room: int, n: int, items: list[tuple[int, int]]) -> None:
        if room not in bins:
            bisect.insort(gaps, room)
            bins[room] = []
        bins[room].append((n, items))

    left = {length: n for length, n in counts.items() if n and 3 * length > capacity}
    lengths = sorted(left)
    while lengths:
        top = lengths[-1]
        at = bisect.bisect_right(lengths, capacity - top) - 1
        if at < 0:
            keep(capacity - top, left[top], [(top, 1)])
            lengths.pop()
            continue
        mate = lengths[at]
        if mate == top:
            pairs = left[top] // 2
            if pairs:
                keep(capacity - 2 * top, pairs, [(top, 2)])
            left[top] -= 2 * pairs
            if left[top]:  # one without a twin: the next shorter piece, if any, fits too
                other = lengths[at - 1] if at else None
                if other:
                    keep(capacity - top - other, 1, [(top, 1), (other, 1)])
                    left[other] -= 1
                    if not left[other]:
                        lengths.remove(other)
                else:
                    keep(capacity - top, 1, [(top, 1)])
            lengths.remove(top)
            continue
        pairs = min(left[top], left[mate])
        keep(capacity - top - mate, pairs, [(top, 1), (mate, 1)])
        for length in (top, mate):
            left[length] -= pairs
            if not left[length]:
                lengths.remove(length)
    for length in sorted((k for k, n in counts.items() if n and 3 * k <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                keep(capacity, -(-n // (capacity // length)), [])
                continue
            room = gaps[at]
            same, items = bins[room].pop()
            if not bins[room]:
                del bins[room]
                gaps.pop(at)
            each = room // length
            full = min(same, n // each)
            if full:
                keep(room - each * length, full, items + [(length, each)])
                n -= full * each
                same -= full
            if same and n:  # fewer left than one more bin takes
                keep(room - n * length, 1, items + [(length, n)])
                same, n = same - 1, 0
            if same:
                keep(room, same, items)
    return [(n, items) for held in bins.values() for n, items in held if items]


def place_runs(patterns: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, offset, copies per sequence)."""
    given: dict[int, int] = {}
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    first = 0
    for n, items in patterns:
        offset = 0
        for length, copies in items:
            rank = given.get(length, 0)
            runs.setdefault(length, []).append((rank, first, offset, copies))
            given[length] = rank + n * copies
            offset += length * copies
        first += n
    return {length: np.array(rows, np.int64) for length, rows in runs.items()}


def find_places(runs: dict[int, np.ndarray], lengths: np.ndarray,
                ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given their rank among pieces of equal length."""
    sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        rows = runs[length]
        row = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1]
        nth = ranks[own] - row[:, 0]
        sequence[own] = row[:, 1] + nth // row[:, 3]
        offset[own] = row[:, 2] + nth % row[:, 3] * length
    return sequence, offset


def cut_pieces(texts: DataFrame, capacity: int) -> DataFrame:
    """Cut (doc_id, ids binary) into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids); only longer texts are cut, the last piece
    may be shorter, and a text without any id gives no piece.
    """
    size = F.length("ids") / 4
    last = F.ceil(size / capacity).cast("int") - 1
    return (texts.where(F.length("ids") > 0)
            .withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("ids", F.expr(f"substring(ids, cast(4 * start + 1 as int), {4 * capacity})"))
            .select("doc_id", "piece", "start",
                    (F.length("ids") / 4).cast("long").alias("length"), "ids"))


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences have no gaps inside.

    All other columns of the input are kept, so a caller may carry the ids themselves or only
    a digest; input columns named ``sequence_id`` or ``offset`` are replaced. Ranks need no sort or shuffle of the pieces: each written part numbers its own
    pieces per length, and the totals per part and length are summed up in front of it. An
    empty table gives an empty result; null lengths raise an error.
    """
    spark = pieces.sparkSession
    names = [n for n in pieces.columns if n not in ("sequence_id", "offset")]
    numbered = pieces.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"),
                             F.col(f"`{length_col}`").cast("long").alias("size"))
    frozen = store(numbered.withColumn("part", F.spark_partition_id())
                   .withColumn("nth", F.monotonically_increasing_id()), "pieces")
    totals = frozen.groupBy("size", "part").agg(F.count("*").alias("n"))
    histogram = {row["size"]: row["n"] for row in
                 totals.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(place_runs(plan_bins(histogram, capacity)))
    before = totals.select("size", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    ranked = (frozen.withColumn("rank", F.row_number().over(
        Window.partitionBy("part", "size").orderBy("nth")) - 1)
        .join(before, ["size", "part"])
        .select("row", "size", (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = find_places(runs.value, batch.column(1).to_numpy(),
                                           batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])

    schema = StructType([ranked.schema["row"], StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return (ranked.mapInArrow(place, schema)
            .select("row.*", "sequence_id", "offset"))
