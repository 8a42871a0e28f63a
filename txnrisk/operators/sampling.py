"""Seeded, layout-independent sampling: ranks, stratified splits, folds and rebalancing.

Randomness is a seeded 64-bit hash of the row id, so the same seed gives the
same rows on any partitioning, and ranks come from the distributed running
totals (no window over a whole class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import join_large
from txnrisk.operators.ranking import value_prefix_sums


def seeded_key(seed: int, id_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def seeded_rank(df: DataFrame, groups: Sequence[str], id_col: str, seed: int,
                out: str = "_rank", ties: Sequence[str] = ()) -> DataFrame:
    """0-based rank of each row within its group in seeded random order.

    Also adds ``<out>_n``, the group size. Hash ties (rare) are broken by id, then ``ties``.
    """
    groups = list(groups)
    keyed = df.withColumn("_h", seeded_key(seed, id_col))
    counts = keyed.groupBy(*groups, "_h").agg(F.count(F.lit(1)).alias("_c"))
    ranked = value_prefix_sums(counts, groups, "_h", ["_c"]).select(
        *groups, "_h", F.col("_c_below").alias("_below"), F.col("_c_total").alias(f"{out}_n"))
    joined = join_large(keyed, ranked, [*groups, "_h"])
    within = F.row_number().over(Window.partitionBy(*groups, "_h").orderBy(id_col, *ties)) - 1
    return joined.withColumn(out, F.col("_below") + within).drop("_h", "_below")


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def stratified_split(df: DataFrame, label: str, id_col: str, test_share: float = 0.20,
                     validation_share: float = 0.15, seed: int = 42, ids: DataFrame | None = None) -> DataFrame:
    """Adds ``split``: exactly round(test_share * n) test rows per class, then
    round(validation_share * rest) validation rows, the others train.

    Only ids and labels are ranked; the last test and validation row of each class then tell where
    any row belongs, so wide rows are not shuffled by rank. ``ids`` may name a cheaper source of
    the same ids and labels. Copies of an id are numbered, so that they are counted one by one.
    """
    copies = Window.partitionBy(id_col).orderBy(label)
    place = F.struct(seeded_key(seed, id_col).alias("h"), F.col(id_col).alias("id"), F.col("_copy").alias("copy"))
    narrow = (df if ids is None else ids).select(label, id_col).withColumn("_copy", F.row_number().over(copies))
    ranked = seeded_rank(narrow, [label], id_col, seed, ties=["_copy"])
    n = F.col("_rank_n")
    n_test = round_half_up(n * test_share)
    n_val = round_half_up((n - n_test) * validation_share)
    edges = ranked.groupBy(F.col(label).alias("_class")).agg(
        F.max(F.when(F.col("_rank") < n_test, place)).alias("_test"),
        F.max(F.when(F.col("_rank") < n_test + n_val, place)).alias("_held"))
    placed = df.withColumn("_copy", F.row_number().over(copies)).withColumn("_place", place)
    split = (F.when(F.col("_place") <= F.col("_test"), F.lit("test"))
             .when(F.col("_place") <= F.col("_held"), F.lit("validation")).otherwise(F.lit("train")))
    return placed.join(F.broadcast(edges), F.col(label) == F.col("_class")).withColumn("split", split) \
        .drop("_copy", "_place", "_class", "_test", "_held")


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Adds ``fold`` 0..k-1; within a class fold sizes differ by at most one."""
    ranked = seeded_rank(df, [label], id_col, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")) \
        .drop("_rank", "_rank_n")


def undersample(df: DataFrame, label: str, id_col: str, seed: int = 42,
                majority: int = 0, minority: int = 1) -> DataFrame:
    """All minority rows and as many randomly chosen majority rows (all if fewer)."""
    minority_n = df.where(F.col(label) == minority).agg(F.count(F.lit(1)).alias("_m"))
    major = seeded_rank(df.where(F.col(label) == majority), [], id_col, seed)
    from txnrisk.operators.common import attach_totals
    kept_major = attach_totals(major, minority_n).where(F.col("_rank") < F.col("_m")) \
        .drop("_rank", "_rank_n", "_m")
    return df.where(F.col(label) == minority).unionByName(kept_major)


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = 42,
                condition: Column | str | None = None) -> DataFrame:
    """Exactly min(n, rows) rows in seeded random order; a larger n gives a superset.

    Rows whose seeded rank is below n are kept, so no size of sample is gathered in one task.
    """
    rows = df.where(condition) if condition is not None else df
    ranked = seeded_rank(rows, [], id_col, seed)
    return ranked.where(F.col("_rank") < n).drop("_rank", "_rank_n")


def uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
