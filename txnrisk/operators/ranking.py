"""Distributed running totals over ordered values, per group.

Exact ROC areas, precision-recall curves, rank tests and empirical CDFs all
need, for each distinct value, the totals of all smaller values. A window
ordered by value over a whole group would put the group in one task. Instead:

1. rows are first reduced to one row per (group, distinct value);
2. approximate quantiles of the distinct values give each group ``n_buckets``
   range buckets of similar size;
3. a window inside each (group, bucket) gives local running totals;
4. running totals of whole buckets (a table of groups x buckets) are added
   back as offsets.

The bucket bounds and totals are tables of a few rows per group. They are copied to
the rows, so that rows are never shuffled by group. So the largest task holds about 1/n_buckets of one group's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def value_prefix_sums(counts: DataFrame, groups: Sequence[str], value: str,
                      measures: Sequence[str], n_buckets: int = DEFAULT_BUCKETS,
                      with_next: bool = False) -> DataFrame:
    """Running totals of ``measures`` over strictly smaller ``value`` within each group.

    ``counts`` holds one row per (groups, value). The result keeps its columns and
    adds ``<m>_below`` (sum over smaller values in the group) and ``<m>_total``
    (sum over the group) for every measure; with ``with_next`` also
    ``next_value``, the next larger value of the group (null for the largest).
    """
    groups = list(groups)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = counts.groupBy(*groups).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), 1000)
         .alias("_cuts"))
    keyed = counts.join(F.broadcast(cuts), groups, "left") if groups else _join_global(counts, cuts)
    bucket = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value)))
    keyed = keyed.withColumn("_bucket", bucket).drop("_cuts")

    per_bucket = keyed.groupBy(*groups, "_bucket").agg(
        *[F.sum(m).alias(f"_bsum_{m}") for m in measures], F.min(value).alias("_bmin"))
    bucket_order = Window.partitionBy(*groups).orderBy("_bucket")
    offsets = per_bucket.select(
        *groups, "_bucket", F.lead("_bmin").over(bucket_order).alias("_next_bucket_min"),
        *[F.coalesce(F.sum(f"_bsum_{m}").over(
            bucket_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_bsum_{m}").over(Window.partitionBy(*groups)).alias(f"{m}_total")
          for m in measures],
    )
    local = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    nxt = [F.lead(value).over(Window.partitionBy(*groups, "_bucket").orderBy(value))
           .alias("_loc_next")] if with_next else []
    within = keyed.select(
        "*", *[F.coalesce(F.sum(m).over(local), F.lit(0)).alias(f"_loc_{m}") for m in measures],
        *nxt)
    joined = within.join(F.broadcast(offsets), [*groups, "_bucket"], "left")
    extra = [F.coalesce(F.col("_loc_next"), F.col("_next_bucket_min")).alias("next_value")] \
        if with_next else []
    return joined.select(
        *[c for c in counts.columns],
        *[(F.col(f"_off_{m}") + F.col(f"_loc_{m}")).alias(f"{m}_below") for m in measures],
        *[F.col(f"{m}_total") for m in measures],
        *extra,
    )


def _join_global(counts: DataFrame, cuts: DataFrame) -> DataFrame:
    from txnrisk.operators.common import attach_totals
    return attach_totals(counts, cuts)


def label_counts(df: DataFrame, groups: Sequence[str], value: str, label: str) -> DataFrame:
    """One row per (groups, value) with positive and negative label counts."""
    y = F.col(label)
    return df.groupBy(*groups, value).agg(
        F.count(F.when(y == 1, 1)).alias("pos"),
        F.count(F.when(y == 0, 1)).alias("neg"),
    )


def exact_auc(df: DataFrame, groups: Sequence[str], value: str, label: str,
              n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC area per group, ties counting one half (Mann-Whitney form).

    Returns groups, n, positives, auc (null when a group has one class).
    """
    counts = label_counts(df, groups, value, label)
    ranked = value_prefix_sums(counts, groups, value, ["pos", "neg"], n_buckets)
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)
    per_group = ranked.groupBy(*groups).agg(
        F.sum(wins).alias("_wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("_neg"),
    )
    pairs = F.col("positives").cast("double") * F.col("_neg")
    return per_group.select(
        *groups,
        (F.col("positives") + F.col("_neg")).alias("n"),
        F.col("positives"),
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
    )
