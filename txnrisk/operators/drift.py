"""Distribution drift between a baseline and a current table, per column.

Both tables are unpivoted and reduced to counts per (column, value), so every
distance and test works from one narrow table; running CDFs come from the
distributed ranked totals, never from a sort of a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.stats import chi2_sf, kolmogorov_sf
from txnrisk.operators.common import safe_ratio
from txnrisk.operators.ranking import value_prefix_sums

DISTANCE_THRESHOLD = 0.1
TEST_THRESHOLD = 0.05
FEW_VALUES = 5
STABILITY_BINS = 10
LEAST_SHARE = 0.0001  # of a bin without values


def drift_counts(base: DataFrame, current: DataFrame, columns: Sequence[str],
                 materialise: bool = True) -> tuple[DataFrame, DataFrame]:
    """(counts per column and value of both sides, per-column totals and baseline spread).

    Nulls are dropped per column. With ``materialise`` the counts are written once
    under the checkpoint folder, since several branches read them.
    """
    def stack(df, src):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in columns])).alias("_v")).select("_v.*", F.lit(src).alias("src")).where(
            F.col("value").isNotNull())

    long = stack(base, "b").unionByName(stack(current, "c"))
    counts = long.groupBy("feature", "value").agg(
        F.count(F.when(F.col("src") == "b", 1)).alias("nb"),
        F.count(F.when(F.col("src") == "c", 1)).alias("nc"))
    if materialise:
        counts = counts.checkpoint()
    per = counts.groupBy("feature").agg(
        F.sum("nb").alias("_tb"), F.sum("nc").alias("_tc"),
        F.count(F.when(F.col("nb") > 0, 1)).alias("b_distinct"))
    # Population deviation of the baseline from the weighted value counts (two passes).
    mean = counts.groupBy("feature").agg(
        (F.sum(F.col("nb") * F.col("value")) / F.sum("nb")).alias("_mean"))
    std = counts.join(mean, "feature").groupBy("feature").agg(
        F.sqrt(F.sum(F.col("nb") * F.pow(F.col("value") - F.col("_mean"), 2)) / F.sum("nb"))
        .alias("b_std"))
    return counts, per.join(std, "feature", "left")


def drift_distances(counts: DataFrame, per: DataFrame,
                    threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
    """Normed Wasserstein distance, or Jensen-Shannon distance for at most five baseline values."""
    ranked = value_prefix_sums(counts, ["feature"], "value", ["nb", "nc"], with_next=True)
    ranked = ranked.join(per, "feature")
    cdf_b = (F.col("nb_below") + F.col("nb")) / F.col("_tb")
    cdf_c = (F.col("nc_below") + F.col("nc")) / F.col("_tc")
    gap = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))
    pb = F.col("nb") / F.col("_tb")
    pc = F.col("nc") / F.col("_tc")
    m = (pb + pc) / 2

    def kl(p):
        return F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))

    agg = ranked.groupBy("feature").agg(
        F.sum(F.abs(cdf_b - cdf_c) * gap).alias("_w1"),
        F.sum(0.5 * kl(pb) + 0.5 * kl(pc)).alias("_js"),
        F.first("b_distinct").alias("b_distinct"), F.first("b_std").alias("b_std"),
        F.first("_tc").alias("_tc"), F.first("_tb").alias("_tb"))
    wasser = F.col("b_distinct") > FEW_VALUES
    value = F.when(wasser, F.col("_w1") / F.greatest(F.col("b_std"), F.lit(0.001))).otherwise(
        F.sqrt(F.greatest(F.col("_js"), F.lit(0.0))))
    return agg.where((F.col("_tc") > 0) & (F.col("_tb") > 0)).select(
        "feature", F.when(wasser, F.lit("wasserstein")).otherwise(F.lit("jensenshannon"))
        .alias("method"), value.alias("value"),
        F.lit(threshold).alias("threshold"),
        (value > threshold).alias("drifted"))


def drift_tests(counts: DataFrame, per: DataFrame, threshold: float = TEST_THRESHOLD) -> DataFrame:
    """Chi-square test for at most five baseline values, else two-sample Kolmogorov-Smirnov."""
    ranked = value_prefix_sums(counts, ["feature"], "value", ["nb", "nc"]).join(per, "feature")
    cdf_b = (F.col("nb_below") + F.col("nb")) / F.col("_tb")
    cdf_c = (F.col("nc_below") + F.col("nc")) / F.col("_tc")
    expected = F.col("nb") * F.col("_tc") / F.col("_tb")
    agg = ranked.groupBy("feature").agg(
        F.max(F.abs(cdf_b - cdf_c)).alias("_d"),
        F.sum(F.when(expected > 0, F.pow(F.col("nc") - expected, 2) / expected)).alias("_chi"),
        F.count(F.when((expected == 0) & (F.col("nc") > 0), 1)).alias("_impossible"),
        F.count(F.lit(1)).alias("_categories"),
        F.first("b_distinct").alias("b_distinct"), F.first("_tb").alias("_tb"),
        F.first("_tc").alias("_tc"))
    few = F.col("b_distinct") <= FEW_VALUES
    impossible = F.col("_impossible") > 0
    chi = F.when(impossible, F.lit(float("inf"))).otherwise(F.coalesce("_chi", F.lit(0.0)))
    chi_p = F.when(impossible, F.lit(0.0)).otherwise(chi2_sf(chi, F.col("_categories") - 1))
    nb, nc = F.col("_tb").cast("double"), F.col("_tc").cast("double")
    ks_p = kolmogorov_sf(F.sqrt(nb * nc / (nb + nc)) * F.col("_d"))
    stat = F.when(few, chi).otherwise(F.col("_d"))
    p = F.when(few, chi_p).otherwise(ks_p)
    return agg.where((F.col("_tc") > 0) & (F.col("_tb") > 0)).select(
        "feature", F.when(few, F.lit("chisquare")).otherwise(F.lit("ks")).alias("method"),
        stat.alias("statistic"), p.alias("p_value"),
        F.lit(threshold).alias("threshold"), (p < threshold).alias("drifted"))


def stability_bins(baseline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tenths of a baseline: (name, edges), and (name, bin, n) with the baseline values per bin.

    ``baseline`` holds (name, value, n). An edge is the smallest value that at least so many
    tenths don't exceed; equal edges count once. Read twice, so pass a stored table.
    """
    ranked = value_prefix_sums(baseline, ["name"], "value", ["n"])
    upto = (F.col("n_below") + F.col("n")) * STABILITY_BINS
    edges = ranked.groupBy("name").agg(F.array_distinct(F.array(*[
        F.min(F.when(upto >= F.col("n_total") * k, F.col("value"))) for k in range(1, STABILITY_BINS)])).alias("edges"))
    return edges, in_bins(baseline, edges).groupBy("name", "bin").agg(F.sum("n").alias("n"))


def in_bins(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Adds ``bin``: how many edges of its name a value exceeds. ``edges`` has one row per name."""
    known = F.coalesce("edges", F.array().cast("array<double>"))  # a name without a baseline has one bin
    number = F.size(F.filter(known, lambda e: e < F.col("value")))
    return values.join(F.broadcast(edges), "name", "left").withColumn("bin", number).drop("edges")


def stability_index(live: DataFrame, baseline: DataFrame, grid: DataFrame,
                    threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
    """Population stability index of live values against a baseline, per (as_of, name) of ``grid``.

    ``live`` (as_of, name, bin, n) and ``baseline`` (name, bin, n) are counts per bin, so all
    tables here are small. Without live values the index is null.
    """
    bins = grid.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(STABILITY_BINS - 1))))
    both = (bins.join(live.withColumnRenamed("n", "live"), ["as_of", "name", "bin"], "left")
            .join(baseline.withColumnRenamed("n", "base"), ["name", "bin"], "left").na.fill(0, ["live", "base"]))
    key = Window.partitionBy("as_of", "name")

    def share(column: str) -> Column:
        return F.greatest(safe_ratio(F.col(column), F.sum(column).over(key)), F.lit(LEAST_SHARE))

    parts = both.select("as_of", "name", "live", share("live").alias("l"), share("base").alias("b"))
    index = F.sum((F.col("l") - F.col("b")) * F.log(F.col("l") / F.col("b")))
    return parts.groupBy("as_of", "name").agg(F.sum("live").alias("live_values"), index.alias("index")).select(
        "as_of", "name", "live_values", F.when(F.col("live_values") > 0, F.col("index")).alias("psi"),
        F.when(F.col("live_values") > 0, F.col("index") > threshold).alias("drifted"))
