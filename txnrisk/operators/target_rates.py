"""Smoothed fraud rates per category: the fitted lookup map and its out-of-fold form.

Both reduce to counts per (category) or (category, fold), tables bounded by the
number of distinct categories, so the row side is never shuffled to compute them
and the lookup back onto rows is a join against a small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import attach_totals


def laplace_rate(positives: Column, total: Column) -> Column:
    """(positives + 1) / (n + 2): a rate that never hits 0 or 1 on few rows."""
    return (positives + F.lit(1.0)) / (total + F.lit(2.0))


def rate_map(df: DataFrame, category: str, label: str) -> DataFrame:
    """One row per category value (null is its own value) plus an overall row.

    Columns: category, is_overall, n, positives, rate. A null label counts as 0.
    """
    pos = F.coalesce(F.col(label), F.lit(0)).cast("long")
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias("n"), F.sum(pos).alias("positives"))
    overall = counts.agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    per_value = counts.select(F.col(category), F.lit(False).alias("is_overall"), "n", "positives")
    total = overall.select(F.lit(None).cast(df.schema[category].dataType).alias(category),
                           F.lit(True).alias("is_overall"), "n", "positives")
    return (per_value.unionByName(total)
            .withColumn("rate", laplace_rate(F.col("positives"), F.col("n"))))


def lookup_rate(df: DataFrame, rates: DataFrame, category_col: Column, category: str,
                out: str) -> DataFrame:
    """Attach the fitted rate of each row's category; unseen values get the overall rate.

    A null category matches the null row of the map, as in fitting.
    """
    per_value = rates.where(~F.col("is_overall")).select(
        F.col(category).alias("_rate_key"), F.col("rate").alias("_rate_value"))
    overall = rates.where(F.col("is_overall")).select(F.col("rate").alias("_rate_overall"))
    keyed = df.withColumn("_rate_probe", category_col)
    joined = keyed.join(per_value, keyed["_rate_probe"].eqNullSafe(per_value["_rate_key"]), "left")
    joined = attach_totals(joined, overall)
    return joined.withColumn(out, F.coalesce(F.col("_rate_value"), F.col("_rate_overall"))) \
                 .drop("_rate_probe", "_rate_key", "_rate_value", "_rate_overall")


def out_of_fold_rate(df: DataFrame, category: str, label: str, id_col: str, out: str,
                     n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Each row gets the smoothed rate of its category measured on the other folds.

    Folds are a seeded hash of the row id, so the encoding of a row never uses
    its own label and does not depend on partitioning. A category absent from
    the other folds gets those folds' overall rate. One aggregation over the rows
    gives the (category, fold) cells; every other total is a window over that
    small table, and the result goes back to the rows by a join on (category, fold).
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n_folds)).cast("int")
    pos = F.coalesce(F.col(label), F.lit(0)).cast("long")
    tagged = df.withColumn("_fold", fold)
    per_fold = tagged.groupBy(category, "_fold").agg(
        F.count(F.lit(1)).alias("_fn"), F.sum(pos).alias("_fp"))
    by_cat = Window.partitionBy(category)
    by_fold = Window.partitionBy("_fold")
    # The cells table has at most (categories x folds) rows, so a whole-table window is cheap.
    everything = Window.partitionBy(F.lit(0))
    cells = per_fold.select(
        "*", F.sum("_fn").over(by_cat).alias("_cn"), F.sum("_fp").over(by_cat).alias("_cp"),
        F.sum("_fn").over(by_fold).alias("_gfn"), F.sum("_fp").over(by_fold).alias("_gfp"),
        F.sum("_fn").over(everything).alias("_gn"), F.sum("_fp").over(everything).alias("_gp"))
    other_n = F.col("_cn") - F.col("_fn")
    other_rate = F.when(other_n > 0, laplace_rate(F.col("_cp") - F.col("_fp"), other_n)).otherwise(
        laplace_rate(F.col("_gp") - F.col("_gfp"), F.col("_gn") - F.col("_gfn")))
    encoded = cells.select(F.col(category).alias("_oof_key"), F.col("_fold").alias("_oof_fold"),
                           other_rate.alias(out))
    joined = tagged.join(F.broadcast(encoded), tagged[category].eqNullSafe(encoded["_oof_key"]) &
                         (tagged["_fold"] == encoded["_oof_fold"]), "left")
    return joined.drop("_fold", "_oof_key", "_oof_fold")


def fold_rates(df: DataFrame, categories: Sequence[str], label: str, n_folds: int) -> tuple[DataFrame, DataFrame]:
    """Rates of many text columns at once, from rows with a ``fold``, and the totals of all rows.

    One row per column ``name`` and ``value`` (null is its own value): n, positives, the rate
    over all rows, and ``other_rates``, whose k-th entry leaves fold k out. A value that only
    fold k holds gets the rate of all rows outside it. One aggregate covers all columns and
    combines before its shuffle, so a frequent value costs no more than a rare one.
    """
    positive = F.coalesce(F.col(label), F.lit(0)).cast("long")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("positive").alias("positives"),
            F.array(*[F.count(F.when(F.col("fold") == k, 1)) for k in range(n_folds)]).alias("fold_n"),
            F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == k, F.col("positive"))), F.lit(0))
                      for k in range(n_folds)]).alias("fold_positives")]
    overall = df.select("fold", positive.alias("positive")).agg(*sums)
    long = df.select("fold", positive.alias("positive"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in categories])))
    per_value = attach_totals(long.groupBy("name", "value").agg(*sums),
                              overall.select(*[F.col(c).alias(f"all_{c}") for c in overall.columns]))

    def others(prefix: str, k: int) -> tuple[Column, Column]:
        return (F.col(f"{prefix}positives") - F.col(f"{prefix}fold_positives")[k],
                F.col(f"{prefix}n") - F.col(f"{prefix}fold_n")[k])

    rates = [F.when(others("", k)[1] > 0, laplace_rate(*others("", k))).otherwise(laplace_rate(*others("all_", k)))
             for k in range(n_folds)]
    return per_value.select("name", "value", "n", "positives", laplace_rate(F.col("positives"), F.col("n")).alias("rate"),
                            F.array(*rates).alias("other_rates")), overall
