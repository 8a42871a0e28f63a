"""Profiling jobs: class balance, missing values and amount statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import safe_ratio
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.sources import tables


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of fraud and legitimate payments, and legitimate rows per fraud."""
    y = F.col("isFraud")
    agg = tables.payments(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(y.isNull(), 1)).alias("unlabelled"),
        F.count(F.when(y == 1, 1)).alias("fraud"),
        F.count(F.when(y == 0, 1)).alias("legitimate"))
    labelled = F.col("fraud") + F.col("legitimate")
    return agg.select(
        "rows", "unlabelled", "fraud", "legitimate",
        safe_ratio(F.col("fraud"), labelled, zero=None).alias("fraud_share"),
        safe_ratio(F.col("legitimate"), labelled, zero=None).alias("legitimate_share"),
        safe_ratio(F.col("legitimate"), F.col("fraud"), zero=None).alias("legit_per_fraud"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column of the joined payments that has any nulls.

    One aggregation computes all null counts; the result is a table of at most
    one row per column.
    """
    df = tables.ingest_payments(spark, data_dir)
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"m{i}")
                   for i, c in enumerate(cols)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
        for i, c in enumerate(cols)])).alias("_c"))
    long = long.select(F.col("_c.column_name").alias("column_name"),
                       F.col("_c.missing").alias("missing"), "_rows").where(F.col("missing") > 0)
    # A table of at most one row per column: a global order over it is cheap.
    order = Window.orderBy(F.col("missing").desc(), F.col("column_name"))
    return long.select(
        "column_name", "missing",
        F.round(F.col("missing") * 100.0 / F.col("_rows"), 2).alias("missing_pct"),
        F.row_number().over(order).cast("int").alias("rank"))


def _amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payments(spark, data_dir).select("isFraud", "TransactionAmt").where(
        F.col("TransactionAmt").isNotNull())


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of amounts."""
    amounts = _amounts(spark, data_dir).withColumn("_all", F.lit(1))
    moments = amounts.groupBy("_all").agg(
        F.count("TransactionAmt").alias("count"), F.avg("TransactionAmt").alias("mean"),
        F.stddev_samp("TransactionAmt").alias("std"), F.min("TransactionAmt").alias("min"),
        F.max("TransactionAmt").alias("max"))
    q = exact_quantiles(amounts, ["_all"], "TransactionAmt", [0.25, 0.5, 0.75],
                        ["q25", "q50", "q75"])
    out = moments.join(q, "_all", "left")
    return out.select("count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def approx_amount_summary(spark: SparkSession, data_dir: str,
                          accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles (rank error 1/accuracy)."""
    amounts = _amounts(spark, data_dir)
    a = F.col("TransactionAmt")
    q = F.percentile_approx(a, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return amounts.agg(F.count(a).alias("count"), F.avg(a).alias("mean"), F.min(a).alias("min"),
                       q.alias("_q"), F.max(a).alias("max")).select(
        "count", "mean", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), "max")


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and maximum amount per label."""
    amounts = _amounts(spark, data_dir).where(F.col("isFraud").isNotNull())
    a = F.col("TransactionAmt")
    moments = amounts.groupBy("isFraud").agg(F.count(a).alias("rows"), F.avg(a).alias("mean"),
                                             F.max(a).alias("max"))
    med = exact_quantiles(amounts, ["isFraud"], "TransactionAmt", [0.5], ["median"])
    return moments.join(med, "isFraud").select("isFraud", "rows", "mean", "median", "max")
