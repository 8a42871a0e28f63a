"""Feature jobs over the payment tables.

``build_card_features`` is the flagship: every payment (repeats kept once)
joined to its identity signals, with the card key, event time and the 17
engineered features that training, statistics and monitoring all share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import payments as pf
from txnrisk.operators.card_history import card_history_features
from txnrisk.operators.common import join_large
from txnrisk.operators.target_rates import out_of_fold_rate, rate_map
from txnrisk.session import ensure_utc
from txnrisk.sources import tables

ENGINEERED_FEATURES = pf.ENGINEERED_FEATURES
TARGET_DERIVED_FEATURES = pf.TARGET_DERIVED_FEATURES


def payment_history(pay: DataFrame) -> DataFrame:
    """History features of deduplicated payments, keyed by TransactionID."""
    narrow = pay.select(
        "TransactionID",
        pf.card_uid().alias("card_uid"),
        pf.time_micros(F.col("TransactionDT")).alias("t_us"),
        F.col("TransactionAmt").alias("amount"),
    )
    return card_history_features(narrow, keys=["TransactionID"], tie_break=["TransactionID"])


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each payment's card was in the previous hour, day and 30 days."""
    ensure_utc(spark)
    hist = payment_history(tables.payments(spark, data_dir))
    return hist.select("TransactionID", "card_uid", "txn_count_1h", "txn_count_24h",
                       "txn_value_24h", "card_amt_avg_30d")


def amount_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each amount compares with the card's earlier amounts, and the card's age."""
    ensure_utc(spark)
    hist = payment_history(tables.payments(spark, data_dir))
    return hist.select("TransactionID", "card_uid", "amt_was_missing", "amt_no_history",
                       "amt_dev_from_card_mean", "amt_dev_ratio_card_mean",
                       "is_largest_for_card", "card_age_days")


def calendar_email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, calendar flags and purchaser mail flags per payment (no shuffle beyond de-duplication)."""
    ensure_utc(spark)
    pay = tables.payments(spark, data_dir)
    dt = F.col("TransactionDT")
    cal = pf.calendar_columns(dt)
    mail = pf.email_columns(F.col("P_emaildomain"))
    return pay.select("TransactionID", pf.event_time(dt).alias("event_time"),
                      *[c.alias(n) for n, c in cal.items()],
                      *[c.alias(n) for n, c in mail.items()])


def device_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed fraud rate per device type, with the overall rate, fitted on all labelled history."""
    pay = tables.payments(spark, data_dir).select("TransactionID", "isFraud")
    ident = tables.payment_identity(spark, data_dir).select("TransactionID", "DeviceType")
    joined = join_large(pay, ident, "TransactionID", "left")
    return rate_map(joined, "DeviceType", "isFraud").select(
        "DeviceType", "is_overall", "n", "positives", "rate")


def add_card_features(df: DataFrame, *, n_folds: int = 5, seed: int = 42,
                      history_source: DataFrame | None = None) -> DataFrame:
    """Append card_uid, event_time and the 17 engineered features to joined payments.

    The device rate is out-of-fold, so no row's label shapes its own encoding.
    The history features are computed on a narrow projection and joined back on
    TransactionID, which the de-duplicated input is already partitioned by.
    ``history_source`` lets the history read payments without the identity join.
    """
    hist = payment_history(history_source if history_source is not None else df).drop("card_uid")
    dt = F.col("TransactionDT")
    cal = pf.calendar_columns(dt)
    mail = pf.email_columns(F.col("P_emaildomain"))
    base = df.select("*", pf.card_uid().alias("card_uid"), pf.event_time(dt).alias("event_time"),
                     *[c.alias(n) for n, c in cal.items()],
                     *[c.alias(n) for n, c in mail.items()])
    if "DeviceType" in df.columns and "isFraud" in df.columns:
        base = out_of_fold_rate(base, "DeviceType", "isFraud", "TransactionID",
                                "device_type_fraud_rate", n_folds=n_folds, seed=seed)
    else:
        base = base.withColumn("device_type_fraud_rate", F.lit(None).cast("double"))
    out = join_large(base, hist, "TransactionID", "left")
    keep = [c for c in df.columns] + ["card_uid", "event_time"] + list(ENGINEERED_FEATURES)
    return out.select(*keep)


def build_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment joined to identity, with card key, event time and the 17 features."""
    ensure_utc(spark)
    return add_card_features(tables.ingest_payments(spark, data_dir),
                             history_source=tables.payments(spark, data_dir))


def labelled_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """build_card_features rows that carry a label."""
    return build_card_features(spark, data_dir).where(F.col("isFraud").isNotNull())


def labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and label of the rows of labelled_card_features, without computing their features."""
    return tables.ingest_payments(spark, data_dir).select("TransactionID", "isFraud").where(F.col("isFraud").isNotNull())


def numeric_inputs(df: DataFrame, exclude=("isFraud", "TransactionID", "TransactionDT")) -> list[str]:
    """Numeric columns in table order, less label, id and raw time: the model inputs."""
    from pyspark.sql import types as T
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, numeric) and f.name not in exclude]
