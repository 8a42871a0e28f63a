"""The audit trail written by the scoring service: parsing and last-write-wins views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.payments import ENGINEERED_FEATURES
from txnrisk.sources import tables
from txnrisk.sources.json_records import as_bool, as_double, as_int, is_object, parse_object

# Every field either stage writes, read as text and cast on use.
AUDIT_BODY_SCHEMA = (
    "transaction_id string, fraud_probability string, decision string, threshold_used string, "
    "reasons array<string>, model_version string, latency_ms string, stage string, "
    "features map<string,string>, outcome string, "
    "fca_explanation struct<confidence_level: string, threshold: string, "
    "top_reasons: array<struct<rank: string, feature: string, value: string, "
    "shap_value: string, direction: string, reason: string>>>, "
    "confidence string, reasoning string, fca_narrative string, alert_fraud_team string, "
    "draft_sar string, estimated_liability_gbp string, source string, model string, "
    "timestamp string, processing_time_ms string"
)

SCORED, AGENT = "scored", "agent"


def parsed_audit(df: DataFrame) -> DataFrame:
    """Audit rows whose body is a JSON object, with the parsed body in column ``b``."""
    parsed = df.withColumn("b", parse_object(F.col("body"), AUDIT_BODY_SCHEMA))
    return parsed.where(is_object(F.col("b")))


def latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the latest written_at (ties to the larger body).

    ``max_by`` is a combinable aggregate, so rewrites of one payment are merged
    map-side before the shuffle and a hot key never gathers in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(F.col("written_at"), F.col("body"))).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def earliest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the earliest written_at (ties to the smaller body)."""
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), F.struct(F.col("written_at"), F.col("body"))).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def scored_fields() -> list:
    b = F.col("b")
    return [
        as_double(b["fraud_probability"]).alias("fraud_probability"),
        as_double(b["threshold_used"]).alias("threshold_used"),
        b["decision"].alias("decision"),
        as_double(b["latency_ms"]).alias("latency_ms"),
        as_int(b["outcome"]).alias("body_outcome"),
    ]


def agent_fields() -> list:
    b = F.col("b")
    return [
        b["decision"].alias("agent_decision"),
        b["confidence"].alias("agent_confidence"),
        as_bool(b["alert_fraud_team"]).alias("alert_fraud_team"),
        as_bool(b["draft_sar"]).alias("draft_sar"),
        as_double(b["estimated_liability_gbp"]).alias("estimated_liability_gbp"),
    ]


def feature_columns() -> list:
    feats = F.col("b")["features"]
    return [as_double(feats.getItem(f)).alias(f) for f in ENGINEERED_FEATURES]


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_audit(tables.audit_records(spark, data_dir))


def latest_per_stage(spark: SparkSession, data_dir: str, by_date: bool = False) -> DataFrame:
    """Last write per (transaction, stage), or per (date, transaction, stage)."""
    keys = (["audit_date"] if by_date else []) + ["transaction_id", "stage"]
    return latest(audit_rows(spark, data_dir), keys)


def latest_scored(spark: SparkSession, data_dir: str, by_date: bool = False) -> DataFrame:
    return latest_per_stage(spark, data_dir, by_date).where(F.col("stage") == SCORED)


def latest_agent(spark: SparkSession, data_dir: str, by_date: bool = False) -> DataFrame:
    return latest_per_stage(spark, data_dir, by_date).where(F.col("stage") == AGENT)
