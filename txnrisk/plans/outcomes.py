"""What live decisions led to: waiting times per day, and real losses per week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.common import safe_ratio
from txnrisk.operators.ranking import value_prefix_sums
from txnrisk.plans.events import accepted_events
from txnrisk.session import ensure_utc
from txnrisk.sources import audit as au
from txnrisk.sources import tables
from txnrisk.sources.json_records import as_double

TARGET_MS = 500
ASSUMED_LOSS = 125.0    # per missed fraud, where nothing better is known
LIABLE_SHARE = 0.5      # of a missed payment's amount that the bank bears


def smallest_covering(rows: DataFrame, value: str, shares: dict[str, float]) -> DataFrame:
    """Per day, the smallest value that at least a share of the day's values don't exceed."""
    counts = rows.where(F.col(value).isNotNull()).groupBy("day", value).agg(F.count(F.lit(1)).alias("n"))
    ranked = value_prefix_sums(counts, ["day"], value, ["n"])
    upto = F.col("n_below") + F.col("n")
    return ranked.groupBy("day").agg(*[F.min(F.when(upto * 100 >= F.col("n_total") * round(share * 100), F.col(value)))
                                       .alias(name) for name, share in shares.items()])


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival: payments, decisions, waiting and scoring times, and the share on time.

    The first scored record of a payment is its decision. Undecided payments count as late.
    """
    ensure_utc(spark)
    scored = au.audit_rows(spark, data_dir).where(F.col("stage") == au.SCORED)
    decided = au.earliest(scored, ["transaction_id"]).select(
        "transaction_id", "written_at", as_double(F.col("b.latency_ms")).alias("latency_ms"))
    wait = (F.unix_micros("written_at") - F.unix_micros("ingest_time")) / 1000.0
    rows = (accepted_events(spark, data_dir).select("transaction_id", "ingest_time").join(decided, "transaction_id", "left")
            .select(F.to_date("ingest_time").alias("day"), wait.alias("wait"),
                    F.when(~F.isnan("latency_ms"), F.col("latency_ms")).alias("latency_ms")))
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("accepted"), F.count("wait").alias("decided"),
                                      F.count(F.when(F.col("wait") < TARGET_MS, 1)).alias("on_time"))
    waits = smallest_covering(rows, "wait", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    scoring = smallest_covering(rows, "latency_ms", {"scoring_p95_ms": 0.95})
    return per_day.join(waits, "day", "left").join(scoring, "day", "left").select(
        "day", "accepted", "decided", "p50_ms", "p95_ms", "p99_ms", "scoring_p95_ms",
        (F.col("on_time") / F.col("accepted")).alias("on_time_share"))


def realised_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of decisions with a confirmed outcome: what was missed, stopped or held in error,
    and what missed fraud really cost beside the usual assumption."""
    ensure_utc(spark)
    decisions = au.latest_scored(spark, data_dir).select(
        "transaction_id", "audit_date", F.col("b.decision").alias("decision")).where(
        F.col("decision").isin("APPROVE", "REVIEW", "HOLD"))
    outcomes = tables.case_outcomes(spark, data_dir).groupBy("transaction_id").agg(
        F.max_by("outcome", F.struct("reported_at", "outcome")).alias("outcome")).where("outcome in (0, 1)")
    cases = decisions.join(outcomes, "transaction_id").join(
        accepted_events(spark, data_dir).select("transaction_id", "amount"), "transaction_id")
    fraud, approved = F.col("outcome") == 1, F.col("decision") == "APPROVE"
    kinds = {"missed": fraud & approved, "stopped": fraud & ~approved, "false_alarm": ~fraud & ~approved}

    def amount(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("amount"))), F.lit(0.0))

    per_week = cases.groupBy(F.trunc("audit_date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("confirmed"), *[F.count(F.when(kind, 1)).alias(name) for name, kind in kinds.items()],
        *[amount(kind).alias(f"{name}_amount") for name, kind in kinds.items()])
    liability = F.col("missed_amount") * LIABLE_SHARE
    return per_week.select(
        "week", "confirmed", "missed", "stopped", F.col("false_alarm").alias("false_alarms"), "missed_amount",
        "stopped_amount", "false_alarm_amount", liability.alias("liability"),
        (F.col("missed") * ASSUMED_LOSS).alias("assumed_liability"),
        safe_ratio(liability, F.col("missed"), None).alias("cost_per_missed"))
