"""Jobs over the audit trail: merged views, totals, live figures, alarms and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import safe_ratio
from txnrisk.session import ensure_utc
from txnrisk.sources import audit as au
from txnrisk.sources import messages as msg
from txnrisk.sources import tables

SAVING_PER_HOLD = 125.0
COST_PER_REVIEW = 25.0
NO_HEADLINE = "No dominant signal in the supplied features"


def audit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (date, payment) with the winning scored and agent records side by side."""
    latest = au.latest(au.audit_rows(spark, data_dir), ["audit_date", "transaction_id", "stage"])
    scored = F.col("stage") == au.SCORED
    agent = F.col("stage") == au.AGENT
    return latest.groupBy("audit_date", "transaction_id").agg(
        F.max(F.when(scored, F.col("body"))).alias("scored"),
        F.max(F.when(scored, F.col("written_at"))).alias("scored_at"),
        F.max(F.when(agent, F.col("body"))).alias("agent"),
        F.max(F.when(agent, F.col("written_at"))).alias("agent_at"))


def audit_summary_from(records: DataFrame) -> DataFrame:
    """Totals of parsed audit rows, each payment counted once on its earliest record per stage."""
    first = au.earliest(records, ["transaction_id", "stage"])
    scored = first.where(F.col("stage") == au.SCORED).select(
        "transaction_id", *au.scored_fields())
    agent = first.where(F.col("stage") == au.AGENT).select("transaction_id", *au.agent_fields())
    totals = scored.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("fraud_probability") >= F.col("threshold_used"), 1)).alias("_f"))
    total_rows = totals.select(
        F.explode(F.array(
            F.struct(F.lit("total").alias("category"), F.lit("decisions").alias("name"),
                     F.col("_n").cast("double").alias("value")),
            F.struct(F.lit("rate").alias("category"), F.lit("fraud_rate").alias("name"),
                     F.round(safe_ratio(F.col("_f"), F.col("_n")), 4).alias("value")),
        )).alias("r")).select("r.*")
    decisions = scored.groupBy(F.coalesce("decision", F.lit("UNKNOWN")).alias("name")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("decision").alias("category"), "name", "value")
    confidence = agent.where(F.col("agent_confidence") != "").groupBy(
        F.col("agent_confidence").alias("name")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("confidence").alias("category"), "name", "value")
    return total_rows.unionByName(decisions).unionByName(confidence)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision totals of the audit trail, each payment counted once (batch form)."""
    return audit_summary_from(au.audit_rows(spark, data_dir))


def minute_totals(records: DataFrame, weight: Column) -> DataFrame:
    """Additive totals per minute of write time over parsed audit rows, each counted ``weight`` times."""
    rows = records.select("stage", "written_at", weight.cast("long").alias("weight"), *au.scored_fields(),
                          *au.agent_fields())
    is_scored, is_agent = F.col("stage") == au.SCORED, F.col("stage") == au.AGENT

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0))

    latency = F.when(is_scored, F.col("latency_ms"))
    return rows.groupBy(F.window("written_at", "1 minute").start.alias("window_start")).agg(
        F.sum("weight").alias("records"), total(is_scored).alias("scored"),
        F.sum(latency * F.col("weight")).alias("latency_sum"), total(latency.isNotNull()).alias("latency_count"),
        *[total(is_scored & (F.col("decision") == d)).alias(d.lower()) for d in ("APPROVE", "REVIEW", "HOLD")],
        total(is_scored & (F.col("fraud_probability") >= F.col("threshold_used"))).alias("flagged"),
        *[total(is_agent & (F.col("agent_decision") == d)).alias(name) for d, name in (
            ("BLOCK", "block"), ("HOLD_AND_STEP_UP", "step_up"), ("MONITOR", "monitor"))])


def figures_per_minute(totals: DataFrame) -> DataFrame:
    """Rates, shares and money per minute from ``minute_totals``."""
    # One row per active minute: a running total over them is a small ordered pass.
    running = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        "window_start", "scored", (F.col("scored") / 60.0).alias("throughput"),
        safe_ratio(F.col("latency_sum"), F.col("latency_count"), None).alias("mean_latency_ms"),
        "approve", "review", "hold",
        safe_ratio(F.col("hold"), F.col("scored")).alias("hold_share"),
        safe_ratio(F.col("review"), F.col("scored")).alias("review_share"),
        safe_ratio(F.col("flagged"), F.col("scored")).alias("flag_rate"),
        "block", "step_up", "monitor",
        (F.col("hold") * SAVING_PER_HOLD).alias("saving"),
        (F.col("review") * COST_PER_REVIEW).alias("review_cost"),
        F.sum("scored").over(running).alias("cumulative_scored"))


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute operations figures from the audit trail (batch form)."""
    ensure_utc(spark)
    latest = au.latest(au.audit_rows(spark, data_dir), ["transaction_id", "stage"])
    return figures_per_minute(minute_totals(latest, F.lit(1)))


METRIC_UNITS = (
    ("TransactionsProcessed", "scored", 1.0, "Count"),
    ("FraudRate", "hold_share", 100.0, "Percent"),
    ("FalsePositiveRate", "review_share", 100.0, "Percent"),
    ("AvgLatencyMs", "mean_latency_ms", 1.0, "Milliseconds"),
    ("DecisionsHold", "step_up", 1.0, "Count"),
    ("DecisionsBlock", "block", 1.0, "Count"),
    ("DailyFraudSavingGBP", "saving", 1.0, "None"),
)


def metric_series_from(live: DataFrame, as_of=None) -> DataFrame:
    """Seven named metrics per window; empty input gives the seven at ``as_of``, all 0."""
    def rows(ts, zero: bool):
        return F.explode(F.array(*[
            F.struct(ts.alias("ts"), F.lit(name).alias("metric"),
                     (F.lit(0.0) if zero else F.coalesce(F.col(src).cast("double") * scale,
                                                         F.lit(0.0))).alias("value"),
                     F.lit(unit).alias("unit"))
            for name, src, scale, unit in METRIC_UNITS]))
    series = live.select(rows(F.col("window_start"), False).alias("m")).select("m.*")
    stamp = (F.lit(as_of).cast("timestamp") if as_of is not None
             else F.date_trunc("minute", F.current_timestamp()))
    empty = live.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    fallback = empty.select(rows(stamp, True).alias("m")).select("m.*")
    return series.unionByName(fallback)


def metric_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return metric_series_from(live_metrics(spark, data_dir), as_of)


ALARMS = (
    # name, metric, period seconds, statistic, comparison, threshold, earlier periods also breached
    ("HighFPR", "FalsePositiveRate", 300, "avg", ">", 5.0, 1),
    ("HighLatency", "AvgLatencyMs", 300, "avg", ">", 1000.0, 0),
    ("ZeroFraudRate", "FraudRate", 300, "max", "<=", 0.0, 11),
    ("ExcessiveBlocks", "DecisionsBlock", 3600, "sum", ">", 100.0, 0),
)


def metric_alarms_from(series: DataFrame) -> DataFrame:
    """Alarm state per period: breached, and in alarm when enough consecutive periods breached."""
    parts = []
    for name, metric, seconds, stat, op, limit, earlier in ALARMS:
        m = series.where(F.col("metric") == metric)
        start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / seconds) * seconds)
        agg = {"avg": F.avg, "max": F.max, "sum": F.sum}[stat]("value")
        per = m.groupBy(start.alias("period_start")).agg(agg.alias("value"))
        breached = (F.col("value") > limit) if op == ">" else (F.col("value") <= limit)
        per = per.select(F.lit(name).alias("alarm"), "period_start", "value",
                         breached.alias("breached"))
        # A missing period inside the range counts as not breached.
        span = Window.partitionBy("alarm").orderBy(F.unix_seconds("period_start")).rangeBetween(
            -earlier * seconds, 0)
        parts.append(per.select("*", (F.count(F.when(F.col("breached"), 1)).over(span)
                                      == earlier + 1).alias("in_alarm")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return metric_alarms_from(metric_series(spark, data_dir))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts from inbound messages to audit, and accepted payments never scored."""
    events = msg.parsed_events(tables.event_messages(spark, data_dir))
    produced = events.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    accepted = events.where(F.col("accepted")).select("transaction_id").distinct()
    latest = au.latest(au.audit_rows(spark, data_dir), ["transaction_id", "stage"])
    scored = latest.where(F.col("stage") == au.SCORED).select(
        "transaction_id", F.col("b.decision").alias("decision"))
    agent = latest.where(F.col("stage") == au.AGENT).select("transaction_id")
    held = scored.where(F.col("decision") == "HOLD").select("transaction_id")
    triaged = held.join(agent, "transaction_id", "left_semi")
    lost = accepted.join(scored, "transaction_id", "left_anti")
    counts = [
        ("produced", produced.select(F.count_distinct("transaction_id").alias("c"))),
        ("accepted", accepted.select(F.count(F.lit(1)).alias("c"))),
        ("scored", scored.select(F.count(F.lit(1)).alias("c"))),
        ("held", held.select(F.count(F.lit(1)).alias("c"))),
        ("triaged", triaged.select(F.count(F.lit(1)).alias("c"))),
    ]
    # The exception list of the reconciliation stands in the row it belongs to and nowhere else.
    table = lost.agg(F.sort_array(F.collect_list("transaction_id")).alias("lost_ids")).select(
        F.lit(2).alias("_i"), F.lit("scored").alias("stage"), F.lit(None).cast("long").alias("count"), "lost_ids")
    for i, (stage, c) in enumerate(counts):
        table = table.unionByName(c.select(
            F.lit(i).alias("_i"), F.lit(stage).alias("stage"), F.col("c").alias("count"),
            F.lit(None).cast("array<string>").alias("lost_ids")))
    stages = table.groupBy("_i", "stage").agg(F.max("count").alias("count"),
                                              F.first("lost_ids", ignorenulls=True).alias("lost_ids"))
    order = Window.orderBy("_i")
    return stages.select(
        "stage", "count",
        F.coalesce(F.lag("count").over(order) - F.col("count"), F.lit(0)).alias("pending"),
        F.coalesce("lost_ids", F.array().cast("array<string>")).alias("lost_ids"))


def latest_audit_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The latest audit date (read from Parquet statistics by a tiny aggregate)."""
    row = tables.audit_records(spark, data_dir).agg(F.max("audit_date").alias("d")).first()
    return row["d"] if row else None


def audit_window_features(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                          window_days: int = 7) -> DataFrame:
    """Scored decisions of the eight dates ending at ``as_of`` with their feature vectors.

    The date range is a literal filter on ``audit_date``, so only those partitions
    (or row groups) are read.
    """
    as_of = as_of or latest_audit_date(spark, data_dir)
    start = as_of - dt.timedelta(days=window_days)
    raw = tables.audit_records(spark, data_dir).where(
        (F.col("audit_date") >= F.lit(start)) & (F.col("audit_date") <= F.lit(as_of)))
    latest = au.latest(au.parsed_audit(raw), ["audit_date", "transaction_id", "stage"])
    scored = latest.where(F.col("stage") == au.SCORED)
    f = au.scored_fields()
    return scored.select("audit_date", "transaction_id", f[0], f[1], f[2], *au.feature_columns())


def _case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.case_outcomes(spark, data_dir).select(
        "transaction_id", "outcome", "reported_at")


def join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited decisions with a usable confirmed outcome, score and threshold."""
    scored = au.latest(au.audit_rows(spark, data_dir), ["audit_date", "transaction_id", "stage"]) \
        .where(F.col("stage") == au.SCORED).select("audit_date", "transaction_id",
                                                     *au.scored_fields())
    outcomes = _case_outcomes(spark, data_dir).groupBy("transaction_id").agg(
        F.max_by(F.col("outcome"), F.struct("reported_at", "outcome")).alias("_case_outcome"),
        F.count(F.lit(1)).alias("_cases"))
    joined = scored.join(outcomes, "transaction_id", "left")
    has_case = F.col("_cases").isNotNull()
    outcome = F.when(has_case, F.col("_case_outcome")).otherwise(F.col("body_outcome"))
    out = joined.select(
        "audit_date", "transaction_id", "fraud_probability", "threshold_used",
        outcome.cast("int").alias("outcome"),
        F.when(has_case, F.lit("case_outcomes")).otherwise(F.lit("record")).alias("outcome_source"))
    return out.where(F.col("outcome").isin(0, 1) & F.col("fraud_probability").isNotNull()
                     & F.col("threshold_used").isNotNull())


def meaningful_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons worth showing per scored payment, and a headline."""
    scored = au.latest(au.audit_rows(spark, data_dir), ["transaction_id", "stage"]).where(
        F.col("stage") == au.SCORED)
    top = F.col("b.fca_explanation.top_reasons")
    with_value = F.transform(
        F.filter(top, lambda r: r["value"].isNotNull() & (F.lower(F.trim(r["value"])) != "null")),
        lambda r: r["reason"])
    reasons = F.coalesce(F.col("b.reasons"), F.array().cast("array<string>"))
    informative = F.filter(reasons, lambda t: ~t.rlike("(?i)=\\s*None\\s*$"))
    kept = (F.when(F.size(F.coalesce(with_value, F.array())) > 0, with_value)
            .when(F.size(informative) > 0, informative).otherwise(reasons))
    return scored.select("transaction_id", kept.alias("kept")).select(
        "transaction_id", "kept",
        F.coalesce(F.get(F.col("kept"), 0), F.lit(NO_HEADLINE)).alias("headline"))
