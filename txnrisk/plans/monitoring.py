"""Monitoring jobs: live performance, degradation against the champion, drift and health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.payments import ENGINEERED_FEATURES, null_nan
from txnrisk.operators import evaluation as ev
from txnrisk.operators.common import attach_totals, safe_ratio
from txnrisk.operators import drift as drift_ops
from txnrisk.operators.ranking import exact_auc
from txnrisk.plans import evaluation as runs_eval
from txnrisk.plans.audit import audit_window_features, latest_audit_date
from txnrisk.plans.events import point_in_time_features
from txnrisk.plans.features import (build_card_features, calendar_email_features, device_rate_map,
                                    payment_history)
from txnrisk.session import ensure_checkpoint_dir, ensure_utc
from txnrisk.sources import audit as au
from txnrisk.sources import tables

WINDOW_DAYS = 7
DEGRADATION_TOLERANCE = 0.03
HIGHER_IS_BETTER = ("recall", "precision", "auc")


def rolling_performance(spark: SparkSession, data_dir: str,
                        dates: list[dt.date] | None = None) -> DataFrame:
    """Live performance per as-of date over the eight audit dates ending there.

    Each decision is judged at its own threshold; its outcome is the latest case
    report known by the end of the as-of date, else the one on the record. Each
    record is expanded to the (at most eight) as-of dates it belongs to, so the
    work is one pass over records, not one per date.
    """
    ensure_utc(spark)
    raw = tables.audit_records(spark, data_dir)
    bounds = raw.agg(F.min("audit_date").alias("_first"), F.max("audit_date").alias("_last"))
    if dates is None:
        days = bounds.select(F.explode(F.sequence("_first", "_last")).alias("as_of"))
    else:
        days = spark.createDataFrame([(d,) for d in dates], "as_of date")
    scored = au.latest(au.parsed_audit(raw), ["audit_date", "transaction_id", "stage"]).where(
        F.col("stage") == au.SCORED).select("audit_date", "transaction_id", *au.scored_fields())
    scored = attach_totals(scored, bounds)
    expanded = scored.select(
        "*", F.explode(F.sequence(F.col("audit_date"),
                                  F.least(F.date_add("audit_date", WINDOW_DAYS), F.col("_last"))))
        .alias("as_of"))
    expanded = expanded.join(days, "as_of", "left_semi")
    cases = tables.case_outcomes(spark, data_dir).select(
        F.col("transaction_id").alias("_cid"), F.col("outcome").alias("_case"),
        F.col("reported_at").alias("_rep"))
    known = expanded.join(cases, (expanded["transaction_id"] == cases["_cid"]) &
                          (cases["_rep"] < F.to_timestamp(F.date_add(expanded["as_of"], 1))), "left")
    keys = ["as_of", "audit_date", "transaction_id"]
    per = known.groupBy(*keys).agg(
        F.first("fraud_probability").alias("p"), F.first("threshold_used").alias("t"),
        F.first("body_outcome").alias("body_outcome"),
        F.max_by(F.col("_case"), F.struct("_rep", "_case")).alias("_case_outcome"),
        F.count("_rep").alias("_n_cases"))
    outcome = F.when(F.col("_n_cases") > 0, F.col("_case_outcome")).otherwise(F.col("body_outcome"))
    kept = per.select("as_of", "p", "t", outcome.alias("label")).where(
        F.col("label").isin(0, 1) & F.col("p").isNotNull() & F.col("t").isNotNull())
    flagged = F.col("p") >= F.col("t")
    y = F.col("label")
    conf = kept.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_labeled"),
        F.count(F.when(flagged & (y == 1), 1)).alias("tp"),
        F.count(F.when(flagged & (y == 0), 1)).alias("fp"),
        F.count(F.when(~flagged & (y == 1), 1)).alias("fn"),
        F.count(F.when(~flagged & (y == 0), 1)).alias("tn"))
    auc = exact_auc(kept.withColumnRenamed("p", "score"), ["as_of"], "score", "label").select(
        "as_of", "auc")
    r = ev.rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    out = days.join(conf, "as_of", "left").join(auc, "as_of", "left")
    has = F.col("n_labeled").isNotNull()
    return out.select(
        "as_of", F.coalesce("n_labeled", F.lit(0)).alias("n_labeled"), "tp", "fp", "fn", "tn",
        *[F.when(has, F.round(r[m], 4)).alias(m) for m in ("recall", "precision", "fpr", "fnr")],
        F.round("auc", 4).alias("auc"),
        (F.col("fn") * ev.DEFAULT_COSTS.missed_fraud + F.col("fp") * ev.DEFAULT_COSTS.false_alarm)
        .cast("double").alias("window_loss"))


def champion_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline recall, precision, fpr, fnr and auc of the champion run at its threshold."""
    champ = runs_eval.champion_runs(spark, data_dir)
    conf = runs_eval.confusion_metrics(spark, data_dir).join(champ, runs_eval.RUN, "left_semi")
    auc = runs_eval.roc_auc(spark, data_dir).join(champ, runs_eval.RUN, "left_semi")
    return conf.join(auc, runs_eval.RUN).select("recall", "precision", "fpr", "fnr", "auc")


def degradation_check(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Live metrics against the champion's offline baseline, flagging drops of more than 3 points."""
    as_of = as_of or latest_audit_date(spark, data_dir)
    current = rolling_performance(spark, data_dir, [as_of])
    base = champion_baseline(spark, data_dir)
    metrics = ("recall", "precision", "fpr", "fnr", "auc")
    cur = current.select("n_labeled", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("current"))
        for m in metrics])).alias("c")).select("n_labeled", "c.*")
    bas = base.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("baseline"))
        for m in metrics])).alias("b")).select("b.*")
    out = cur.join(bas, "metric", "left")
    delta = F.round(F.col("current") - F.col("baseline"), 4)
    worse = F.when(delta.isNull(), None).when(
        F.col("metric").isin(*HIGHER_IS_BETTER), delta < -DEGRADATION_TOLERANCE).otherwise(
        delta > DEGRADATION_TOLERANCE)
    rows = out.select("metric", "current", "baseline", delta.alias("delta"), worse.alias("worse"),
                      "n_labeled")
    flags = rows.agg(F.max(F.col("n_labeled")).alias("_n"),
                     F.max(F.coalesce(F.col("worse").cast("int"), F.lit(0))).alias("_any"))
    status = (F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("insufficient_labels"))
              .when(F.col("_any") == 1, F.lit("degraded")).otherwise(F.lit("stable")))
    return attach_totals(rows, flags).select("metric", "current", "baseline", "delta", "worse",
                                             status.alias("status"))


def _drift_inputs(spark: SparkSession, data_dir: str, as_of: dt.date | None):
    features = list(ENGINEERED_FEATURES)
    base = build_card_features(spark, data_dir).select(*features)
    current = audit_window_features(spark, data_dir, as_of).select(*features)
    ensure_checkpoint_dir(spark)
    return drift_ops.drift_counts(base, current, features)


def drift_distances(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per feature: normed Wasserstein distance, or Jensen-Shannon distance for few values."""
    return drift_ops.drift_distances(*_drift_inputs(spark, data_dir, as_of))


def drift_tests(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per feature: chi-square test for few values, else two-sample Kolmogorov-Smirnov."""
    return drift_ops.drift_tests(*_drift_inputs(spark, data_dir, as_of))


def drift_summary_from(distances: DataFrame) -> DataFrame:
    agg = distances.agg(
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count(F.when(F.col("drifted"), 1)).cast("int").alias("n_drifted"),
        F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("feature"))))
         .alias("drifted_features"))
    share = safe_ratio(F.col("n_drifted"), F.col("columns"))
    return agg.select("columns", "n_drifted", share.alias("share"), "drifted_features",
                      (share >= 0.5).alias("dataset_drift"))


def drift_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Dataset-level drift: how many and which features drifted, and whether half or more did."""
    return drift_summary_from(drift_distances(spark, data_dir, as_of))


def health_check(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One verdict from drift and live performance: HEALTHY, WARNING or RETRAINING_REQUIRED."""
    as_of = as_of or latest_audit_date(spark, data_dir)
    drift = drift_summary(spark, data_dir, as_of)
    perf = degradation_check(spark, data_dir, as_of).agg(F.first("status").alias("performance_status"))
    both = attach_totals(perf, drift)
    computed = F.col("columns") > 0
    n_drifted = F.when(computed, F.col("n_drifted")).otherwise(F.lit(0)).cast("int")
    dataset_drift = F.when(computed, F.col("dataset_drift")).otherwise(F.lit(False))
    status = F.col("performance_status")
    verdict = (F.when(dataset_drift | (status == "degraded"), F.lit("RETRAINING_REQUIRED"))
               .when((n_drifted > 0) | ~computed | (status == "insufficient_labels"),
                     F.lit("WARNING")).otherwise(F.lit("HEALTHY")))
    return both.select(F.lit(as_of).cast("date").alias("as_of"), n_drifted.alias("n_drifted"),
                       dataset_drift.alias("dataset_drift"), status.alias("performance_status"),
                       verdict.alias("verdict"))


def _value_counts(df: DataFrame, names: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys, name, value, n) of many columns, rounded to 4 decimals, without null and NaN."""
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.round(null_nan(F.col(c).cast("double")), 4).alias("value"))
                       for c in names])
    return (df.select(*keys, F.inline(values)).where("value is not null")
            .groupBy(*keys, "name", "value").agg(F.count(F.lit(1)).alias("n")))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how far live scores and model inputs of the last eight dates have moved from their baseline.

    Scores compare with those of the champion run, inputs with all payments. Each side is
    counted once per value; the days then share the counts of the dates they cover.
    """
    ensure_utc(spark)
    ensure_checkpoint_dir(spark)
    score, device = "fraud_probability", "device_type_fraud_rate"
    history = payment_history(tables.payments(spark, data_dir))
    calendar = calendar_email_features(spark, data_dir)
    champion = tables.run_scores(spark, data_dir).join(runs_eval.champion_runs(spark, data_dir), "run_id", "left_semi")
    devices = device_rate_map(spark, data_dir).where("not is_overall").select(
        F.lit(device).alias("name"), F.round("rate", 4).alias("value"), "n")
    baseline = (_value_counts(history, [c for c in ENGINEERED_FEATURES if c in history.columns])
                .unionByName(_value_counts(calendar, [c for c in ENGINEERED_FEATURES if c in calendar.columns]))
                .unionByName(_value_counts(champion.withColumnRenamed("score", score), [score]))
                .unionByName(devices).groupBy("name", "value").agg(F.sum("n").alias("n")).checkpoint())
    edges, base_bins = drift_ops.stability_bins(baseline)
    edges = edges.checkpoint()

    scored = au.latest_scored(spark, data_dir, by_date=True).select(
        "audit_date", au.scored_fields()[0], *au.feature_columns())
    names = [score, *ENGINEERED_FEATURES]
    per_date = drift_ops.in_bins(_value_counts(scored, names, ("audit_date",)), edges).groupBy(
        "audit_date", "name", "bin").agg(F.sum("n").alias("n"))
    covering = F.explode(F.sequence("audit_date", F.date_add("audit_date", WINDOW_DAYS)))
    live = per_date.withColumn("as_of", covering).groupBy("as_of", "name", "bin").agg(F.sum("n").alias("n"))
    days = (tables.audit_records(spark, data_dir).agg(F.min("audit_date").alias("a"), F.max("audit_date").alias("b"))
            .select(F.explode(F.sequence("a", "b")).alias("as_of")))
    grid = days.withColumn("name", F.explode(F.array(*map(F.lit, names))))
    return drift_ops.stability_index(live, base_bins, grid)


PARITY_TOLERANCE = 0.01  # of the larger of the two values


def feature_parity_from(live: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare two tables of (transaction_id, features) feature by feature, over ids in both.

    One aggregate row holds the figures of all features and is then turned into one row
    each, so payments are never multiplied and every feature has a row even without data.
    """
    both = live.select("transaction_id", F.struct(*ENGINEERED_FEATURES).alias("l")).join(
        recomputed.select("transaction_id", F.struct(*ENGINEERED_FEATURES).alias("r")), "transaction_id")
    figures = []
    for name in ENGINEERED_FEATURES:
        a, b = null_nan(F.col(f"l.{name}").cast("double")), null_nan(F.col(f"r.{name}").cast("double"))
        gap = F.abs(a - b)
        figures.append(F.struct(
            F.lit(name).alias("feature"), F.count(gap).alias("compared"),
            F.count_if(a.isNull() != b.isNull()).alias("one_sided"),
            F.count_if(gap > PARITY_TOLERANCE * F.greatest(F.abs(a), F.abs(b))).alias("differing"),
            F.max(gap).alias("largest_gap")))
    per = both.agg(F.array(*figures).alias("f")).select(F.inline("f"))
    return per.select("feature", "compared", "one_sided", "differing",
                      safe_ratio(F.col("differing"), F.col("compared"), None).alias("differing_share"),
                      "largest_gap", ((F.col("differing") == 0) & (F.col("one_sided") == 0)).alias("in_parity"))


def feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the features that live scoring used equal those recomputed from history."""
    live = au.latest_scored(spark, data_dir).select("transaction_id", *au.feature_columns())
    return feature_parity_from(live, point_in_time_features(spark, data_dir))
