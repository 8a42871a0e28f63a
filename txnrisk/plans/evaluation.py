"""Evaluation jobs over stored predictions of training runs.

Scored rows are ``run_scores`` joined to de-duplicated payments on
TransactionID, without null or NaN scores or unlabelled payments. All jobs
group by ``run_id``; none brings row-level data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.decisions import confidence_level, decision_band
from txnrisk.operators import evaluation as ev
from txnrisk.operators.common import join_large, safe_ratio
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.sources import tables

RUN = "run_id"
CHAMPION_TAG = "champion"


def scored_rows(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """run_id, TransactionID, score, label (+ extra payment columns) of usable predictions."""
    scores = tables.run_scores(spark, data_dir).where(
        F.col("score").isNotNull() & ~F.isnan("score"))
    pay = tables.payments(spark, data_dir).select(
        "TransactionID", F.col("isFraud").cast("int").alias("label"), *extra).where(
        F.col("label").isNotNull())
    return join_large(scores, pay, "TransactionID").select(RUN, "TransactionID", "score", "label", *extra)


def run_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded operating threshold per run; runs without one are left out."""
    return tables.model_runs(spark, data_dir).where(F.col("threshold").isNotNull()).select(
        RUN, "threshold")


def champion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.model_runs(spark, data_dir).where(
        F.col("tags").getItem(CHAMPION_TAG) == "true").select(RUN)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of each run at its recorded threshold."""
    conf = ev.confusion_at(scored_rows(spark, data_dir), run_thresholds(spark, data_dir), RUN)
    return ev.with_rates(conf).select(RUN, "threshold", "tp", "fp", "fn", "tn", "precision",
                                      "recall", "f1", "fpr", "fnr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per run, ties counting one half."""
    return ev.roc_auc(scored_rows(spark, data_dir), RUN).select(RUN, "n", "positives", "auc")


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per run from at most 1,000 score bins."""
    return ev.binned_auc(scored_rows(spark, data_dir), RUN, 1000).select(
        RUN, "n", "positives", "auc_approx")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per run at every distinct score."""
    return ev.pr_curve(scored_rows(spark, data_dir), RUN)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(scored_rows(spark, data_dir), RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and projected daily loss per run at thresholds 0.01 to 0.99."""
    return ev.threshold_sweep(scored_rows(spark, data_dir), RUN)


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.operating_points(scored_rows(spark, data_dir), RUN)


def recall_at_precision(spark: SparkSession, data_dir: str, target: float = 0.95) -> DataFrame:
    return ev.recall_at_precision(scored_rows(spark, data_dir), RUN, target)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-F1 point per run; runs without any scored row get (0.5, 0)."""
    runs = tables.run_scores(spark, data_dir).select(RUN).distinct()
    best = ev.best_f1(scored_rows(spark, data_dir), RUN)
    return runs.join(best, RUN, "left").select(
        RUN, F.coalesce("threshold", F.lit(0.5)).alias("threshold"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"))


def recall_under_fpr(spark: SparkSession, data_dir: str, max_fpr: float = 0.10) -> DataFrame:
    return ev.recall_under_fpr(scored_rows(spark, data_dir), RUN, max_fpr)


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and yearly projected loss per run at its threshold, and saving against the champion."""
    conf = ev.confusion_at(scored_rows(spark, data_dir), run_thresholds(spark, data_dir), RUN)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    fpr = safe_ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    per_run = conf.select(
        RUN, "threshold", n.alias("n"), "fn", "fp", fpr.alias("fpr"),
        F.round(ev.expected_loss(F.col("fn"), F.col("fp"), n), 2).alias("daily_loss"),
        (fpr <= ev.DEFAULT_COSTS.max_fpr).alias("acceptable"))
    champ = per_run.join(champion_runs(spark, data_dir), RUN).select(
        F.col("daily_loss").alias("_champion_loss"))
    from txnrisk.operators.common import attach_totals
    champ_one = champ.agg(F.max("_champion_loss").alias("_champion_loss"))
    out = attach_totals(per_run, champ_one)
    saving = F.col("_champion_loss") - F.col("daily_loss")
    return out.select(RUN, "threshold", "n", "fn", "fp", "fpr", "daily_loss", "acceptable",
                      saving.alias("daily_saving"), (saving * 365).alias("yearly_saving"))


def financial_impact(spark: SparkSession, data_dir: str, running_cost: float = 12.0) -> DataFrame:
    """Daily frauds caught, saving, false-alarm cost and net benefit per run and product segment."""
    scored = scored_rows(spark, data_dir, extra=("ProductCD",))
    joined = scored.join(run_thresholds(spark, data_dir), RUN)
    flagged = F.col("score") >= F.col("threshold")
    y = F.col("label")
    seg = joined.groupingSets([[RUN, "ProductCD"], [RUN]], RUN, "ProductCD").agg(
        F.count(F.when(flagged & (y == 1), 1)).alias("tp"),
        F.count(F.when(flagged & (y == 0), 1)).alias("fp"),
        F.count(F.when(y == 1, 1)).alias("frauds"),
        F.count(F.when(y == 0, 1)).alias("legit"),
        F.grouping("ProductCD").alias("_is_all"),
    )
    costs = ev.DEFAULT_COSTS
    rows = F.col("frauds") + F.col("legit")
    fraud_rate = safe_ratio(F.col("frauds"), rows)
    recall = safe_ratio(F.col("tp"), F.col("frauds"))
    fpr = safe_ratio(F.col("fp"), F.col("legit"))
    caught = recall * costs.daily_volume * fraud_rate
    saving = caught * costs.missed_fraud
    alarm = fpr * costs.daily_volume * (1 - fraud_rate) * costs.false_alarm
    return seg.select(
        RUN,
        F.when(F.col("_is_all") == 1, F.lit("ALL")).otherwise(F.col("ProductCD")).alias("segment"),
        fraud_rate.alias("fraud_rate"), recall.alias("recall"), fpr.alias("fpr"),
        F.bround(caught, 0).alias("caught"), F.bround(saving, 0).alias("saving"),
        F.bround(alarm, 0).alias("false_alarm_cost"), F.bround(saving - alarm, 0).alias("net_benefit"),
        (saving / running_cost).alias("return_per_cost"),
    )


def _metrics_at(scored: DataFrame, thresholds: DataFrame, point_col: str) -> DataFrame:
    """Confusion-derived figures per (run, point) at the given thresholds."""
    joined = scored.join(F.broadcast(thresholds), RUN)
    flagged = F.col("score") >= F.col("threshold")
    y = F.col("label")
    conf = joined.groupBy(RUN, point_col, "threshold").agg(
        F.count(F.when(flagged & (y == 1), 1)).alias("tp"),
        F.count(F.when(flagged & (y == 0), 1)).alias("fp"),
        F.count(F.when(~flagged & (y == 1), 1)).alias("fn"),
        F.count(F.when(~flagged & (y == 0), 1)).alias("tn"))
    r = ev.rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return conf.select(RUN, point_col, "threshold", r["recall"].alias("recall"),
                       r["precision"].alias("precision"), r["fpr"].alias("fpr"),
                       F.round(ev.expected_loss(F.col("fn"), F.col("fp"), n), 2).alias("daily_loss"))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion against each finished challenger at cost-optimal and 95%-precision thresholds."""
    runs = tables.model_runs(spark, data_dir)
    scored = scored_rows(spark, data_dir)
    is_champ = F.coalesce(F.col("tags").getItem(CHAMPION_TAG) == "true", F.lit(False))
    members = runs.where(is_champ | (F.col("status") == "FINISHED")).select(
        RUN, is_champ.alias("is_champion"),
        F.col("metrics").getItem("auc_roc").alias("recorded_auc"))
    scored = scored.join(members.select(RUN), RUN, "left_semi")
    cost = ev.operating_points(scored, RUN).where(F.col("option") == "cost_optimal").select(
        RUN, F.lit("cost_optimal").alias("point"), "threshold")
    p95 = ev.recall_at_precision(scored, RUN, 0.95).select(RUN, F.lit("p95").alias("point"),
                                                           "threshold")
    points = _metrics_at(scored, cost.unionByName(p95), "point")
    auc = ev.roc_auc(scored, RUN).select(RUN, "auc")
    out = points.join(members, RUN).join(auc, RUN, "left")
    champ_recall = out.where(F.col("is_champion") & (F.col("point") == "p95")).agg(
        F.max("recall").alias("_champ_recall"))
    from txnrisk.operators.common import attach_totals
    out = attach_totals(out, champ_recall)
    p95_recall = F.max(F.when(F.col("point") == "p95", F.col("recall"))).over(
        Window.partitionBy(RUN))
    wins = (~F.col("is_champion")) & F.coalesce(
        p95_recall - F.col("_champ_recall") >= 0.01 - 1e-12, F.lit(False))
    return out.select(
        RUN, "point", "is_champion", "threshold", "recall", "precision", "fpr", "daily_loss",
        "auc", "recorded_auc",
        F.coalesce(F.abs(F.col("auc") - F.col("recorded_auc")) < 1e-6, F.lit(False))
         .alias("auc_matches"),
        wins.alias("wins"))


def benchmark_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run at its best-F1 threshold beside a majority-class predictor."""
    scored = scored_rows(spark, data_dir)
    thr = ev.best_f1(scored, RUN).select(RUN, "threshold")
    auc = ev.roc_auc(scored, RUN).select(RUN, F.coalesce("auc", F.lit(0.5)).alias("auc"))
    runs_part = _floor_metrics(scored, thr).join(auc, RUN)
    # Majority predictor: every scored payment once, scored with the most frequent label.
    ids = scored.select("TransactionID", "label").dropDuplicates(["TransactionID"])
    counts = ids.agg(F.count(F.when(F.col("label") == 1, 1)).alias("_p"),
                     F.count(F.when(F.col("label") == 0, 1)).alias("_n"))
    from txnrisk.operators.common import attach_totals
    majority = attach_totals(ids, counts).select(
        F.lit("majority_class").alias(RUN), "TransactionID", "label",
        F.when(F.col("_p") > F.col("_n"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("score"))
    m_thr = majority.select(RUN).distinct().withColumn("threshold", F.lit(0.5))
    m_part = _floor_metrics(majority, m_thr).withColumn("auc", F.lit(0.5))
    return runs_part.unionByName(m_part).select(RUN, "threshold", "auc", "recall", "precision")


def _floor_metrics(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    conf = ev.confusion_at(scored, thresholds, RUN)
    return conf.select(
        RUN, "threshold", safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"), zero=None).alias("precision"))


def subgroup_recall(spark: SparkSession, data_dir: str, min_rows: int = 50,
                    max_drop: float = 0.10) -> DataFrame:
    """Recall per device type and amount quartile band, failing groups well below overall."""
    scored = scored_rows(spark, data_dir, extra=("TransactionAmt",))
    ident = tables.payment_identity(spark, data_dir).select("TransactionID", "DeviceType")
    rows = join_large(scored.join(run_thresholds(spark, data_dir), RUN), ident, "TransactionID", "left")
    edges = exact_quantiles(rows, [RUN], "TransactionAmt", [0.25, 0.5, 0.75],
                            ["_q1", "_q2", "_q3"]).select(
        RUN, F.array("_q1", "_q2", "_q3").alias("_q"))
    rows = rows.join(F.broadcast(edges), RUN)
    amt = F.col("TransactionAmt")
    band = (F.when(amt.isNull(), None).when(amt <= F.col("_q")[0], 1)
            .when(amt <= F.col("_q")[1], 2).when(amt <= F.col("_q")[2], 3).otherwise(4))
    flagged = (F.col("score") >= F.col("threshold"))
    y = F.col("label")
    labelled = rows.select(
        RUN, flagged.alias("_f"), y,
        F.array_compact(F.array(
            F.when(F.col("DeviceType").isNotNull(), F.concat(F.lit("device="), F.col("DeviceType"))),
            F.when(band.isNotNull(), F.concat(F.lit("amt_band_"), band.cast("string"))),
        )).alias("_groups"))
    overall = labelled.groupBy(RUN).agg(safe_ratio(
        F.count(F.when(F.col("_f") & (y == 1), 1)), F.count(F.when(y == 1, 1))).alias("overall_recall"))
    groups = labelled.select(RUN, "_f", "label", F.explode("_groups").alias("group_name")).groupBy(
        RUN, "group_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(y == 1, 1)).alias("frauds"),
        F.count(F.when(F.col("_f") & (y == 1), 1)).alias("_caught"))
    out = groups.where(F.col("rows") >= min_rows).join(overall, RUN)
    recall = safe_ratio(F.col("_caught"), F.col("frauds"), zero=None)
    return out.select(RUN, "group_name", "rows", "frauds", recall.alias("recall"), "overall_recall",
                      (recall >= F.col("overall_recall") - max_drop).alias("passed"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs with parameters, recorded metrics and ROC AUC recomputed from stored predictions."""
    runs = tables.model_runs(spark, data_dir)
    auc = ev.roc_auc(scored_rows(spark, data_dir), RUN).select(RUN, "auc")
    out = runs.join(auc, RUN, "left")
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col(RUN))
    ranked = out.select(RUN, "model_name", "status", "params",
                        F.col("metrics").alias("recorded_metrics"), "auc",
                        F.row_number().over(order).cast("int").alias("rank"))
    return ranked.withColumn("best", (F.col("rank") == 1) & F.col("auc").isNotNull())


def decision_bands(spark: SparkSession, data_dir: str, threshold: float = 0.19,
                   hold_edge: float = 0.70) -> DataFrame:
    """Route every stored score to APPROVE, REVIEW or HOLD with a confidence level."""
    s = F.col("score")
    bad = s.isNull() | F.isnan(s)
    return tables.run_scores(spark, data_dir).select(
        RUN, "TransactionID", "score",
        F.when(~bad, decision_band(s, F.lit(threshold), hold_edge)).alias("decision"),
        F.when(~bad, confidence_level(s, F.lit(threshold))).alias("confidence"),
        bad.alias("rejected"))
