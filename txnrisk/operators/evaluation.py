"""Evaluation of scored tables: confusion counts, curves, sweeps and operating points.

Everything takes a scored table with a group column (a run, a model, a fold),
a 0/1 label and a score; a row is flagged when ``score >= threshold``.
Per-row work is one aggregation pass; curves use the distributed running totals
of ``ranking``; grid sweeps bucket each row once against the grid and then work
on a table of at most (groups x grid) rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import safe_ratio
from txnrisk.operators.ranking import exact_auc, label_counts, value_prefix_sums


@dataclass(frozen=True)
class Costs:
    """Business costs: a missed fraud, a false alarm, and the daily volume projected."""
    missed_fraud: float = 125.0
    false_alarm: float = 25.0
    daily_volume: float = 100_000.0
    max_fpr: float = 0.05


DEFAULT_COSTS = Costs()
GRID_STEPS = 100  # thresholds 0.01 .. 0.99


def rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """precision, recall, f1, fpr, fnr with 0 for a zero denominator."""
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return {
        "precision": precision,
        "recall": recall,
        "f1": safe_ratio(2 * precision * recall, precision + recall),
        "fpr": safe_ratio(fp, fp + tn),
        "fnr": safe_ratio(fn, fn + tp),
    }


def expected_loss(fn: Column, fp: Column, n: Column, costs: Costs = DEFAULT_COSTS) -> Column:
    """Daily projection of (missed fraud + false alarm) cost per scored row."""
    return (safe_ratio(fn, n) * costs.missed_fraud
            + safe_ratio(fp, n) * costs.false_alarm) * costs.daily_volume


def confusion_at(scored: DataFrame, thresholds: DataFrame, group: str,
                 extra_groups: tuple[str, ...] = ()) -> DataFrame:
    """tp, fp, fn, tn per group at each group's threshold (a column of ``thresholds``)."""
    joined = scored.join(F.broadcast(thresholds), group)
    flagged = F.col("score") >= F.col("threshold")
    y = F.col("label")
    return joined.groupBy(group, *extra_groups, "threshold").agg(
        F.count(F.when(flagged & (y == 1), 1)).alias("tp"),
        F.count(F.when(flagged & (y == 0), 1)).alias("fp"),
        F.count(F.when(~flagged & (y == 1), 1)).alias("fn"),
        F.count(F.when(~flagged & (y == 0), 1)).alias("tn"),
    )


def with_rates(confusion: DataFrame) -> DataFrame:
    r = rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return confusion.select("*", *[c.alias(k) for k, c in r.items()])


def pr_points(scored: DataFrame, group: str, n_buckets: int = 64) -> DataFrame:
    """One row per group and distinct score: tp, fp at threshold = that score, and totals."""
    counts = label_counts(scored, [group], "score", "label")
    ranked = value_prefix_sums(counts, [group], "score", ["pos", "neg"], n_buckets)
    tp = F.col("pos_total") - F.col("pos_below")
    fp = F.col("neg_total") - F.col("neg_below")
    return ranked.select(
        group, F.col("score").alias("threshold"), "pos",
        tp.alias("tp"), fp.alias("fp"),
        F.col("pos_total").alias("positives"), F.col("neg_total").alias("negatives"),
    )


def pr_curve(scored: DataFrame, group: str) -> DataFrame:
    pts = pr_points(scored, group)
    n = F.col("positives") + F.col("negatives")
    return pts.select(
        group, "threshold", "tp", "fp",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("positives")).alias("recall"),
        safe_ratio(F.col("positives"), n).alias("prevalence"),
    )


def average_precision(scored: DataFrame, group: str) -> DataFrame:
    """Step-sum average precision: each distinct threshold's precision weighted by the recall it adds."""
    pts = pr_points(scored, group)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    gain = F.col("pos") / F.col("positives")
    return pts.groupBy(group).agg(
        F.sum(F.when(F.col("positives") > 0, gain * precision)).alias("_ap"),
        F.max("positives").alias("_p"),
    ).select(group, F.when(F.col("_p") > 0, F.col("_ap")).alias("average_precision"))


def recall_at_precision(scored: DataFrame, group: str, target: float = 0.95) -> DataFrame:
    """Best recall with precision >= target on the exact curve, lowest such threshold."""
    curve = pr_curve(scored, group)
    ok = F.col("precision") >= target
    agg = curve.groupBy(group).agg(
        F.max_by(F.struct("recall", "threshold", "precision"),
                 F.when(ok, F.struct(F.col("recall"), -F.col("threshold")))).alias("_best"),
        F.count(F.when(ok, 1)).alias("_n_ok"),
        F.max("precision").alias("_max_precision"),
    )
    reachable = F.col("_n_ok") > 0
    return agg.select(
        group, F.lit(float(target)).alias("target"),
        F.when(reachable, F.col("_best.recall")).otherwise(F.lit(0.0)).alias("recall"),
        F.when(reachable, F.col("_best.threshold")).otherwise(F.lit(1.0)).alias("threshold"),
        F.when(reachable, F.col("_best.precision")).otherwise(F.col("_max_precision"))
         .alias("precision"),
        reachable.alias("reachable"),
    )


def best_f1(scored: DataFrame, group: str) -> DataFrame:
    """Point of the exact curve with the highest F1, ties to the lowest threshold."""
    curve = pr_curve(scored, group)
    f1 = 2 * F.col("precision") * F.col("recall") / F.greatest(
        F.col("precision") + F.col("recall"), F.lit(1e-12))
    return curve.withColumn("f1", f1).groupBy(group).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold")))
         .alias("_b")).select(group, F.col("_b.threshold").alias("threshold"),
                              F.col("_b.f1").alias("f1"))


def grid_bucket(score: Column, steps: int = GRID_STEPS) -> Column:
    """Largest k in 0..steps-1 with k/steps <= score, exact for the decimal grid.

    ``k / steps`` is the correctly rounded double of the grid literal, so the
    adjustment after ``floor`` makes the comparison identical to ``score >= k/steps``.
    """
    k0 = F.floor(score * steps)
    k1 = (F.when((k0 + 1) / F.lit(float(steps)) <= score, k0 + 1)
          .when(k0 / F.lit(float(steps)) > score, k0 - 1).otherwise(k0))
    return F.least(F.greatest(k1, F.lit(0)), F.lit(steps - 1)).cast("int")


def threshold_grid_counts(scored: DataFrame, group: str, steps: int = GRID_STEPS) -> DataFrame:
    """Per group and grid threshold k/steps (k = 1..steps-1): tp, fp, fn, tn, n.

    Each row is bucketed once; the running totals run over at most ``steps`` rows
    per group.
    """
    y = F.col("label")
    buckets = scored.select(group, grid_bucket(F.col("score"), steps).alias("k"), y).groupBy(
        group, "k").agg(F.count(F.when(y == 1, 1)).alias("_p"), F.count(F.when(y == 0, 1)).alias("_n"))
    totals = buckets.groupBy(group).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"))
    grid = totals.select(group, "positives", "negatives",
                         F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("k"))
    cells = grid.join(buckets, [group, "k"], "left").fillna(0, ["_p", "_n"])
    from_top = Window.partitionBy(group).orderBy(F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    tp = F.sum("_p").over(from_top)
    fp = F.sum("_n").over(from_top)
    # Rows in bucket 0 are never flagged on the grid, so they only enter the totals.
    out = cells.select(group, (F.col("k") / F.lit(float(steps))).alias("threshold"), "k",
                       "positives", "negatives", tp.alias("tp"), fp.alias("fp"))
    return out.select("*", (F.col("positives") - F.col("tp")).alias("fn"),
                      (F.col("negatives") - F.col("fp")).alias("tn"),
                      (F.col("positives") + F.col("negatives")).alias("n"))


def threshold_sweep(scored: DataFrame, group: str, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    g = threshold_grid_counts(scored, group)
    r = rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    fpr = safe_ratio(F.col("fp"), F.col("negatives"))
    return g.select(
        group, "threshold", r["recall"].alias("recall"), r["precision"].alias("precision"),
        r["f1"].alias("f1"), expected_loss(F.col("fn"), F.col("fp"), F.col("n"), costs)
        .alias("expected_loss"), "fn", "fp", fpr.alias("fpr"),
        (fpr <= costs.max_fpr).alias("acceptable"),
    )


def operating_points(scored: DataFrame, group: str, costs: Costs = DEFAULT_COSTS,
                     high_precision: float = 0.95, min_precision: float = 0.50) -> DataFrame:
    """Least loss; best recall at precision >= 0.95; best recall at precision > 0.50.

    Picked over the grid sweep, ties to the lowest threshold, with fallbacks when
    no threshold qualifies.
    """
    sweep = threshold_sweep(scored, group, costs)
    row = F.struct("threshold", "recall", "precision", "f1", "expected_loss", "fpr", "acceptable")
    low_t = -F.col("threshold")
    hp = F.col("precision") >= high_precision
    mp = F.col("precision") > min_precision
    agg = sweep.groupBy(group).agg(
        F.min_by(row, F.struct(F.col("expected_loss"), F.col("threshold"))).alias("cost_optimal"),
        F.max_by(row, F.when(hp, F.struct(F.col("recall"), low_t))).alias("_hp"),
        F.max_by(row, F.struct(F.col("precision"), low_t)).alias("_hp_fb"),
        F.count(F.when(hp, 1)).alias("_n_hp"),
        F.max_by(row, F.when(mp, F.struct(F.col("recall"), low_t))).alias("_mp"),
        F.max_by(row, F.struct(F.col("recall"), low_t)).alias("_mp_fb"),
        F.count(F.when(mp, 1)).alias("_n_mp"),
    )
    options = F.array(
        F.struct(F.lit("cost_optimal").alias("option"), F.col("cost_optimal").alias("p"),
                 F.lit(False).alias("fallback")),
        F.struct(F.lit("high_precision_95").alias("option"),
                 F.when(F.col("_n_hp") > 0, F.col("_hp")).otherwise(F.col("_hp_fb")).alias("p"),
                 (F.col("_n_hp") == 0).alias("fallback")),
        F.struct(F.lit("max_recall_p50").alias("option"),
                 F.when(F.col("_n_mp") > 0, F.col("_mp")).otherwise(F.col("_mp_fb")).alias("p"),
                 (F.col("_n_mp") == 0).alias("fallback")),
    )
    exploded = agg.select(group, F.explode(options).alias("o"))
    return exploded.select(
        group, F.col("o.option").alias("option"), F.col("o.p.threshold").alias("threshold"),
        F.col("o.p.recall").alias("recall"), F.col("o.p.precision").alias("precision"),
        F.col("o.p.f1").alias("f1"), F.col("o.p.expected_loss").alias("expected_loss"),
        F.col("o.p.fpr").alias("fpr"), F.col("o.p.acceptable").alias("acceptable"),
        F.col("o.fallback").alias("fallback"),
    )


def recall_under_fpr(scored: DataFrame, group: str, max_fpr: float = 0.10,
                     default_threshold: float = 0.5) -> DataFrame:
    """Grid threshold with the best recall while fpr <= max_fpr; 0.5 when none qualifies."""
    g = threshold_grid_counts(scored, group)
    recall = safe_ratio(F.col("tp"), F.col("positives"))
    fpr = safe_ratio(F.col("fp"), F.col("negatives"))
    pts = g.select(group, "threshold", "k", recall.alias("recall"), fpr.alias("fpr"))
    ok = F.col("fpr") <= max_fpr
    default_k = int(round(default_threshold * GRID_STEPS))
    row = F.struct("threshold", "recall", "fpr")
    agg = pts.groupBy(group).agg(
        F.max_by(row, F.when(ok, F.struct(F.col("recall"), -F.col("threshold")))).alias("_best"),
        F.count(F.when(ok, 1)).alias("_n_ok"),
        F.max(F.when(F.col("k") == default_k, row)).alias("_default"),
    )
    q = F.col("_n_ok") > 0
    pick = F.when(q, F.col("_best")).otherwise(F.col("_default"))
    return agg.select(group, pick["threshold"].alias("threshold"), pick["recall"].alias("recall"),
                      pick["fpr"].alias("fpr"), q.alias("qualified"))


def binned_auc(scored: DataFrame, group: str, n_bins: int = 1000) -> DataFrame:
    """ROC area from at most ``n_bins`` equal-width score bins per group.

    Pairs inside one bin count one half, so the error is at most the share of
    positive-negative pairs that share a bin. Work after the single pass over
    rows is on groups x bins.
    """
    y = F.col("label")
    span = scored.groupBy(group).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((F.col("score") - F.col("_lo")) / width * n_bins),
                                  F.lit(n_bins - 1))).otherwise(F.lit(0)).cast("int")
    binned = scored.join(F.broadcast(span), group).select(group, b.alias("bin"), y)
    counts = binned.groupBy(group, "bin").agg(F.count(F.when(y == 1, 1)).alias("pos"),
                                              F.count(F.when(y == 0, 1)).alias("neg"))
    return exact_auc_from_counts(counts, group, "bin").withColumnRenamed("auc", "auc_approx")


def exact_auc_from_counts(counts: DataFrame, group: str, value: str) -> DataFrame:
    """ROC area from a small (group, value, pos, neg) table via an ordinary window."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("*", F.coalesce(F.sum("neg").over(w), F.lit(0)).alias("_below"))
    agg = ranked.groupBy(group).agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") * 0.5)).alias("_w"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("_neg"))
    pairs = F.col("positives").cast("double") * F.col("_neg")
    return agg.select(group, (F.col("positives") + F.col("_neg")).alias("n"), "positives",
                      F.when(pairs > 0, F.col("_w") / pairs).alias("auc"))


def roc_auc(scored: DataFrame, group: str) -> DataFrame:
    return exact_auc(scored, [group], "score", "label")
