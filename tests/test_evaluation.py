import pytest

from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, run_sql
from txnrisk.plans import evaluation
from txnrisk.plans.sql import reference_sql

CASES = [
    ("confusion_metrics", ["run_id"]),
    ("roc_auc", ["run_id"]),
    ("pr_curve", ["run_id", "threshold"]),
    ("average_precision", ["run_id"]),
    ("threshold_sweep", ["run_id", "threshold"]),
    ("decision_bands", ["run_id", "TransactionID"]),
    ("recall_under_fpr", ["run_id"]),
    ("run_leaderboard", ["run_id"]),
    ("expected_loss", ["run_id"]),
    ("recall_at_precision", ["run_id"]),
    ("best_f1_threshold", ["run_id"]),
    ("operating_points", ["run_id", "option"]),
    ("benchmark_floor", ["run_id"]),
    ("champion_challenger", ["run_id", "point"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, key, where):
    data = odd_dir() if where == "odd" else sf_dir(where)
    actual = getattr(evaluation, name)(spark, data).toPandas()
    expected = run_sql(data, reference_sql(name))
    assert_same(actual, expected, key, tol=1e-9)


def test_binned_auc_close_to_exact(spark):
    data = sf_dir("sf0.01")
    exact = evaluation.roc_auc(spark, data).toPandas().set_index("run_id")
    approx = evaluation.binned_roc_auc(spark, data).toPandas().set_index("run_id")
    for run, row in exact.iterrows():
        assert abs(approx.at[run, "auc_approx"] - row["auc"]) <= 0.01


def test_average_precision_worked_example(spark):
    # Four made-up scores: .1, .4, .35, .8 with labels 0, 0, 1, 1 give 5/6.
    from txnrisk.operators.evaluation import average_precision
    df = spark.createDataFrame([("r", 0.1, 0), ("r", 0.4, 0), ("r", 0.35, 1), ("r", 0.8, 1)],
                               "run_id string, score double, label int")
    assert average_precision(df, "run_id").first()["average_precision"] == pytest.approx(5 / 6)


def test_auc_handles_ties_and_monotone_transform(spark):
    from txnrisk.operators.evaluation import roc_auc
    rows = [("r", s, y) for s, y in [(0.5, 1), (0.5, 0), (0.2, 0), (0.9, 1), (0.2, 1)]]
    df = spark.createDataFrame(rows, "run_id string, score double, label int")
    # Pairs: (0.5,1) vs 0.5 tie half, vs 0.2 win; 0.9 wins both; 0.2 ties 0.2, loses 0.5.
    assert roc_auc(df, "run_id").first()["auc"] == pytest.approx((1.5 + 2 + 0.5) / 6)
    from pyspark.sql import functions as F
    squashed = df.withColumn("score", F.col("score") * F.col("score"))
    assert roc_auc(squashed, "run_id").first()["auc"] == pytest.approx((1.5 + 2 + 0.5) / 6)


def test_operating_points_and_thresholds_are_consistent(spark):
    data = sf_dir("sf0.01")
    ops = evaluation.operating_points(spark, data).toPandas()
    assert set(ops["option"]) == {"cost_optimal", "high_precision_95", "max_recall_p50"}
    sweep = evaluation.threshold_sweep(spark, data).toPandas()
    for run, grp in sweep.groupby("run_id"):
        best = grp.sort_values(["expected_loss", "threshold"]).iloc[0]
        got = ops[(ops.run_id == run) & (ops.option == "cost_optimal")].iloc[0]
        assert got["threshold"] == best["threshold"]
    rap = evaluation.recall_at_precision(spark, data, 0.25).toPandas()
    assert rap["reachable"].all()
