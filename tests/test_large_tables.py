"""How joins are planned: tables that grow with the payments are never copied to every executor."""

import pytest
from pyspark.sql import DataFrame

from tests.conftest import sf_dir
from txnrisk.plans import evaluation, preparation
from txnrisk.sources import tables


def joins(df: DataFrame, kind: str) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if f"{kind} [" in line]


@pytest.mark.parametrize("query", [
    evaluation.benchmark_floor,
    evaluation.binned_roc_auc,
    evaluation.champion_challenger,
    preparation.undersample,
    evaluation.subgroup_recall,
    evaluation.pr_curve,
    evaluation.roc_auc,
    evaluation.run_leaderboard,
])
def test_payments_are_not_broadcast(spark, query):
    df = query(spark, sf_dir("sf0.001"))
    assert joins(df, "SortMergeJoin")
    assert not [line for line in joins(df, "BroadcastHashJoin") if "[TransactionID#" in line]


def test_repeated_payments_are_dropped_without_aggregating_columns(spark, tmp_path):
    rows = [(1, 5.0, "a"), (1, 5.0, "a"), (2, float("nan"), None), (None, 7.0, "c"), (None, 7.0, "c")]
    spark.createDataFrame(rows, "TransactionID long, TransactionAmt double, ProductCD string") \
        .write.parquet(f"{tmp_path}/payments.parquet")
    df = tables.payments(spark, str(tmp_path))
    assert "Aggregate" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(1, 5.0, "a"), (2, None, None), (None, 7.0, "c")], key=str)
