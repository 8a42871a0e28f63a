"""Triage narratives, agent records, feature parity and explanations on small made-up tables."""

import json
import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import odd_dir, sf_dir
from txnrisk.functions.payments import ENGINEERED_FEATURES
from txnrisk.operators import treeshap
from txnrisk.plans import modeling, monitoring, stored
from txnrisk.session import checkpoint_root


def test_every_held_payment_has_one_agent_record_with_its_narrative(spark):
    for data in (sf_dir("sf0.01"), odd_dir()):
        before = set(os.listdir(checkpoint_root(spark)))
        told = {r["transaction_id"]: r for r in stored.triage_narratives(spark, data).collect()}
        [new] = {n for n in os.listdir(checkpoint_root(spark)) if n.startswith("triage-")} - before
        records = spark.read.parquet(os.path.join(checkpoint_root(spark), new, "audit")).collect()
        assert len(records) == len(told) > 0
        for record in records:
            row, body = told[record["transaction_id"]], json.loads(record["body"])
            assert record["stage"] == "agent" and body["fca_narrative"] == row["narrative"]
            for part in (row["decision"], f"{row['fraud_probability']:.3f}", row["signals"]):
                assert part in row["narrative"]


def test_feature_parity_counts(spark):
    """Ids 1 to 4 are in both tables: equal, within 1 %, apart, and present on one side only."""
    def table(values):
        rows = spark.createDataFrame(values, "transaction_id string, v double")
        return rows.select("transaction_id", *[
            (F.col("v") if n == ENGINEERED_FEATURES[0] else F.lit(None).cast("double")).alias(n)
            for n in ENGINEERED_FEATURES])

    live = table([("1", 0.0), ("2", 100.0), ("3", 10.0), ("4", None), ("5", 1.0)])
    again = table([("1", 0.0), ("2", 99.5), ("3", 7.0), ("4", 2.0), ("6", 1.0)])
    found = {r["feature"]: tuple(r)[1:] for r in monitoring.feature_parity_from(live, again).collect()}
    assert len(found) == len(ENGINEERED_FEATURES)
    assert found.pop(ENGINEERED_FEATURES[0]) == (3, 1, 1, 1 / 3, 3.0, False)
    assert set(found.values()) == {(0, 0, 0, None, None, True)}


def test_leading_reasons_follow_the_size_of_contributions(spark):
    """One split at 0.5 on the second of three inputs: only that input contributes."""
    stump = treeshap.Tree(left=np.array([1, -1, -1]), right=np.array([2, -1, -1]), feature=np.array([1, -1, -1]),
                          threshold=np.array([0.5, 0.0, 0.0]), value=np.array([0.0, -1.0, 3.0]),
                          cover=np.array([4.0, 2.0, 2.0]))
    rows = spark.createDataFrame([(1, [9.0, 0.0, 9.0]), (2, [9.0, 1.0, 9.0])], "id int, inputs array<double>")
    explained = rows.withColumn("shap", treeshap.shap_array(F.col("inputs"), [stump], 1))
    top = explained.select("id", F.inline(modeling.leading_reasons(
        F.col("inputs"), F.col("shap"), ["c", "b", "a"], 2))).orderBy("id", "rank").collect()
    assert [(r["id"], r["rank"], r["feature"], r["value"], r["contribution"], r["direction"]) for r in top] == [
        (1, 1, "b", 0.0, -2.0, "decreases"), (1, 2, "a", 9.0, 0.0, "decreases"),
        (2, 1, "b", 1.0, 2.0, "increases"), (2, 2, "a", 9.0, 0.0, "decreases")]
