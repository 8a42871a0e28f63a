"""Calibrated scores, category rates and the stability index."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, run_sql
from txnrisk.operators import drift
from txnrisk.operators.isotonic import pool
from txnrisk.plans import monitoring, stored
from txnrisk.plans.sql import feature_sql
from txnrisk.sources import tables


def best_fit(n, positives):
    """The isotonic fit by its min-max formula over all stretches of values."""
    n, positives = np.array(n), np.array(positives)
    def mean(a, b):
        return positives[a:b + 1].sum() / n[a:b + 1].sum()
    return [max(min(mean(a, b) for b in range(k, len(n))) for a in range(k + 1)) for k in range(len(n))]


def test_calibration_equals_min_max_formula(spark):
    pick = random.Random(3)
    rows = [(run, round(pick.random(), 2), pick.randint(0, 1)) for run in ("a", "b") for _ in range(300)]
    rows += [("one class", 0.3, 1), ("one class", 0.9, 1), ("single", 0.5, 0)]
    path = stored.fresh_storage_path(spark, "test-calibration")
    found = stored.calibrated_scores(spark.createDataFrame(rows, "run_id string, score double, label int"), path).toPandas()
    data = pd.DataFrame(rows, columns=["run_id", "score", "label"])
    for run, part in data.groupby("run_id"):
        counts = part.groupby("score")["label"].agg(["size", "sum"])
        got = found[found.run_id == run].sort_values("score")
        assert got["score"].tolist() == counts.index.tolist()
        assert got["n"].tolist() == counts["size"].tolist()
        assert got["calibrated"].tolist() == pytest.approx(best_fit(counts["size"], counts["sum"]))


def test_values_pool_until_means_rise():
    n, hits = np.array([2, 1, 3, 1, 1, 4]), np.array([1, 1, 0, 1, 0, 4])
    assert pool(n, hits).tolist() == [0, 0, 0, 3, 3, 5]
    assert pool(n[:0], hits[:0]).tolist() == []


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_calibration_laws(spark, where):
    found = stored.calibrate_scores(spark, odd_dir() if where == "odd" else sf_dir(where)).toPandas()
    assert len(found) and not found.duplicated(["run_id", "score"]).any()
    for _, run in found.sort_values("score").groupby("run_id"):
        assert (run["n"] * run["calibrated"]).sum() == pytest.approx(run["frauds"].sum())
        assert run["calibrated"].is_monotonic_increasing


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_category_rates_equal_counting(spark, where):
    data = odd_dir() if where == "odd" else sf_dir(where)
    found = stored.encode_categories(spark, data).toPandas().set_index("TransactionID")
    rows = tables.ingest_payments(spark, data).toPandas().set_index("TransactionID")
    assert len(found) == len(rows) and found["fold"].value_counts().pipe(lambda c: c.max() - c.min()) <= 1
    fold, label = found["fold"].reindex(rows.index), rows["isFraud"].fillna(0)
    for name in ("ProductCD", "R_emaildomain", "M4", "id_31", "DeviceInfo"):
        values = rows[name].astype(object).where(rows[name].notna(), "no value")
        for k in range(5):
            other = fold != k
            rates = label[other].groupby(values[other]).agg(lambda y: (y.sum() + 1) / (len(y) + 2))
            expected = values[~other].map(rates).fillna((label[other].sum() + 1) / (other.sum() + 2))
            np.testing.assert_allclose(found[f"{name}_rate"].reindex(expected.index), expected.astype(float))


def test_stability_index_by_hand(spark):
    baseline = spark.createDataFrame([("x", float(v), 1) for v in range(1, 11)], "name string, value double, n long")
    edges, bins = drift.stability_bins(baseline)
    assert edges.first()["edges"] == [float(v) for v in range(1, 10)]
    live = drift.in_bins(spark.createDataFrame([(1, "x", 0.5, 5), (1, "x", 99.0, 5)],
                                               "as_of int, name string, value double, n long"), edges)
    grid = spark.createDataFrame([(1, "x"), (2, "x")], "as_of int, name string")
    found = {r["as_of"]: r for r in drift.stability_index(live, bins, grid).collect()}
    expected = 2 * 0.4 * np.log(5) + 8 * (0.0001 - 0.1) * np.log(0.001)
    assert found[1]["psi"] == pytest.approx(expected) and found[1]["drifted"]
    assert (found[2]["live_values"], found[2]["psi"], found[2]["drifted"]) == (0, None, None)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_population_stability_equals_sql(spark, where):
    data = odd_dir() if where == "odd" else sf_dir(where)
    found = monitoring.population_stability(spark, data).toPandas()
    assert_same(found, run_sql(data, feature_sql("population_stability")), ["as_of", "name"])
