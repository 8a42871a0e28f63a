"""Seeded splits, folds and samples: exact sizes, layout independence, no resampled test rows."""

import math

from pyspark.sql import functions as F

from txnrisk.operators import sampling as sm
from txnrisk.operators.smote import smote


def _table(spark, n_pos=37, n_neg=413):
    rows = [(i, 1 if i < n_pos else 0, float(i % 7), None if i % 5 == 0 else float(i))
            for i in range(n_pos + n_neg)]
    return spark.createDataFrame(rows, "id long, y int, a double, b double")


def test_split_sizes_are_exact_and_layout_free(spark):
    df = _table(spark)
    one = sm.stratified_split(df.repartition(1), "y", "id")
    many = sm.stratified_split(df.repartition(9), "y", "id")
    assert sorted(one.select("id", "split").collect()) == sorted(many.select("id", "split").collect())
    counts = {(r["y"], r["split"]): r["count"] for r in one.groupBy("y", "split").count().collect()}
    for y, n in ((1, 37), (0, 413)):
        test = math.floor(0.2 * n + 0.5)
        val = math.floor(0.15 * (n - test) + 0.5)
        assert counts[(y, "test")] == test
        assert counts[(y, "validation")] == val
        assert counts[(y, "train")] == n - test - val
    other = sm.stratified_split(df, "y", "id", seed=7)
    assert sorted(other.select("id", "split").collect()) != sorted(one.select("id", "split").collect())


def test_split_ranks_only_ids_and_labels(spark):
    """Other columns are never shuffled by rank, and copies of an id still count one by one."""
    df = _table(spark).unionByName(_table(spark))
    split = sm.stratified_split(df, "y", "id")
    plan = split._jdf.queryExecution().executedPlan().toString()
    by_rank = [line for line in plan.splitlines() if "SortMergeJoin" in line and "_h#" in line]
    wide = split.select("a", "b", "split")._jdf.queryExecution().optimizedPlan().toString()
    assert by_rank
    assert not [line for line in wide.splitlines() if "_h#" in line and (" a#" in line or ",a#" in line or "[a#" in line)]
    counts = {(r["y"], r["split"]): r["count"] for r in split.groupBy("y", "split").count().collect()}
    for y, n in ((1, 74), (0, 826)):
        test = math.floor(0.2 * n + 0.5)
        val = math.floor(0.15 * (n - test) + 0.5)
        assert (counts[(y, "test")], counts[(y, "validation")]) == (test, val)


def test_folds_balanced(spark):
    folds = sm.stratified_folds(_table(spark), "y", "id", 5)
    sizes = {}
    for r in folds.groupBy("y", "fold").count().collect():
        sizes.setdefault(r["y"], []).append(r["count"])
    for s in sizes.values():
        assert max(s) - min(s) <= 1 and len(s) == 5


def test_undersample_and_sample_superset(spark):
    df = _table(spark)
    under = sm.undersample(df, "y", "id")
    c = {r["y"]: r["count"] for r in under.groupBy("y").count().collect()}
    assert c == {1: 37, 0: 37}
    small = {r["id"] for r in sm.sample_rows(df, "id", 10).collect()}
    large = {r["id"] for r in sm.sample_rows(df, "id", 50).collect()}
    assert len(small) == 10 and small <= large
    ranked = {r["id"] for r in sm.sample_rows(df, "id", 50).collect()}
    assert ranked == large


def test_smote_rows_lie_between_parents(spark):
    rows = [(i, 1 if i < 8 else 0, [float(i), float(i * i % 5)]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, y int, v array<double>")
    out = smote(df, id_col="id", label="y", vec_col="v", ratio=1.0, k=3)
    synth = out.where(F.col("is_synthetic")).collect()
    assert len(synth) == 32 - 8
    minority = [r[2] for r in rows if r[1] == 1]
    lo = [min(v[j] for v in minority) for j in range(2)]
    hi = [max(v[j] for v in minority) for j in range(2)]
    for r in synth:
        assert r["id"] is None and r["y"] == 1
        assert all(lo[j] - 1e-9 <= r["v"][j] <= hi[j] + 1e-9 for j in range(2))
    original = out.where(~F.col("is_synthetic")).select("id", "v").collect()
    assert sorted((r["id"], r["v"]) for r in original) == sorted((r[0], r[2]) for r in rows)
