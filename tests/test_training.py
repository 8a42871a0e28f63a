"""Boosted trees: both ways to grow them agree, seeds matter, and the best round is kept."""

from dataclasses import replace

import numpy as np
import pytest

from txnrisk.operators import gbt

SMALL = gbt.GBTSettings(max_iter=60, max_depth=3, step_size=0.5, patience=5)


@pytest.fixture(scope="module")
def made_up():
    # Made-up inputs: two of five carry a noisy signal, one has few values.
    source = np.random.default_rng(1)
    x = source.normal(size=(900, 5))
    x[:, 4] = np.round(x[:, 4])
    return x, (x[:, 0] + x[:, 1] + source.normal(size=900) > 0).astype(int)


@pytest.fixture(scope="module")
def rows(spark, made_up):
    x, y = made_up
    data = [(k, "validation" if k % 3 == 0 else "train", int(y[k]), x[k].tolist()) for k in range(900)]
    return spark.createDataFrame(data, "TransactionID long, split string, label int, inputs array<double>").cache()


def losses(model, x, y):
    margin, found = np.zeros(len(x)), []
    for tree in [None, *model.trees]:
        if tree is not None:
            margin += tree.value[gbt.leaf_of(tree, x, tree.threshold)]
        found.append(np.logaddexp(0, np.where(y == 1, -margin, margin)) @ np.where(y == 1, (y == 0).sum() / y.sum(), 1))
    return np.array(found)


def nodes(model):
    return [np.stack([t.left, t.feature, t.threshold, t.value, t.cover]).tolist() for t in model.trees]


def test_one_block_and_many_blocks_give_the_same_trees(rows, monkeypatch):
    fits = {f"{data}-{seed}": (data, replace(SMALL, seed=seed)) for data in "ab" for seed in (1, 2)}
    both = rows.selectExpr("*", "'a' as data").union(rows.where("TransactionID % 7 > 0").selectExpr("*", "'b' as data"))
    whole = gbt.fit_all(both, fits)
    monkeypatch.setattr(gbt, "BLOCK_ROWS", 200)
    monkeypatch.setattr(gbt, "CHECKPOINT_ROUNDS", 4)
    spread = gbt.fit_all(both.repartition(5), fits)
    assert {n: nodes(m) for n, m in whole.items()} == {n: nodes(m) for n, m in spread.items()}
    assert len({str(nodes(m)) for m in whole.values()}) == 4


def test_rounds_go_on_after_one_worse_and_the_best_is_kept(rows, made_up):
    x, y = (part[::3] for part in made_up)
    noisy = replace(SMALL, row_share=0.1, step_size=0.3, patience=15)
    kept = losses(gbt.fit(rows, noisy), x, y)
    longer = losses(gbt.fit(rows, replace(noisy, patience=60)), x, y)
    assert len(longer) - 1 == longer.argmin() and len(kept) - 1 == kept.argmin()
    assert (np.diff(kept) > 0).any(), "loss rises in between"
    assert len(kept) <= len(longer) and np.allclose(kept, longer[:len(kept)])


def test_first_split_is_the_best_one(rows, made_up):
    x, y = (np.delete(part, np.arange(0, 900, 3), axis=0) for part in made_up)
    plain = gbt.GBTSettings(max_iter=1, max_depth=1, row_share=1.0, column_share=1.0)
    tree = gbt.fit(rows, plain).trees[0]
    weight = np.where(y == 1, (y == 0).sum() / y.sum(), 1.0)
    slope, curve = (0.5 - y) * weight, 0.25 * weight

    def gain(feature, limit):
        left = x[:, feature] <= limit
        return sum(slope[s].sum() ** 2 / (curve[s].sum() + 1) for s in (left, ~left))

    edges = [np.unique(np.sort(c)[(np.arange(1, 32) * len(x)) // 32]) for c in x.T]
    best = max((gain(f, e), f, e) for f in range(5) for e in edges[f])
    assert (tree.feature[0], tree.threshold[0]) == best[1:]
    left = x[:, tree.feature[0]] <= tree.threshold[0]
    assert tree.value[1] == pytest.approx(-0.05 * slope[left].sum() / (curve[left].sum() + 1), abs=1e-6)


def test_stored_models_score_as_before(spark, rows, tmp_path):
    model = gbt.fit(rows, SMALL)
    gbt.save(spark, model, gbt.Manifest(["a"], [0.0], 0.5, "v"), str(tmp_path / "m"))
    again, manifest = gbt.load(spark, str(tmp_path / "m"))
    assert manifest.model_version == "v" and nodes(again) == nodes(model)
    scores = [[r["score"] for r in gbt.score(m, rows).orderBy("TransactionID").collect()] for m in (model, again)]
    assert scores[0] == scores[1] and 0 < min(scores[0]) < max(scores[0]) < 1


def test_one_class_gives_no_trees(rows):
    assert gbt.fit(rows.where("label = 0"), SMALL).trees == []


def test_a_data_set_of_several_blocks_is_fitted_without_a_job_per_level(spark):
    made_up = spark.range(150_000).selectExpr(
        "if(id % 5 = 0, 'validation', 'train') as split", "cast(id % 7 = 0 as int) as label",
        "array(cast(id % 7 + id % 3 as double), cast(id % 11 as double)) as inputs")
    spark.sparkContext.setJobGroup("one-fit", "")
    try:
        model = gbt.fit(made_up, replace(SMALL, max_iter=20, patience=20))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-fit"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.trees and jobs < 20
