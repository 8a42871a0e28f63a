"""Path-dependent tree SHAP values (Lundberg et al., 2020) for boosted trees.

The recursion over a tree visits the same nodes in the same order for every
row; only the fractions of the row's own path differ. So the algorithm runs
once per tree over a whole Arrow batch, with the per-row quantities held in
NumPy vectors, inside ``mapInPandas``. The size of the tree arrays is bounded by
rounds x 2^(depth+1) nodes, independent of data.

Contributions are in log-odds: for each row they and the bias add up to
log(p / (1 - p)).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Tree:
    left: np.ndarray       # child index or -1
    right: np.ndarray
    feature: np.ndarray    # split feature or -1 at leaves
    threshold: np.ndarray  # go left when x <= threshold
    value: np.ndarray      # leaf value in log-odds
    cover: np.ndarray      # training weight reaching the node


def expected_value(tree: Tree, root: int = 0) -> float:
    """Cover-weighted mean leaf value: the tree's output with no feature known."""
    def walk(i):
        if tree.left[i] < 0:
            return tree.value[i]
        c = tree.cover[i]
        return (tree.cover[tree.left[i]] * walk(tree.left[i])
                + tree.cover[tree.right[i]] * walk(tree.right[i])) / c
    return float(walk(root))


class _Path:
    """The unique feature path of Algorithm 2, with per-row one fractions and weights."""

    def __init__(self, n: int, depth: int):
        self.feature = np.full(depth + 2, -1)
        self.zero = np.zeros(depth + 2)
        self.one = np.zeros((depth + 2, n))
        self.w = np.zeros((depth + 2, n))

    def copy(self) -> "_Path":
        p = _Path.__new__(_Path)
        p.feature, p.zero, p.one, p.w = (self.feature.copy(), self.zero.copy(),
                                         self.one.copy(), self.w.copy())
        return p


def _extend(p: _Path, d: int, zero: float, one: np.ndarray, feature: int) -> None:
    p.feature[d] = feature
    p.zero[d] = zero
    p.one[d] = one
    p.w[d] = 1.0 if d == 0 else 0.0
    for i in range(d - 1, -1, -1):
        p.w[i + 1] += one * p.w[i] * (i + 1) / (d + 1)
        p.w[i] = zero * p.w[i] * (d - i) / (d + 1)


def _unwind(p: _Path, d: int, k: int) -> None:
    one = p.one[k]
    zero = p.zero[k]
    nxt = p.w[d].copy()
    has_one = one != 0
    safe_one = np.where(has_one, one, 1.0)
    for i in range(d - 1, -1, -1):
        old = p.w[i].copy()
        hot = nxt * (d + 1) / ((i + 1) * safe_one)
        cold = old * (d + 1) / (zero * (d - i)) if zero != 0 else np.zeros_like(old)
        p.w[i] = np.where(has_one, hot, cold)
        nxt = np.where(has_one, old - p.w[i] * zero * (d - i) / (d + 1), nxt)
    for i in range(k, d):
        p.feature[i] = p.feature[i + 1]
        p.zero[i] = p.zero[i + 1]
        p.one[i] = p.one[i + 1]


def _unwound_sum(p: _Path, d: int, k: int) -> np.ndarray:
    one = p.one[k]
    zero = p.zero[k]
    nxt = p.w[d].copy()
    has_one = one != 0
    safe_one = np.where(has_one, one, 1.0)
    total = np.zeros_like(nxt)
    for i in range(d - 1, -1, -1):
        tmp = nxt * (d + 1) / ((i + 1) * safe_one)
        cold = (p.w[i] / zero) / ((d - i) / (d + 1)) if zero != 0 else np.zeros_like(nxt)
        total += np.where(has_one, tmp, cold)
        nxt = np.where(has_one, p.w[i] - tmp * zero * ((d - i) / (d + 1)), nxt)
    return total


def tree_contributions(tree: Tree, x: np.ndarray, max_depth: int) -> np.ndarray:
    """(rows, features) contributions of one tree for the rows of ``x``."""
    n, m = x.shape
    phi = np.zeros((n, m))

    def recurse(node: int, d: int, parent: _Path, zero: float, one: np.ndarray, feature: int):
        p = parent.copy()
        _extend(p, d, zero, one, feature)
        if tree.left[node] < 0:
            for i in range(1, d + 1):
                w = _unwound_sum(p, d, i)
                phi[:, p.feature[i]] += w * (p.one[i] - p.zero[i]) * tree.value[node]
            return
        split = tree.feature[node]
        in_zero, in_one = 1.0, np.ones(n)
        k = 0
        while k <= d:
            if p.feature[k] == split:
                break
            k += 1
        if k != d + 1:
            in_zero, in_one = p.zero[k], p.one[k].copy()
            _unwind(p, d, k)
            d -= 1
        goes_left = (x[:, split] <= tree.threshold[node]).astype(float)
        c = tree.cover[node]
        lc, rc = tree.left[node], tree.right[node]
        recurse(lc, d + 1, p, tree.cover[lc] / c * in_zero, in_one * goes_left, split)
        recurse(rc, d + 1, p, tree.cover[rc] / c * in_zero, in_one * (1.0 - goes_left), split)

    root = _Path(n, max_depth + 2)
    recurse(0, 0, root, 1.0, np.ones(n), -1)
    return phi


def contributions(trees: list[Tree], x: np.ndarray, max_depth: int) -> tuple[np.ndarray, float]:
    """Summed contributions of all trees, and the bias (sum of expected values)."""
    phi = np.zeros(x.shape)
    bias = 0.0
    for t in trees:
        phi += tree_contributions(t, x, max_depth)
        bias += expected_value(t)
    return phi, bias


def shap_array(inputs: Column, trees: list[Tree], max_depth: int) -> Column:
    """The contributions of an array of inputs, in input order, as one array per row."""
    @F.pandas_udf("array<double>")
    def run(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=object)
        return pd.Series(list(contributions(trees, np.vstack(x.to_numpy()).astype(float), max_depth)[0]))

    return run(inputs)


def shap_long(rows: DataFrame, trees: list[Tree], inputs: list[str], max_depth: int,
              id_col: str = "TransactionID", inputs_col: str = "inputs",
              id_type: str = "long") -> DataFrame:
    """One row per (id, input) with its value and contribution, plus a 'bias' row per id."""
    names = list(inputs)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[inputs_col].to_numpy()).astype(float)
            phi, bias = contributions(trees, x, max_depth)
            ids = pdf[id_col].to_numpy()
            m = len(names)
            out = pd.DataFrame({
                id_col: np.repeat(ids, m + 1),
                "feature": np.tile(np.array(names + ["bias"], dtype=object), len(ids)),
                "value": np.column_stack([x, np.full(len(ids), np.nan)]).ravel(),
                "contribution": np.column_stack([phi, np.full(len(ids), bias)]).ravel(),
            })
            yield out

    schema = f"{id_col} {id_type}, feature string, value double, contribution double"
    return rows.select(F.col(id_col).cast(id_type).alias(id_col), inputs_col).mapInPandas(
        run, schema).withColumn(
        "value", F.when(F.col("feature") != "bias", F.col("value")))
