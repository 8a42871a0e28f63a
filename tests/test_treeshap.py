"""Tree attributions against brute-force Shapley values on small made-up trees."""

import itertools
import math

import numpy as np
import pytest

from txnrisk.operators.treeshap import Tree, contributions, expected_value


def _random_tree(rng, depth, n_features):
    left, right, feature, threshold, value, cover = [], [], [], [], [], []

    def grow(d, n):
        i = len(left)
        for arr in (left, right, feature, threshold, value, cover):
            arr.append(0)
        cover[i] = n
        if d == depth:
            left[i] = right[i] = feature[i] = -1
            value[i] = float(rng.normal())
            return i
        feature[i] = int(rng.integers(n_features))
        threshold[i] = float(rng.uniform(0, 1))
        share = float(rng.uniform(0.2, 0.8))
        left[i] = grow(d + 1, n * share)
        right[i] = grow(d + 1, n * (1 - share))
        return i

    grow(0, 100.0)
    return Tree(np.array(left), np.array(right), np.array(feature), np.array(threshold),
                np.array(value), np.array(cover, dtype=float))


def _cond_expectation(tree, x, known, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    if f in known:
        child = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
        return _cond_expectation(tree, x, known, child)
    lc, rc = tree.left[node], tree.right[node]
    return (tree.cover[lc] * _cond_expectation(tree, x, known, lc)
            + tree.cover[rc] * _cond_expectation(tree, x, known, rc)) / tree.cover[node]


def _brute_force(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for subset in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                s = set(subset)
                phi[i] += w * (_cond_expectation(tree, x, s | {i}) - _cond_expectation(tree, x, s))
    return phi


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_matches_brute_force_shapley(seed):
    rng = np.random.default_rng(seed)
    m = 4
    trees = [_random_tree(rng, 3, m) for _ in range(2)]
    x = rng.uniform(0, 1, size=(6, m))
    phi, bias = contributions(trees, x, 3)
    for r in range(len(x)):
        expect = sum(_brute_force(t, x[r], m) for t in trees)
        assert phi[r] == pytest.approx(expect, abs=1e-9)
        total = sum(_cond_expectation(t, x[r], set(range(m))) for t in trees)
        assert phi[r].sum() + bias == pytest.approx(total, abs=1e-9)
    assert bias == pytest.approx(sum(expected_value(t) for t in trees))
