"""Drift distances and tests on small columns whose results are worked out by hand."""

import math

import pytest

from txnrisk.operators.drift import drift_counts, drift_distances, drift_tests


def judged(spark, method, baseline, current):
    frames = [spark.createDataFrame([(float(v),) for v in values], "x double") for values in (baseline, current)]
    return method(*drift_counts(*frames, ["x"], materialise=False)).first()


@pytest.mark.parametrize("move, drifted", [(0, False), (5, True)])
def test_moved_values_are_as_far_as_they_moved(spark, move, drifted):
    # 0..9 has a standard deviation of sqrt(8.25).
    row = judged(spark, drift_distances, range(10), range(move, 10 + move))
    assert row["method"] == "wasserstein" and row["drifted"] == drifted
    assert row["value"] == pytest.approx(move / math.sqrt(8.25))


def test_few_values_are_compared_by_their_shares(spark):
    # Shares (1/2, 1/2) against (1, 0), whose middle is (3/4, 1/4).
    row = judged(spark, drift_distances, [0, 1] * 5, [0] * 10)
    expected = (0.5 * math.log(2 / 3) + 0.5 * math.log(2)) / 2 + math.log(4 / 3) / 2
    assert row["method"] == "jensenshannon" and row["drifted"]
    assert row["value"] == pytest.approx(math.sqrt(expected))


def test_largest_gap_between_distributions(spark):
    same = judged(spark, drift_tests, range(100), range(100))
    apart = judged(spark, drift_tests, range(100), range(50, 150))
    assert (same["method"], same["statistic"], same["drifted"]) == ("ks", 0.0, False)
    assert apart["statistic"] == pytest.approx(0.5) and apart["drifted"]


def test_shares_against_expected_counts(spark):
    # 20 rows are expected as 10 and 10 and come as 14 and 6: (16 + 16) / 10.
    row = judged(spark, drift_tests, [0, 1] * 50, [0] * 14 + [1] * 6)
    assert row["method"] == "chisquare" and row["statistic"] == pytest.approx(3.2)
    assert row["p_value"] == pytest.approx(math.erfc(math.sqrt(1.6)))
    unseen = judged(spark, drift_tests, [0, 1] * 50, [0, 1, 2])
    assert unseen["p_value"] == 0.0 and unseen["drifted"]
