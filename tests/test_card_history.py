"""Window edge cases of the card history operator: ties, exact frame edges, null amounts."""

import pytest

from txnrisk.functions.payments import MICROS_PER_SECOND
from txnrisk.operators.card_history import card_history_features

# One card; dt in seconds. Expected: count 1 h, count 24 h, value 24 h, average 30 d, earlier mean.
ROWS = [
    (0, 0, 10.0, 0, 0, 0.0, 10.0, None),
    (1, 1800, 20.0, 1, 1, 10.0, 10.0, 10.0),
    (2, 3600, 30.0, 2, 2, 30.0, 15.0, 15.0),
    (3, 3600, 40.0, 2, 2, 30.0, 15.0, 20.0),
    (4, 86400, None, 0, 4, 100.0, 25.0, 25.0),
    (5, 90000, 50.0, 1, 3, 70.0, 20.0, 25.0),
    (6, 2678400, 60.0, 0, 0, 0.0, 25.0, 30.0),
]


def _features(spark, rows, partitions=3):
    df = spark.createDataFrame([(r[0], "card", r[1] * MICROS_PER_SECOND, r[2]) for r in rows],
                               "id long, card_uid string, t_us long, amount double")
    out = card_history_features(df.repartition(partitions), keys=["id"], tie_break=["id"])
    return {r["id"]: r for r in out.collect()}


def test_frame_edges_ties_and_nulls(spark):
    got = _features(spark, ROWS)
    for rid, _, amount, n1, n24, v24, avg30, mean in ROWS:
        r = got[rid]
        assert r["txn_count_1h"] == n1, rid
        assert r["txn_count_24h"] == n24, rid
        assert r["txn_value_24h"] == pytest.approx(v24), rid
        assert r["card_amt_avg_30d"] == pytest.approx(avg30), rid
        assert r["amt_no_history"] == (1 if mean is None else 0), rid
        a0 = amount or 0.0
        if mean is None:
            assert r["amt_dev_from_card_mean"] == 0.0
            assert r["amt_dev_ratio_card_mean"] == 1.0
        else:
            assert r["amt_dev_from_card_mean"] == pytest.approx(a0 - mean), rid
            assert r["amt_dev_ratio_card_mean"] == pytest.approx(a0 / mean), rid
        assert r["amt_was_missing"] == (1 if amount is None else 0)
    assert got[0]["is_largest_for_card"] == 1
    assert got[3]["is_largest_for_card"] == 1
    assert got[4]["is_largest_for_card"] == 0
    assert got[6]["card_age_days"] == pytest.approx(31.0)


def test_later_rows_never_change_earlier_features(spark):
    full = _features(spark, ROWS)
    prefix = _features(spark, ROWS[:5])
    for rid in range(5):
        assert full[rid].asDict() == prefix[rid].asDict()


def test_result_does_not_depend_on_partitioning(spark):
    assert _features(spark, ROWS, 1) == _features(spark, ROWS, 7)
