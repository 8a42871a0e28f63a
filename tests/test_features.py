import pytest

from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, run_sql
from txnrisk.plans import features
from txnrisk.plans.sql import reference_sql

CASES = [
    ("card_velocity_features", ["TransactionID"]),
    ("amount_history_features", ["TransactionID"]),
    ("calendar_email_features", ["TransactionID"]),
    ("device_rate_map", ["is_overall", "DeviceType"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, key, where):
    data = odd_dir() if where == "odd" else sf_dir(where)
    actual = getattr(features, name)(spark, data).toPandas()
    expected = run_sql(data, reference_sql(name))
    assert_same(actual, expected, key, tol=1e-9)
