"""Service levels and realised losses against SQL."""

import pytest

from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, run_sql
from txnrisk.plans import outcomes
from txnrisk.plans.sql import event_sql


@pytest.mark.parametrize("job, key", [(outcomes.service_levels, "day"), (outcomes.realised_losses, "week")])
def test_equals_sql(spark, job, key):
    for data in (sf_dir("sf0.01"), odd_dir()):
        found = job(spark, data).toPandas()
        assert len(found)
        assert_same(found, run_sql(data, event_sql(job.__name__)), [key])
