import pytest

from tests.conftest import sf_dir
from txnrisk.plans import  profiling


def test_approx_quartiles_within_rank_error(spark):
    data = sf_dir("sf0.01")
    approx = profiling.approx_amount_summary(spark, data).first()
    amounts = sorted(r[0] for r in spark.read.parquet(f"{data}/payments.parquet")
                     .dropDuplicates(["TransactionID"]).select("TransactionAmt").collect()
                     if r[0] is not None and r[0] == r[0])
    n = len(amounts)
    for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = approx[col]
        assert v in amounts
        lo = amounts.index(v)
        hi = n - 1 - amounts[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n
