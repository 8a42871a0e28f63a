"""Headed CSV files and narrow column types on made-up rows."""

import pytest
from pyspark.sql import types as T

from txnrisk.operators.narrowing import narrow_types
from txnrisk.plans import stored
from txnrisk.sources.delimited import read_headed_csv
from tests.conftest import odd_dir


def test_nested_csv_files_with_bad_lines(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, amount double, note string")
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "one.csv").write_text('id,amount,note\n1,2.5,"x, y"\nfour,1.0,z\n2,,\n')
    (tmp_path / "a" / "b" / "two.csv").write_text("id,amount,note\n3,4,w\n5,6\n7,8,v,9\n")
    good, bad = read_headed_csv(spark, str(tmp_path), schema)
    assert sorted(map(tuple, good.collect())) == [(1, 2.5, "x, y"), (2, None, None), (3, 4.0, "w")]
    assert sorted(r["line"] for r in bad.collect()) == ["5,6", "7,8,v,9", "four,1.0,z"]
    (tmp_path / "other.csv").write_text("amount,id,note\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_headed_csv(spark, str(tmp_path), schema)[0].collect()


def test_smallest_types_that_fit(spark):
    rows = spark.createDataFrame([(1, 127, -129, 1 << 31, None, 0.5, 0.1, "a"), (2, -128, 5, 0, None, 2.0, 1e300, None),
                                  (3, None, 1, 1, None, None, None, "b")],
                                 "id long, a long, b int, c long, d long, e double, f double, g string")
    narrow, report = narrow_types(rows, keep=("id",))
    found = {r["column_name"]: (r["narrow_type"], r["altered"]) for r in report.collect()}
    assert found == {"id": ("bigint", 0), "a": ("tinyint", 0), "b": ("smallint", 0), "c": ("bigint", 0), "d": ("tinyint", 0),
                     "e": ("float", 0), "f": ("float", 2), "g": ("string", 0)}
    assert narrow.drop("f").collect() == rows.drop("f").collect()


def test_payments_in_narrow_types(spark):
    report = {r["column_name"]: r for r in stored.narrow_payment_types(spark, odd_dir()).collect()}
    assert report["TransactionID"]["narrow_type"] == "bigint" and report["isFraud"]["narrow_type"] == "tinyint"
    assert all(r["altered"] == 0 for r in report.values() if r["source_type"] != "double")
