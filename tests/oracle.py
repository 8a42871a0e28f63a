"""Compare a Spark result with DuckDB running a reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("payments", "payment_identity", "event_messages", "audit_records", "case_outcomes",
          "verdict_replies", "run_scores", "model_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    return v


def _equal(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) or isinstance(b, dict):
        return (isinstance(a, dict) and isinstance(b, dict) and set(a) == set(b)
                and all(_equal(a[k], b[k], tol) for k in a))
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                tol: float = 1e-6, columns: list[str] | None = None):
    cols = columns or list(expected.columns)
    assert list(actual.columns)[:len(cols)] == cols or set(cols) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {cols}")
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if key:
        a = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    bad = []
    for i in range(len(e)):
        for c in cols:
            if not _equal(a.at[i, c], e.at[i, c], tol):
                bad.append((i, c, a.at[i, c], e.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, actual, expected): {bad}"


def spark_pandas(df) -> pd.DataFrame:
    return df.toPandas()
