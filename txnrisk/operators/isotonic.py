"""Isotonic regression over distributed rows.

The fit that never falls and has the least squared error pools neighbouring scores until the
means of the pools rise. Pooling can start anywhere, so every range of scores is pooled in a
task of its own, and the pools that remain are pooled again per group. Those are few: rising
means are different fractions, and n rows can only be split into some n^(2/3) of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool(n: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """For values in rising order, the position at which each one's pool starts."""
    starts, sizes, hits = [], [], []
    for k, (size, hit) in enumerate(zip(n.tolist(), positives.tolist())):
        start = k
        while starts and hits[-1] * size >= hit * sizes[-1]:  # whole numbers, so no rounding
            start = starts.pop()
            size += sizes.pop()
            hit += hits.pop()
        starts.append(start)
        sizes.append(size)
        hits.append(hit)
    return np.repeat(starts, np.diff([*starts, len(n)])).astype(np.int64)


def pool_ranges(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Adds ``pool``, the smallest value of each row's pool within its range of rows.

    ``counts`` holds (group, value, n, positives) with one row per group and value. The ranges
    depend on a sample that Spark draws, so store the result before reading it twice.
    """
    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        for _, rows in pd.concat(held).groupby(group, sort=False, dropna=False) if held else ():
            first = pool(rows["n"].to_numpy(), rows["positives"].to_numpy())
            yield rows.assign(pool=rows[value].to_numpy()[first])

    ranges = counts.select(group, value, "n", "positives").repartitionByRange(group, value)
    schema = f"{group} string, {value} double, n long, positives long, pool double"
    return ranges.sortWithinPartitions(group, value).mapInPandas(pooled, schema)


def fitted_pools(pooled: DataFrame, group: str) -> DataFrame:
    """(group, pool, calibrated) from the stored result of ``pool_ranges``."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pool")
        whole = rows.groupby(pool(rows["n"].to_numpy(), rows["positives"].to_numpy()))
        rate = whole["positives"].transform("sum") / whole["n"].transform("sum")
        return pd.DataFrame({group: rows[group], "pool": rows["pool"], "calibrated": rate})

    pools = pooled.groupBy(group, "pool").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    return pools.groupBy(group).applyInPandas(fit, f"{group} string, pool double, calibrated double")
