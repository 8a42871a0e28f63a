"""Exact quantiles with linear interpolation, without holding a group in one task.

Values are reduced to (group, distinct value, count), ranked with distributed
running totals, and each requested position ``p * (n - 1)`` is read off the
distinct value whose rank range covers it. This matches the usual linear
interpolation between order statistics (numpy's default, Spark's percentile).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ranking import value_prefix_sums


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with one column per probability (null values ignored)."""
    groups = list(groups)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("c"))
    ranked = value_prefix_sums(counts, groups, value, ["c"])
    n = F.col("c_total")
    first = F.col("c_below")               # 0-based rank of the first copy
    last = F.col("c_below") + F.col("c") - 1
    aggs = []
    for p, name in zip(probs, names):
        pos = (n - 1) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs += [
            F.max(F.when((first <= lo) & (lo <= last), F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when((first <= hi) & (hi <= last), F.col(value))).alias(f"_hi_{name}"),
            F.max(pos - lo).alias(f"_fr_{name}"),
        ]
    agg = ranked.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups]
    for name in names:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*out)
