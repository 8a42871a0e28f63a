"""Small shared building blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting it is
    bounded by construction; the join is an equi-join on a constant key.
    """
    left = df.withColumn("_one", F.lit(1))
    right = totals.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one").drop("_one")


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data.

    Spark estimates a few columns of a well compressed table as far smaller than they are, and
    would then gather that table in the driver to copy it to every executor. Here both sides
    are shuffled and merged instead, at any size.
    """
    return left.join(right.hint("merge"), on, how)


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, or ``zero`` (default 0.0; None for null) when den is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if zero is None:
        return F.when(den != 0, ratio)
    return F.when(den != 0, ratio).otherwise(F.lit(zero))


def round_half_away(c: Column, digits: int) -> Column:
    """Round halves away from zero (Spark's round)."""
    return F.round(c, digits)


def round_half_even(c: Column, digits: int) -> Column:
    return F.bround(c, digits)
