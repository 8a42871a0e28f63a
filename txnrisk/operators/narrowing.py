"""The smallest column types that hold a table's values, chosen in one pass over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = ((T.ByteType(), 1 << 7), (T.ShortType(), 1 << 15), (T.IntegerType(), 1 << 31), (T.LongType(), 1 << 63))


def narrow_types(df: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(the table in narrow types, a report of (column_name, source_type, narrow_type, altered)).

    Whole numbers take the smallest type for their least and largest value, and a column without
    values a tinyint. Doubles become floats; ``altered`` counts values that the way back to a
    double doesn't restore, among them those beyond a float's range. Other columns, and those
    named in ``keep``, stay. Nulls stay null.
    """
    whole = [f.name for f in df.schema if isinstance(f.dataType, tuple(type(t) for t, _ in WHOLE)) and f.name not in keep]
    double = [f.name for f in df.schema if isinstance(f.dataType, T.DoubleType) and f.name not in keep]

    def col(name: str) -> Column:
        return F.col(f"`{name}`")

    found = df.agg(F.count(F.lit(1)), *[F.min(col(c)).alias(f"min:{c}") for c in whole],
                   *[F.max(col(c)).alias(f"max:{c}") for c in whole], *[F.count(F.when(~col(c).cast("float").cast("double").eqNullSafe(col(c)), 1)).alias(f"altered:{c}")
                     for c in double]).first().asDict()

    def fitting(name: str) -> T.DataType:
        low, high = found[f"min:{name}"], found[f"max:{name}"]
        return next(t for t, end in WHOLE if low is None or -end <= low and high < end)

    types = {**{c: fitting(c) for c in whole}, **{c: T.FloatType() for c in double}}
    narrow = df.select(*[col(f.name).cast(types.get(f.name, f.dataType)).alias(f.name) for f in df.schema])
    report = [(f.name, f.dataType.simpleString(), types.get(f.name, f.dataType).simpleString(),
               found.get(f"altered:{f.name}", 0)) for f in df.schema]
    return narrow, df.sparkSession.createDataFrame(
        report, "column_name string, source_type string, narrow_type string, altered long")
