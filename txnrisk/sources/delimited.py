"""Headed CSV files, as card processors export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAD_LINE = "_bad_line"


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad lines) of all CSV files in a folder and the folders below it.

    The header of every file must name the schema's columns in order; another header is an error. A
    line with a value of the wrong type, or with too many or too few values, is kept whole among the
    bad lines, with its file and its first value where that could be read. Empty values are null.
    """
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField(BAD_LINE, T.StringType())]))
            .option("header", True).option("enforceSchema", False).option("recursiveFileLookup", True)
            .option("columnNameOfCorruptRecord", BAD_LINE)
            # Lines are judged whole, whichever columns a query reads.
            .option("columnPruning", False).csv(path))
    good = rows.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE)
    # Another column goes along, as Spark doesn't read bad lines alone.
    bad = rows.where(F.col(BAD_LINE).isNotNull()).select(
        F.input_file_name().alias("file"), F.col(BAD_LINE).alias("line"), schema.names[0])
    return good, bad
