"""Readers for the raw tables.

Every reader takes the folder that holds the tables; nothing here names a
particular location. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.payments import null_nan
from txnrisk.operators.common import join_large


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """A table's path for a stream; as a pattern, it may be one file or a folder of files."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def input_files(spark: SparkSession, path: str) -> list[str]:
    """Path, length and modification time of every file below a path, on any filesystem."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop, True)
    found = []
    while listed.hasNext():
        status = listed.next()
        found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def fingerprint(data_dir: str, names: tuple[str, ...], *parts) -> str:
    """A short key for derived tables: all input files with size and time, plus settings."""
    import hashlib
    from txnrisk import __version__
    spark = SparkSession.active()
    stamp = [__version__, *(f for name in names for f in input_files(spark, table_path(data_dir, name)))]
    stamp += [str(p) for p in parts]
    return hashlib.sha1("|".join(stamp).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(null_nan(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with repeated rows kept once and NaN as null.

    Rows that share a TransactionID are copies, so one row per id is kept, most copies being
    dropped before the shuffle. A row number leaves the other columns alone, while dropDuplicates
    would aggregate each of them, which takes three times as long on a table this wide.
    """
    copies = Window.partitionBy("TransactionID").orderBy("TransactionID")
    raw = read_table(spark, data_dir, "payments").withColumn("_copy", F.row_number().over(copies))
    return _nan_to_null(raw.where(F.col("_copy") == 1).drop("_copy"))


def payment_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity signals, one row per TransactionID, NaN as null."""
    return _nan_to_null(read_table(spark, data_dir, "payment_identity"))


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments (repeats kept once, NaN as null) left-joined to identity.

    Identity rows whose payment is absent are dropped by the left join.
    """
    pay = payments(spark, data_dir)
    ident = payment_identity(spark, data_dir)
    return join_large(pay, ident, "TransactionID", "left")


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_records")


def case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_outcomes")


def verdict_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "verdict_replies")
