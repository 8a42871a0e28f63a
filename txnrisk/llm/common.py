"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import sys
import types
import uuid

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Cuts lineage in a way that survives lost executors; each call uses a new folder.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def worker_store(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, shared by its tasks."""
    module = sys.modules.setdefault("_corpus_worker_store", types.ModuleType("_corpus_worker_store"))
    return module.__dict__.setdefault(name, {})


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
