"""Preparing labelled payments for training: splits, folds, imputation and rebalancing.

Validation and test rows are never imputed with their own statistics and never
resampled; medians and rebalancing are fitted on train rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import sampling as sm
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.smote import smote, smote_then_undersample
from txnrisk.plans.features import (ENGINEERED_FEATURES, build_card_features,
                                    labelled_card_features, labelled_ids, numeric_inputs)
from txnrisk.session import path_exists, storage_path
from txnrisk.sources import tables

SEED = 42
STRATEGIES = ("combined", "smote", "undersample", "none")
OUTPUT_FEATURES = ("TransactionID", "isFraud", *ENGINEERED_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Train, validation or test per labelled payment, keeping the fraud ratio in each."""
    rows = labelled_ids(spark, data_dir)
    return sm.stratified_split(rows, "isFraud", "TransactionID", seed=seed).select(
        "TransactionID", "isFraud", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    rows = labelled_ids(spark, data_dir)
    return sm.stratified_folds(rows, "isFraud", "TransactionID", k, seed).select(
        "TransactionID", "isFraud", "fold")


def undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    rows = labelled_card_features(spark, data_dir).select(*OUTPUT_FEATURES)
    return sm.undersample(rows, "isFraud", "TransactionID", seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SEED,
                condition=None) -> DataFrame:
    """Seeded sample of at most n payments of build_card_features (optionally filtered)."""
    rows = build_card_features(spark, data_dir).select(*OUTPUT_FEATURES)
    return sm.sample_rows(rows, "TransactionID", n, seed, condition)


@dataclass(frozen=True)
class Imputation:
    """Input order and train medians, stored with a model and reused when scoring."""
    inputs: tuple[str, ...]
    medians: tuple[float, ...]

    def fill(self, df: DataFrame) -> DataFrame:
        """Adds ``inputs``: the model inputs in order, nulls (and absent columns) as medians."""
        cols = []
        for name, median in zip(self.inputs, self.medians):
            value = F.col(f"`{name}`").cast("double") if name in df.columns else F.lit(None)
            cols.append(F.coalesce(value.cast("double"), F.lit(float(median))))
        return df.withColumn("inputs", F.array(*cols))


def fit_medians(train: DataFrame, inputs: list[str]) -> Imputation:
    """Exact medians of each input over train rows' non-null values (0 when none)."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in inputs])).alias("_v")).select("_v.*")
    med = exact_quantiles(long, ["column"], "value", [0.5], ["median"]).collect()
    found = {r["column"]: r["median"] for r in med}
    return Imputation(tuple(inputs), tuple(float(found.get(c) or 0.0) if found.get(c) is not None
                                           else 0.0 for c in inputs))


def split_features(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled feature rows with their split, written once under the checkpoint folder.

    The table is keyed by the input files and the seed, so preparation, training,
    scoring of test rows and the release checks all read one copy.
    """
    path = storage_path(spark, "prepared",
                        f"split-{tables.fingerprint(data_dir, ('payments', 'payment_identity'), seed)}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows = labelled_card_features(spark, data_dir)
        sm.stratified_split(rows, "isFraud", "TransactionID", seed=seed, ids=labelled_ids(spark, data_dir)) \
            .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def imputed_rows(spark: SparkSession, data_dir: str, seed: int = SEED):
    table = split_features(spark, data_dir, seed)
    inputs = numeric_inputs(table.drop("split"))
    imputation = fit_medians(table.where(F.col("split") == "train"), inputs)
    filled = imputation.fill(table).select(
        "TransactionID", "split", F.col("isFraud").cast("tinyint").alias("isFraud"), "inputs")
    return filled, imputation


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs with nulls filled by train-only medians, for every split."""
    filled, _ = imputed_rows(spark, data_dir)
    return filled


def rebalance(train: DataFrame, strategy: str, seed: int = SEED, k: int = 5) -> DataFrame:
    """Rebalance train rows (TransactionID, isFraud, inputs) by strategy; adds is_synthetic."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "none":
        return train.withColumn("is_synthetic", F.lit(False))
    if strategy == "undersample":
        return sm.undersample(train, "isFraud", "TransactionID", seed).withColumn(
            "is_synthetic", F.lit(False))
    if strategy == "smote":
        return smote(train, id_col="TransactionID", label="isFraud", vec_col="inputs", ratio=1.0,
                     k=k, seed=seed)
    return smote_then_undersample(train, id_col="TransactionID", label="isFraud",
                                  vec_col="inputs", k=k, seed=seed)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    filled, _ = imputed_rows(spark, data_dir)
    train = filled.where(F.col("split") == "train").select("TransactionID", "isFraud", "inputs")
    return rebalance(train, "smote").select("TransactionID", "isFraud", "is_synthetic", "inputs")


def smote_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    filled, _ = imputed_rows(spark, data_dir)
    train = filled.where(F.col("split") == "train").select("TransactionID", "isFraud", "inputs")
    return rebalance(train, "combined").select("TransactionID", "isFraud", "is_synthetic", "inputs")


def prepare_rows(spark: SparkSession, data_dir: str, strategy: str = "combined",
                 seed: int = SEED):
    """(prepared rows, imputation): train rebalanced by strategy, validation and test as they are."""
    filled, imputation = imputed_rows(spark, data_dir, seed)
    train = filled.where(F.col("split") == "train").select("TransactionID", "isFraud", "inputs")
    balanced = rebalance(train, strategy, seed).withColumn("split", F.lit("train"))
    held_out = filled.where(F.col("split") != "train").withColumn("is_synthetic", F.lit(False))
    out = balanced.unionByName(held_out.select("TransactionID", "isFraud", "inputs",
                                               "is_synthetic", "split"))
    prepared = out.select("TransactionID", "split", F.col("isFraud").cast("int").alias("label"),
                          "is_synthetic", "inputs")
    return prepared, imputation


def prepare_training_split(spark: SparkSession, data_dir: str,
                           strategy: str = "combined") -> DataFrame:
    """Model-ready rows: split, label, synthetic flag and inputs in fixed order."""
    prepared, _ = prepare_rows(spark, data_dir, strategy)
    return prepared
