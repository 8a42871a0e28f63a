"""Jobs whose result is a stored table that other jobs and services start from.

Each writes below the checkpoint root, into a new folder per run, and returns what it reads
back from there; a run that fails leaves earlier tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.isotonic import fitted_pools, pool_ranges
from txnrisk.operators.narrowing import narrow_types
from txnrisk.operators.ranking import label_counts
from txnrisk.operators.sampling import seeded_rank
from txnrisk.operators.target_rates import fold_rates, laplace_rate
from txnrisk.plans import decisions, evaluation, events, feature_report, features, monitoring, preparation
from txnrisk.session import ensure_utc, fresh_storage_path
from txnrisk.sources import tables


def keep(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def device_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the device rate map once and store it for serving and streams."""
    return keep(features.device_rate_map(spark, data_dir), fresh_storage_path(spark, "device-rates"))


def card_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-card state that warms up the streaming feature job."""
    return keep(events.card_state_snapshot(spark, data_dir), fresh_storage_path(spark, "card-state"))


def update_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted events into the stored card state.

    The merged ids are stored beside the new state, so the same events never count twice.
    """
    path = fresh_storage_path(spark, "card-state")
    before = keep(events.card_state_snapshot(spark, data_dir), f"{path}/before")
    merged, ids = events.merge_card_state(before, events.accepted_events(spark, data_dir))
    keep(ids, f"{path}/merged-ids")
    return keep(merged, f"{path}/current")


def published_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every payment as a JSON message in event-time order; returns the events."""
    path = fresh_storage_path(spark, "payment-events")
    rows = keep(events.events_from_payments(spark, data_dir), f"{path}/events")
    events.publish_events(rows, f"{path}/messages")
    return rows


def _store_medians(imputation: preparation.Imputation, spark: SparkSession, path: str) -> None:
    rows = [(k, name, m) for k, (name, m) in enumerate(zip(imputation.inputs, imputation.medians))]
    keep(spark.createDataFrame(rows, "position int, input string, median double"), path)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed model inputs of every split, with the fitted medians in input order beside them."""
    path = fresh_storage_path(spark, "imputed")
    filled, imputation = preparation.imputed_rows(spark, data_dir)
    _store_medians(imputation, spark, f"{path}/medians")
    return keep(filled, f"{path}/rows")


def prepare_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows, with input order and medians beside them."""
    path = fresh_storage_path(spark, "training-split")
    prepared, imputation = preparation.prepare_rows(spark, data_dir)
    _store_medians(imputation, spark, f"{path}/medians")
    return keep(prepared, f"{path}/rows")


def narrow_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the joined payment table in the smallest types; returns what that altered per column."""
    narrow, report = narrow_types(tables.ingest_payments(spark, data_dir), keep=("TransactionID",))
    narrow.write.parquet(fresh_storage_path(spark, "narrow-payments"))
    return report


def calibrated_scores(rows: DataFrame, path: str) -> DataFrame:
    """Store and return each run's mapping from score to fraud probability.

    ``rows`` holds (run_id, score, label) of usable predictions. The mapping never falls as
    the score rises and has the least squared error over all of a run's rows.
    """
    counts = label_counts(rows, ["run_id"], "score", "label").select(
        "run_id", "score", (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("positives"))
    pooled = keep(pool_ranges(counts, "run_id", "score"), f"{path}/ranges")
    fitted = pooled.join(fitted_pools(pooled, "run_id"), ["run_id", "pool"])
    return keep(fitted.select("run_id", "score", "n", F.col("positives").alias("frauds"), "calibrated"),
                f"{path}/mapping")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real fraud probabilities for the scores of every run, which rebalanced training distorts."""
    return calibrated_scores(evaluation.scored_rows(spark, data_dir), fresh_storage_path(spark, "calibration"))


def encoded_categories(rows: DataFrame, path: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Every text column of labelled payments as a fraud rate measured on the other folds.

    ``rows`` needs TransactionID, without repeats, and isFraud; null labels count as legitimate.
    The rates over all payments stay below ``path`` for scoring new payments: per column in
    ``rates``, and in ``overall`` for values never seen. Joins follow the stored size of each
    column's rates, so only small ones are copied to every executor.
    """
    spark = rows.sparkSession
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    folds = seeded_rank(rows.select("TransactionID"), [], "TransactionID", seed).select(
        "TransactionID", F.pmod("_rank", F.lit(n_folds)).cast("int").alias("fold"))
    tagged = keep(rows.select("TransactionID", "isFraud", *texts).join(folds, "TransactionID"), f"{path}/rows")
    rates, overall = fold_rates(tagged, texts, "isFraud", n_folds)
    rates.write.partitionBy("name").parquet(f"{path}/rates")
    overall.select("n", "positives", laplace_rate(F.col("positives"), F.col("n")).alias("rate")) \
        .write.parquet(f"{path}/overall")
    stored = spark.read.schema("value string, other_rates array<double>, name string").parquet(f"{path}/rates")
    encoded = tagged
    for name in texts:
        known = stored.where(F.col("name") == name).select(
            F.col("value").alias(f"_{name}"), F.col("other_rates").alias(f"{name}_rates"))
        encoded = encoded.join(known, F.col(name).eqNullSafe(F.col(f"_{name}")), "left")
    return encoded.select("TransactionID", "fold", *[F.get(f"{name}_rates", "fold").alias(f"{name}_rate")
                                                     for name in texts])


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """All text columns of the joined payment table as fraud rates that leak no payment's own label."""
    return encoded_categories(tables.ingest_payments(spark, data_dir), fresh_storage_path(spark, "categories"))


def feature_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ranked feature report."""
    return keep(feature_report.feature_validation_report(spark, data_dir),
                fresh_storage_path(spark, "feature-report"))


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the verdict on drift and live performance with the time of the check."""
    report = monitoring.health_check(spark, data_dir)
    kept = keep(report.withColumn("checked_at", F.current_timestamp()), fresh_storage_path(spark, "health"))
    return kept.select(report.columns)


def _triaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of all held payments, stored with one agent audit record each."""
    ensure_utc(spark)
    path = fresh_storage_path(spark, "triage")
    verdicts = keep(decisions.triage_held_payments(spark, data_dir), f"{path}/verdicts")
    decisions.agent_audit_records(verdicts).write.partitionBy("audit_date").parquet(f"{path}/audit")
    return verdicts


def triaged_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage every held payment and write its agent audit record."""
    return _triaged(spark, data_dir).drop("signals", "narrative")


def triage_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable account of every triage verdict, as it stands in the agent audit record."""
    return _triaged(spark, data_dir).select("transaction_id", "fraud_probability", "decision", "signals", "narrative")
