"""Training, scoring and explaining the boosted-tree fraud model.

The model is trained once per input tables and settings and stored under the
checkpoint folder with its manifest; scoring and explanation jobs load it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.decisions import HOLD_EDGE, decision_band
from txnrisk.functions.explain import reason_text
from txnrisk.operators import evaluation as ev
from txnrisk.operators import gbt, treeshap
from txnrisk.operators.common import join_large, safe_ratio
from txnrisk.plans.features import build_card_features, device_rate_map
from txnrisk.plans.preparation import Imputation, prepare_rows, split_features
from txnrisk.session import ensure_checkpoint_dir, storage_path
from txnrisk.sources import tables

MODEL_NAME = "fraud-gbt"
DEFAULT_SETTINGS = gbt.GBTSettings()


def fingerprint(data_dir: str, *parts) -> str:
    """A key for what is derived from the payment tables with some settings."""
    return tables.fingerprint(data_dir, ("payments", "payment_identity"), *parts)


def model_path(spark: SparkSession, data_dir: str, settings: gbt.GBTSettings = DEFAULT_SETTINGS,
               strategy: str = "combined") -> str:
    ensure_checkpoint_dir(spark)
    return storage_path(spark, "models", f"{MODEL_NAME}-{fingerprint(data_dir, settings, strategy)}")


def _validation_threshold(scored_validation: DataFrame) -> float:
    ops = ev.operating_points(scored_validation.withColumn("_g", F.lit(1)), "_g")
    row = ops.where(F.col("option") == "cost_optimal").first()
    return float(row["threshold"]) if row else 0.5


def train(spark: SparkSession, data_dir: str, settings: gbt.GBTSettings = DEFAULT_SETTINGS,
          strategy: str = "combined", force: bool = False):
    """Train (or reuse) the model for these tables and settings.

    Returns (model, manifest, test rows scored). The prepared table is written
    once under the checkpoint folder; training, threshold choice and test
    scoring all read it.
    """
    path = model_path(spark, data_dir, settings, strategy)
    if gbt.exists(spark, path) and not force:
        model, manifest = gbt.load(spark, path)
        return model, manifest, scored_rows(spark, data_dir, model, manifest)
    prepared, imputation = prepare_rows(spark, data_dir, strategy, settings.seed)
    prepared = prepared.checkpoint()
    model = gbt.fit(prepared, settings)
    validation = gbt.score(model, prepared.where(F.col("split") == "validation"))
    threshold = _validation_threshold(validation)
    test = gbt.score(model, prepared.where(F.col("split") == "test"))
    auc = ev.roc_auc(test.withColumn("_g", F.lit(1)), "_g").first()["auc"]
    manifest = gbt.Manifest(
        inputs=list(imputation.inputs), medians=list(imputation.medians), threshold=threshold,
        model_version=f"{MODEL_NAME}-{path.rsplit('-', 1)[-1][:8]}",
        settings=dict(vars(settings)),
        metrics={"auc_roc": auc, "trees": float(len(model.trees))})
    gbt.save(spark, model, manifest, path)
    record_run(spark, manifest, strategy)
    return model, manifest, test


def record_run(spark: SparkSession, manifest: gbt.Manifest, strategy: str) -> None:
    """Append the run's parameters and metrics to the run history under the checkpoint folder."""
    params = {k: str(v) for k, v in manifest.settings.items()}
    params["strategy"] = strategy
    row = [(manifest.model_version, MODEL_NAME, "FINISHED", params,
            {k: float(v) for k, v in manifest.metrics.items() if v is not None},
            {"dataset": "payments"}, float(manifest.threshold))]
    df = spark.createDataFrame(row, "run_id string, model_name string, status string, "
                                    "params map<string,string>, metrics map<string,double>, "
                                    "tags map<string,string>, threshold double")
    df.withColumn("started_at", F.current_timestamp()).write.mode("append").parquet(
        storage_path(spark, "model_runs"))


def load_or_train(spark: SparkSession, data_dir: str, settings: gbt.GBTSettings = DEFAULT_SETTINGS):
    path = model_path(spark, data_dir, settings)
    if gbt.exists(spark, path):
        model, manifest = gbt.load(spark, path)
        return model, manifest, path
    model, manifest, _ = train(spark, data_dir, settings)
    return model, manifest, path


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree model on prepared rows; one scored row per test payment."""
    _, _, test = train(spark, data_dir)
    return test.select("TransactionID", "label", "score")


def imputation_of(manifest: gbt.Manifest) -> Imputation:
    return Imputation(tuple(manifest.inputs), tuple(manifest.medians))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every payment from the stored model (inputs aligned and imputed)."""
    model, manifest, _ = load_or_train(spark, data_dir)
    rows = imputation_of(manifest).fill(build_card_features(spark, data_dir))
    return gbt.score(model, rows.select("TransactionID", "inputs")).select("TransactionID", "score")


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test payments with label, inputs and score under the stored model, and its manifest."""
    model, manifest, _ = load_or_train(spark, data_dir)
    return scored_rows(spark, data_dir, model, manifest), manifest


def scored_rows(spark: SparkSession, data_dir: str, model: gbt.Model, manifest: gbt.Manifest,
                split: str = "test") -> DataFrame:
    """Scored test or validation rows. They are never resampled, so they come straight from the
    split table, imputed with the medians stored in the manifest."""
    table = split_features(spark, data_dir, manifest.settings["seed"]).where(F.col("split") == split)
    rows = imputation_of(manifest).fill(table).select(
        "TransactionID", F.col("isFraud").cast("int").alias("label"), "inputs")
    return gbt.score(model, rows)


def export_test_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One line per test payment with probability, flag, band, label and threshold; written as CSV."""
    scored, manifest = test_scores(spark, data_dir)
    thr = float(manifest.threshold)
    out = scored.select(
        "TransactionID", F.round("score", 6).alias("fraud_probability"),
        (F.col("score") >= thr).cast("int").alias("predicted_fraud"),
        decision_band(F.col("score"), F.lit(thr), HOLD_EDGE).alias("decision"),
        F.col("label").cast("int").alias("actual"), F.lit(thr).alias("threshold"))
    target = path or storage_path(spark, "exports", f"test_predictions-{manifest.model_version}")
    out.write.mode("overwrite").option("header", True).csv(target)
    return spark.read.schema(out.schema).option("header", True).csv(target)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain share of every model input over all trees, highest first."""
    model, manifest, _ = load_or_train(spark, data_dir)
    rows = list(zip(manifest.inputs, model.importances(len(manifest.inputs)).tolist()))
    df = spark.createDataFrame(rows, "feature string, importance double")
    # One row per model input: ranking the whole table is a small sort.
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def tree_depth(manifest: gbt.Manifest) -> int:
    return int((manifest.settings or {}).get("max_depth", DEFAULT_SETTINGS.max_depth))


def _shap(spark: SparkSession, data_dir: str) -> tuple[DataFrame, gbt.Manifest, DataFrame]:
    model, manifest, _ = load_or_train(spark, data_dir)
    scored = scored_rows(spark, data_dir, model, manifest)
    contrib = treeshap.shap_long(scored, model.trees, list(manifest.inputs), tree_depth(manifest))
    return contrib, manifest, scored


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test payment and input, its additive log-odds contribution, plus a bias row."""
    contrib, _, _ = _shap(spark, data_dir)
    return contrib


def leading_reasons(inputs: Column, contributions: Column, names: list[str], k: int = 5) -> Column:
    """The k inputs of a row with the largest absolute contribution, each with a sentence.

    Works on the row's own arrays, so explaining takes no shuffle.
    """
    every = F.transform(F.array(*[F.lit(n) for n in names]), lambda name, i: F.struct(
        (-F.abs(F.get(contributions, i))).alias("order"), name.alias("feature"),
        F.get(inputs, i).alias("value"), F.get(contributions, i).alias("contribution")))
    return F.transform(F.slice(F.array_sort(every), 1, k), lambda r, i: F.struct(
        (i + 1).cast("int").alias("rank"), r["feature"].alias("feature"), r["value"].alias("value"),
        r["contribution"].alias("contribution"),
        F.when(r["contribution"] > 0, F.lit("increases")).otherwise(F.lit("decreases")).alias("direction"),
        reason_text(r["feature"], r["value"]).alias("reason")))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five inputs that moved each test payment's score most, with a sentence each."""
    model, manifest, _ = load_or_train(spark, data_dir)
    scored = scored_rows(spark, data_dir, model, manifest)
    explained = scored.withColumn("shap", treeshap.shap_array(F.col("inputs"), model.trees, tree_depth(manifest)))
    reasons = leading_reasons(F.col("inputs"), F.col("shap"), list(manifest.inputs))
    return explained.select("TransactionID", F.inline(reasons))


def global_shap_from(contrib: DataFrame, k: int = 20) -> DataFrame:
    per = contrib.where(F.col("feature") != "bias").groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    # One row per model input: ranking the whole table is a small sort.
    order = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature"))
    return per.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def global_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty inputs with the largest mean absolute contribution over all test payments."""
    contrib, _, _ = _shap(spark, data_dir)
    return global_shap_from(contrib)


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw value against contribution for the three most influential inputs."""
    contrib, manifest, _ = _shap(spark, data_dir)
    top3 = global_shap_from(contrib, 3).select("feature")
    raw = build_card_features(spark, data_dir)
    stacked = raw.select("TransactionID", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("raw_value"))
        for f in manifest.inputs])).alias("_r")).select("TransactionID", "_r.*")
    picked = contrib.join(F.broadcast(top3), "feature", "left_semi")
    return join_large(picked, stacked, ["TransactionID", "feature"], "left").select(
        "TransactionID", "feature", F.col("raw_value").alias("value"), "contribution")


# Request fields and the model inputs they set, when they differ from producer defaults.
REQUEST_OVERRIDES = {
    "tx_velocity_1h": ("txn_count_1h", 0),
    "tx_velocity_24h": ("txn_count_24h", 0),
    "amt_deviation": ("amt_dev_ratio_card_mean", 1.0),
    "card_age_days": ("card_age_days", 0),
}


def new_card_features(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Model inputs of requests on a card with no history, with request overrides applied."""
    from txnrisk.operators.target_rates import lookup_rate
    amount = F.col("amount").cast("double")
    base = requests.select(
        "*",
        amount.alias("TransactionAmt"),
        F.lit(0).alias("txn_count_1h"), F.lit(0).alias("txn_count_24h"),
        F.lit(0.0).alias("txn_value_24h"), F.lit(0).alias("amt_was_missing"),
        F.lit(1).alias("amt_no_history"), F.lit(0.0).alias("amt_dev_from_card_mean"),
        F.lit(1.0).alias("amt_dev_ratio_card_mean"), F.lit(1).alias("is_largest_for_card"),
        F.col("is_weekend").cast("int").alias("_is_weekend"),
        F.col("is_late_night").cast("int").alias("_is_late_night"),
        F.lit(0.0).alias("_card_age"), F.lit(1).alias("p_email_was_missing"),
        F.lit(0).alias("p_email_is_free"), amount.alias("card_amt_avg_30d"))
    base = lookup_rate(base, rates, F.col("device_type"), "DeviceType", "device_type_fraud_rate")
    over = {}
    for field, (feature, default) in REQUEST_OVERRIDES.items():
        computed = F.col("_card_age") if feature == "card_age_days" else F.col(feature)
        over[feature] = F.when(F.col(field).isNotNull() & (F.col(field) != F.lit(default)),
                               F.col(field).cast("double")).otherwise(computed.cast("double"))
    return base.select(
        *[c for c in requests.columns],
        "TransactionAmt", *[over.get(f, F.col(f)).alias(f) if f in over else F.col(f)
                            for f in ("txn_count_1h", "txn_count_24h", "txn_value_24h",
                                      "amt_was_missing", "amt_no_history",
                                      "amt_dev_from_card_mean", "amt_dev_ratio_card_mean",
                                      "is_largest_for_card")],
        F.col("hour_of_day").cast("int").alias("hour_of_day_f"),
        F.col("day_of_week").cast("int").alias("day_of_week_f"),
        F.col("_is_weekend").alias("is_weekend_f"), F.col("_is_late_night").alias("is_late_night_f"),
        over["card_age_days"].alias("card_age_days_f"), "p_email_was_missing", "p_email_is_free",
        "card_amt_avg_30d", "device_type_fraud_rate")


def _as_model_rows(features: DataFrame) -> DataFrame:
    renamed = features
    for f in ("hour_of_day", "day_of_week", "is_weekend", "is_late_night", "card_age_days"):
        if f in renamed.columns:
            renamed = renamed.drop(f)
        renamed = renamed.withColumnRenamed(f"{f}_f", f)
    return renamed


BASE_REQUEST = {
    "amount": 100.0, "device_type": "mobile", "hour_of_day": 12, "day_of_week": 2,
    "destination_account_age_days": 100, "tx_velocity_1h": 0, "tx_velocity_24h": 0,
    "amt_deviation": 1.0, "is_late_night": False, "is_weekend": False, "card_age_days": 300,
}
REQUEST_SCHEMA = ("amount double, device_type string, hour_of_day int, day_of_week int, "
                  "destination_account_age_days int, tx_velocity_1h int, tx_velocity_24h int, "
                  "amt_deviation double, is_late_night boolean, is_weekend boolean, "
                  "card_age_days int")
SWEEP_GRID = {
    "amount": [50, 250, 1000, 1500, 2500, 5000],
    "card_age_days": [0, 30, 90, 200, 600],
    "tx_velocity_1h": [0, 2, 5, 9],
    "tx_velocity_24h": [0, 5, 12, 20],
    "amt_deviation": [0.5, 1.0, 3.0, 10.0, 20.0],
    "hour_of_day": [3, 11, 14, 21],
    "device_type": ["mobile", "desktop"],
    "destination_account_age_days": [1, 7, 100, 365],
}
SCENARIO_GRID = {
    "amount": [800, 1500, 2500],
    "card_age_days": [60, 200, 400],
    "tx_velocity_1h": [1, 2, 4],
    "tx_velocity_24h": [3, 5, 8],
    "amt_deviation": [0.5, 1.0, 2.0],
    "hour_of_day": [3, 11, 21],
    "device_type": ["mobile", "desktop"],
}


def _field_type(field: str):
    return {"amount": float, "amt_deviation": float, "device_type": str}.get(field, int)


def score_requests_table(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Score request rows on a card with no history with the stored model."""
    model, manifest, _ = load_or_train(spark, data_dir)
    feats = _as_model_rows(new_card_features(requests, device_rate_map(spark, data_dir)))
    rows = imputation_of(manifest).fill(feats)
    scored = gbt.score(model, rows).drop("inputs")
    return scored.withColumn("_threshold", F.lit(float(manifest.threshold)))


def sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and band as one request field varies over a grid, the others at the baseline."""
    rows = []
    for field, values in SWEEP_GRID.items():
        for v in values:
            req = dict(BASE_REQUEST)
            req[field] = _field_type(field)(v)
            rows.append((field, str(v), *[req[k] for k in BASE_REQUEST]))
    schema = "field string, value string, " + REQUEST_SCHEMA
    requests = spark.createDataFrame(rows, schema)
    scored = score_requests_table(spark, data_dir, requests)
    return scored.select("field", "value", "score",
                         decision_band(F.col("score"), F.col("_threshold"), HOLD_EDGE)
                         .alias("decision"))


def scenario_search(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Grid combinations the model would hold (score > 0.70), highest score first, at most k."""
    fields = list(SCENARIO_GRID)
    grid = spark.range(1).select(*[F.explode(F.array(*[F.lit(_field_type(f)(v)) for v in vals]))
                                   .alias(f) for f, vals in SCENARIO_GRID.items()][:1])
    for f in fields[1:]:
        grid = grid.withColumn(f, F.explode(F.array(*[F.lit(_field_type(f)(v))
                                                     for v in SCENARIO_GRID[f]])))
    base = {k2: v for k2, v in BASE_REQUEST.items() if k2 not in fields}
    for name, v in base.items():
        grid = grid.withColumn(name, F.lit(v))
    requests = grid.select(*[F.col(c).cast(t) for c, t in
                             [x.strip().split(" ") for x in REQUEST_SCHEMA.split(",")]])
    scored = score_requests_table(spark, data_dir, requests)
    held = scored.where(F.col("score") > HOLD_EDGE)
    return held.orderBy(F.col("score").desc(), *fields).limit(k).select(
        F.col("amount").cast("double"), F.col("card_age_days").cast("int"),
        F.col("tx_velocity_1h").cast("int"), F.col("tx_velocity_24h").cast("int"),
        F.col("amt_deviation").cast("double"), F.col("hour_of_day").cast("int"),
        "device_type", F.round("score", 4).alias("score"))


def threshold_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    """recall and false-positive rate of scored rows at a threshold."""
    flagged = F.col("score") >= threshold
    y = F.col("label")
    return scored.agg(
        safe_ratio(F.count(F.when(flagged & (y == 1), 1)), F.count(F.when(y == 1, 1))).alias("recall"),
        safe_ratio(F.count(F.when(flagged & (y == 0), 1)), F.count(F.when(y == 0, 1))).alias("fpr"))

