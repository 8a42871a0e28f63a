"""Inbound payment events: producing them, parsing them, and card state as of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import payments as pf
from txnrisk.operators.card_history import MICROS_PER_DAY, card_history_features
from txnrisk.operators.target_rates import lookup_rate
from txnrisk.plans.features import device_rate_map
from txnrisk.session import ensure_checkpoint_dir, ensure_utc
from txnrisk.sources import messages as msg
from txnrisk.sources import tables

RECENT_DAYS = 30
CONTRACT_EVENT_COLUMNS = msg.MESSAGE_COLUMNS


def round_cents(c):
    """Round to 2 decimals on the scaled double, as the producer does."""
    return F.round(c * 100.0, 0) / 100.0


def events_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments as inbound event messages: calendar fields, neutral history fields, raw payload."""
    ensure_utc(spark)
    pay = tables.payments(spark, data_dir)
    ident = tables.payment_identity(spark, data_dir).select("TransactionID", "DeviceType")
    rows = pay.join(ident, "TransactionID", "left")
    dt = F.col("TransactionDT")
    hour = pf.hour_of_day(dt)
    day = pf.day_of_week(dt)
    raw = F.struct(
        F.col("TransactionAmt").alias("TransactionAmt"), dt.cast("double").alias("TransactionDT"),
        F.col("DeviceType").alias("DeviceType"), F.col("P_emaildomain").alias("P_emaildomain"),
        *[F.col(c).alias(c) for c in pf.CARD_KEY_COLUMNS])
    return rows.select(
        "TransactionID",
        F.concat(F.lit("TXN-"), F.col("TransactionID").cast("string")).alias("transaction_id"),
        pf.card_uid().alias("card_id"),
        round_cents(F.col("TransactionAmt")).alias("amount"),
        F.col("DeviceType").alias("device_type"),
        hour.cast("int").alias("hour_of_day"), day.cast("int").alias("day_of_week"),
        (hour <= 4).alias("is_late_night"), (day >= 5).alias("is_weekend"),
        F.lit(0).alias("destination_account_age_days"), F.lit(0).alias("tx_velocity_1h"),
        F.lit(0).alias("tx_velocity_24h"), F.lit(1.0).alias("amt_deviation"),
        F.lit(0).alias("card_age_days"), raw.alias("raw"),
        pf.event_time(dt).alias("event_time"))


def publish_events(events: DataFrame, path: str) -> None:
    """Write events as JSON messages keyed by card, in event-time order across the files.

    Ranges of event time, not cards, are dealt to tasks, so a busy card is no hot spot and
    its messages still stand in order.
    """
    value = F.to_json(F.struct(*[c for c in events.columns if c not in ("TransactionID", "event_time")]))
    (events.select(F.col("card_id").alias("key"), value.alias("value"), "event_time", "transaction_id")
     .repartitionByRange("event_time", "transaction_id").sortWithinPartitions("event_time", "transaction_id")
     .drop("transaction_id").write.json(path))


def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound messages split into accepted requests and rejects with sorted reasons."""
    parsed = msg.parsed_events(tables.event_messages(spark, data_dir))
    return parsed.select(*CONTRACT_EVENT_COLUMNS)


def accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parsed_events(tables.event_messages(spark, data_dir)).where(F.col("accepted"))


def _payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = tables.payments(spark, data_dir)
    return pay.select(
        pf.card_uid().alias("card_uid"), pf.time_micros(F.col("TransactionDT")).alias("t_us"),
        F.col("TransactionAmt").alias("amount"), F.lit(0).alias("src"),
        F.col("TransactionID").alias("pid"), F.lit(None).cast("string").alias("eid"))


def _event_rows(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("card_id").alias("card_uid"), pf.time_micros(F.col("event_dt")).alias("t_us"),
        F.col("amount").alias("amount"), F.lit(1).alias("src"),
        F.lit(None).cast("long").alias("pid"), F.col("transaction_id").alias("eid"))


def card_state(rows: DataFrame) -> DataFrame:
    """Per card: lifetime totals and the entries of its last 30 days, ordered.

    ``rows`` has card_uid, t_us, amount and the order keys src, pid, eid. Recent
    entries are gathered per (card, day) first and then stitched in day order,
    so building a busy card's list is spread over its days.
    """
    totals = rows.groupBy("card_uid").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count("amount").alias("amount_count"),
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount_sum"),
        F.max("amount").alias("amount_max"), F.min("t_us").alias("_first"),
        F.max("t_us").alias("_last"))
    edge = totals.select("card_uid", (F.col("_last") - RECENT_DAYS * MICROS_PER_DAY).alias("_edge"))
    recent = rows.join(edge, "card_uid").where(F.col("t_us") >= F.col("_edge"))
    per_day = recent.groupBy("card_uid", F.floor(F.col("t_us") / MICROS_PER_DAY).alias("_day")).agg(
        F.sort_array(F.collect_list(F.struct("t_us", "src", "pid", "eid", "amount"))).alias("_e"))
    stitched = per_day.groupBy("card_uid").agg(
        F.sort_array(F.collect_list(F.struct("_day", "_e"))).alias("_days"))
    entries = F.flatten(F.transform(F.col("_days"), lambda d: d["_e"]))
    recent_col = F.transform(entries, lambda e: F.struct(
        F.timestamp_micros(e["t_us"] + pf.ORIGIN_EPOCH_SECONDS * pf.MICROS_PER_SECOND).alias("t"),
        e["amount"].alias("amount")))
    return totals.join(stitched, "card_uid", "left").select(
        "card_uid", "txn_count", "amount_count", "amount_sum", "amount_max",
        _ts(F.col("_first")).alias("first_seen"), _ts(F.col("_last")).alias("last_seen"),
        F.coalesce(recent_col, F.array().cast(
            "array<struct<t:timestamp,amount:double>>")).alias("recent"))


def _ts(t_us):
    return F.timestamp_micros(t_us + pf.ORIGIN_EPOCH_SECONDS * pf.MICROS_PER_SECOND)


def card_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: lifetime totals and the last 30 days of payments (warm-start state)."""
    ensure_utc(spark)
    return card_state(_payment_rows(spark, data_dir))


def save_card_state(state: DataFrame, path: str) -> None:
    state.write.mode("errorifexists").parquet(path)


def merge_card_state(snapshot: DataFrame, events: DataFrame,
                     merged_ids: DataFrame | None = None,
                     retention_days: float = RECENT_DAYS) -> tuple[DataFrame, DataFrame]:
    """Fold a batch of accepted events into a stored card snapshot.

    Returns (new snapshot, new merged-id list). Events whose transaction_id is in
    ``merged_ids`` are skipped, so applying a batch twice changes nothing. Cards
    without new events keep their row as it is. At equal times stored payments
    order before events, and events by transaction_id.
    """
    ev = events.select("transaction_id", "card_id", "event_dt", "amount")
    if merged_ids is not None:
        ev = ev.join(merged_ids, "transaction_id", "left_anti")
    rows = _event_rows(ev)
    agg = rows.groupBy("card_uid").agg(
        F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_na"),
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("_s"), F.max("amount").alias("_mx"),
        F.min("t_us").alias("_first"), F.max("t_us").alias("_last"),
        F.collect_list(F.struct("t_us", "src", "pid", "eid", "amount")).alias("_new"))
    s = snapshot.alias("s")
    joined = s.join(agg, "card_uid", "full")
    has_new = F.col("_n").isNotNull()
    origin = pf.ORIGIN_EPOCH_SECONDS * pf.MICROS_PER_SECOND
    old_entries = F.transform(
        F.coalesce(F.col("recent"), F.array().cast("array<struct<t:timestamp,amount:double>>")),
        lambda e, i: F.struct((F.unix_micros(e["t"]) - origin).alias("t_us"),
                              F.lit(0).alias("src"), i.cast("long").alias("pid"),
                              F.lit(None).cast("string").alias("eid"), e["amount"].alias("amount")))
    last = F.greatest(F.unix_micros(F.col("last_seen")) - origin, F.col("_last"))
    edge = last - F.lit(int(retention_days * MICROS_PER_DAY))
    no_entries = F.filter(old_entries, lambda e: F.lit(False))
    merged = F.filter(F.sort_array(F.concat(old_entries, F.coalesce(F.col("_new"), no_entries))),
                      lambda e: e["t_us"] >= edge)
    as_recent = F.transform(merged, lambda e: F.struct(_ts(e["t_us"]).alias("t"),
                                                      e["amount"].alias("amount")))
    out = joined.select(
        "card_uid",
        F.when(~has_new, F.col("txn_count")).otherwise(
            F.coalesce("txn_count", F.lit(0)) + F.col("_n")).alias("txn_count"),
        F.when(~has_new, F.col("amount_count")).otherwise(
            F.coalesce("amount_count", F.lit(0)) + F.col("_na")).alias("amount_count"),
        F.when(~has_new, F.col("amount_sum")).otherwise(
            F.coalesce("amount_sum", F.lit(0.0)) + F.col("_s")).alias("amount_sum"),
        F.when(~has_new, F.col("amount_max")).otherwise(
            F.greatest("amount_max", "_mx")).alias("amount_max"),
        F.when(~has_new, F.col("first_seen")).otherwise(F.least(
            F.col("first_seen"), _ts(F.col("_first")))).alias("first_seen"),
        F.when(~has_new, F.col("last_seen")).otherwise(_ts(last)).alias("last_seen"),
        F.when(~has_new, F.col("recent")).otherwise(as_recent).alias("recent"))
    new_ids = ev.select("transaction_id")
    ids = new_ids if merged_ids is None else merged_ids.select("transaction_id").unionByName(new_ids)
    return out, ids


def update_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment snapshot with this topic's accepted events merged in."""
    ensure_utc(spark)
    snapshot = card_state_snapshot(spark, data_dir)
    merged, _ = merge_card_state(snapshot, accepted_events(spark, data_dir))
    return merged


def point_in_time_rows(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    """Payment history of the events' cards plus the events, in card-history shape."""
    ev_rows = _event_rows(events)
    cards = ev_rows.select("card_uid").distinct()
    hist = _payment_rows(spark, data_dir).join(cards, "card_uid", "left_semi")
    return hist.unionByName(ev_rows)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each accepted event as of its own time, over payment history and earlier events."""
    ensure_utc(spark)
    return features_for_events(spark, data_dir, accepted_event_table(spark, data_dir))


EVENT_FEATURE_INPUTS = ("transaction_id", "card_id", "event_dt", "amount", "device_type",
                        "p_emaildomain")


def accepted_event_table(spark: SparkSession, data_dir: str,
                         columns=EVENT_FEATURE_INPUTS) -> DataFrame:
    """Accepted first deliveries, narrow, parsed once and written under the checkpoint folder.

    Several branches of a job read the events; the reliable checkpoint keeps the
    topic from being parsed and de-duplicated once per branch.
    """
    ensure_checkpoint_dir(spark)
    return accepted_events(spark, data_dir).select(*columns).checkpoint()


def features_for_events(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    rows = point_in_time_rows(spark, data_dir, events)
    hist = card_history_features(rows, keys=["src", "eid"], tie_break=["src", "pid", "eid"]) \
        .where(F.col("src") == 1).drop("src")
    dt = F.col("event_dt")
    cal = pf.calendar_columns(dt)
    mail = pf.email_columns(F.col("p_emaildomain"))
    base = events.select(F.col("transaction_id").alias("eid"), "device_type",
                         *[c.alias(n) for n, c in cal.items()],
                         *[c.alias(n) for n, c in mail.items()])
    rates = device_rate_map(spark, data_dir)
    base = lookup_rate(base, rates, F.col("device_type"), "DeviceType", "device_type_fraud_rate")
    out = base.join(hist, "eid")
    return out.select(
        F.col("eid").alias("transaction_id"), "card_uid", "txn_count_1h", "txn_count_24h",
        "txn_value_24h", "amt_was_missing", "amt_no_history", "amt_dev_from_card_mean",
        "amt_dev_ratio_card_mean", "is_largest_for_card", "hour_of_day", "day_of_week",
        "is_weekend", "is_late_night", "card_age_days", "p_email_was_missing", "p_email_is_free",
        "card_amt_avg_30d", "device_type_fraud_rate")
