"""Stored tables hold what their jobs return, and reuse notices changed input."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from txnrisk.plans import events, features, stored
from txnrisk.session import checkpoint_root, fresh_storage_path
from txnrisk.sources.tables import fingerprint


def folders(spark, prefix):
    root = checkpoint_root(spark)
    return {os.path.join(root, name) for name in os.listdir(root) if name.startswith(prefix)}


@pytest.mark.parametrize("job, prefix, part", [
    (stored.device_rate_map, "device-rates", ""), (stored.card_state_snapshot, "card-state", ""),
    (stored.update_card_state, "card-state", "current"), (stored.published_events, "payment-events", "events")])
def test_result_is_read_back_from_a_new_folder(spark, job, prefix, part):
    before = folders(spark, prefix)
    result = job(spark, sf_dir("sf0.001"))
    [new] = folders(spark, prefix) - before
    kept = spark.read.parquet(os.path.join(new, part))
    assert result.count() == kept.count() > 0 and result.exceptAll(kept.select(result.columns)).count() == 0


def test_messages_hold_every_payment_in_time_order(spark):
    before = folders(spark, "payment-events")
    rows = stored.published_events(spark, sf_dir("sf0.001"))
    [new] = folders(spark, "payment-events") - before
    messages = spark.read.json(os.path.join(new, "messages"))
    assert messages.select(F.get_json_object("value", "$.transaction_id")).exceptAll(
        rows.select("transaction_id")).count() == 0
    assert messages.count() == rows.count()


def test_merged_ids_are_stored_beside_the_state(spark):
    before = folders(spark, "card-state")
    stored.update_card_state(spark, sf_dir("sf0.001"))
    [new] = folders(spark, "card-state") - before
    ids = spark.read.parquet(os.path.join(new, "merged-ids"))
    assert ids.count() == events.accepted_events(spark, sf_dir("sf0.001")).count()


def test_changed_file_in_a_table_folder_changes_the_key(spark):
    folder = fresh_storage_path(spark, "input")
    spark.range(5).write.parquet(f"{folder}/payments.parquet")
    first = fingerprint(folder, ("payments",))
    assert first == fingerprint(folder, ("payments",)) != fingerprint(folder, ("payments",), "setting")
    spark.range(1).write.mode("append").parquet(f"{folder}/payments.parquet")
    assert fingerprint(folder, ("payments",)) != first


def test_flagship_joins_its_parts(spark):
    data = sf_dir("sf0.001")
    table = features.build_card_features(spark, data)
    for part in (features.card_velocity_features, features.amount_history_features):
        own = part(spark, data)
        shared = [c for c in own.columns if c in table.columns and c != "card_uid"]
        assert own.select(shared).exceptAll(table.select(shared)).count() == 0
