"""Tests for medallion pipeline restarts, crashes, purges, checkpoint loss and maintenance."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, length

from farelake import schemas
from farelake.medallion import jobs, maintenance
from farelake.medallion.hops import catch_up_gold, start_bronze
from farelake.medallion.layers import LayerNames, Layers, set_up_layers
from farelake.medallion.rehearsals import (
    medallion_purge_and_continue,
    stream_hop_progress,
)
from farelake.operators.decoding import decode_body
from farelake.plans.layers import bronze_trips, gold_vendor_totals, bronze_to_silver
from farelake.quality.quarantine import start_screened_bronze
from farelake.quality.vendors import ingestion_lag
from farelake.reports.vendors import daily_trend, largest_trips
from farelake.sources.datasets import read_dataset
from farelake.sources.feeds import read_message_stream
from farelake.storage.workspace import Workspace
from farelake.streaming.preview import preview_stream
from farelake.streaming.runner import CheckpointMismatch
from tests.awkward_tables import write_tables
from tests.crashes import crash_after_write
from tests.support import (
    assert_same_rows,
    make_dataframe,
    message,
    read_rows,
    records,
    to_sorted_tuples,
)


def test_pipeline_handles_restarts_duplicates_and_purge(lake):
    lake.run()
    assert lake.state() == (2, 2, {"a": 10, "b": 5})

    files = set(lake.folder.rglob("*.parquet"))
    lake.run()
    assert set(lake.folder.rglob("*.parquet")) == files

    lake.send(("a", 10))
    lake.run()
    assert lake.state() == (3, 3, {"a": 20, "b": 5})

    lake.layers.purge()
    lake.run()
    assert lake.state() == (0, 0, {})

    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (1, 1, {"a": 20, "b": 6})


def test_gold_stays_empty_without_new_data_after_purge(spark, tmp_path):
    data_dir = write_tables(tmp_path, trip_messages=[message({"vendorID": "a"})])
    assert medallion_purge_and_continue(spark, data_dir).isEmpty()


def test_concurrent_hops_continue_after_purge(lake):
    medallion = lake.run(every="0.1 seconds")
    try:
        medallion.catch_up()
        assert medallion.keeps_running(0.1)
        with pytest.raises(RuntimeError, match="stop the stream"):
            maintenance.deduplicate_and_restate(medallion.layers)
        medallion.layers.purge()
        lake.send(("b", 1))
        medallion.catch_up()
    finally:
        medallion.stop()
    assert lake.state() == (1, 1, {"a": 10, "b": 6})


def test_backlog_can_be_committed_in_multiple_micro_batches(lake):
    lake.send(("a", 1))
    lake.send(("b", 2))
    start_bronze(lake.feed(maxFilesPerTrigger="1"), lake.layers).awaitTermination()
    assert lake.run(batch_bytes=1).layers.gold.last_batch() == 2
    assert lake.state() == (4, 4, {"a": 11, "b": 7})


def test_hop_failure_is_propagated(lake):
    with crash_after_write("silver"):
        medallion = lake.run(every="0.1 seconds")
        try:
            with pytest.raises(StreamingQueryException, match="made up"):
                medallion.keeps_running(60)
        finally:
            medallion.stop()


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_batch_replay_after_crash_is_idempotent(lake, layer):
    lake.run()
    lake.send(("a", 1))
    with crash_after_write(layer), pytest.raises(StreamingQueryException):
        lake.run()
    lake.send(("c", 2))
    lake.run()
    assert lake.state() == (4, 4, {"a": 11, "b": 5, "c": 2})


def test_replay_does_not_restore_purged_rows(lake):
    with crash_after_write("silver"), pytest.raises(StreamingQueryException):
        lake.run()
    catch_up_gold(lake.layers)
    lake.layers.purge()
    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (1, 1, {"a": 10, "b": 6})


@pytest.mark.parametrize("hop", [start_bronze, start_screened_bronze])
@pytest.mark.parametrize("remedy", ["reset", "rejoin"])
def test_losing_all_checkpoints_raises_until_reset_or_recovery(lake, remedy, hop):
    lake.run(bronze_hop=hop)
    lake.workspace = replace(lake.workspace, checkpoints=str(lake.folder / "elsewhere"))
    with pytest.raises(CheckpointMismatch):
        lake.run(bronze_hop=hop)
    assert lake.state() == (2, 2, {"a": 10, "b": 5})

    layers = lake.layers
    if remedy == "reset":
        maintenance.reset(layers)
    else:
        maintenance.reset_bronze_to_latest(layers, lake.feed())
        assert maintenance.recover_silver(layers)
    lake.send(("b", 1))
    lake.run(bronze_hop=hop)
    assert lake.state() == (3, 3, {"a": 10, "b": 6})


def test_reset_replays_feed_without_duplicating_quarantined_rows(lake):
    lake.send((None, 1))
    maintenance.reset(lake.run(bronze_hop=start_screened_bronze).layers)
    layers = lake.run(bronze_hop=start_screened_bronze).layers
    assert lake.state() == (2, 2, {"a": 10, "b": 5})
    assert_same_rows(layers.quarantine.read().select("reason"), [("no_vendor",)])


def test_silver_and_gold_recover_from_stale_checkpoint(lake):
    lake.run()
    lake.send(("a", 10))
    lake.run()
    for log_dir in ("offsets", "commits"):
        (lake.checkpoint_of("silver") / log_dir / "1").unlink()
    with pytest.raises(CheckpointMismatch, match="older"):
        lake.run()
    assert maintenance.recover_silver(lake.layers)
    assert not maintenance.recover_silver(lake.layers)
    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (4, 4, {"a": 20, "b": 6})

    (lake.checkpoint_of("gold") / "offsets" / "0").unlink()
    assert maintenance.recover_gold(lake.layers)
    assert lake.state() == (4, 4, {"a": 20, "b": 6})


def test_rebuilding_silver_from_incomplete_bronze_requires_force(lake):
    layers = lake.run().layers
    layers.bronze.purge()
    with pytest.raises(RuntimeError, match="cannot restore"):
        maintenance.rebuild_silver(layers)
    assert lake.state() == (0, 2, {"a": 10, "b": 5})
    maintenance.rebuild_silver(layers, force=True)
    maintenance.rebuild_gold(layers)
    assert lake.state() == (0, 0, {})


def test_later_batches_add_to_restated_totals(lake):
    lake.send(("a", 10))
    lake.run()
    for _ in range(2):
        maintenance.deduplicate_and_restate(lake.layers)
        assert lake.state() == (3, 2, {"a": 10, "b": 5})
    lake.send(("a", 1))
    lake.run()
    assert lake.state() == (4, 3, {"a": 11, "b": 5})


def test_hops_continue_after_repeated_backfills(lake):
    lake.run()
    for _ in range(2):
        maintenance.backfill(lake.layers, lake.feed())
        assert lake.state() == (2, 2, {"a": 10, "b": 5})
    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (3, 3, {"a": 10, "b": 6})


def test_silver_continues_after_bronze_schema_evolution(lake):
    lake.run()
    maintenance.widen_bronze(lake.layers)
    lake.send(("c", 1))
    lake.run()
    assert lake.state() == (3, 3, {"a": 10, "b": 5, "c": 1})
    extras = lake.layers.bronze.read().select("vendorID", "extra")
    assert_same_rows(extras, [("a", None), ("b", None), ("c", 1.0)])


def test_archive_merge_is_idempotent(spark, workspace, folders):
    layers = Layers(workspace)
    archive = read_dataset(spark, folders["awkward"], "trip_archive")
    maintenance.merge_archive(layers, archive)
    files = layers.silver.read().inputFiles()
    maintenance.merge_archive(layers, archive)
    assert files and layers.silver.read().inputFiles() == files


def test_compaction_overwrites_output_and_supports_partition_pruning(
    spark, workspace, folders
):
    jobs.compact_silver_by_day(spark, folders["awkward"], workspace)
    daily_stats = records(
        jobs.compact_silver_by_day(spark, folders["small"], workspace)
    )
    assert sum(day["row_count"] for day in daily_stats) == len(
        read_rows(folders["small"], "silver_taxi")
    )
    assert {day["file_count"] for day in daily_stats} == {1}
    table = workspace.daily_table(
        "streaming_silver.TaxiByPickup", schemas.SILVER, "pickup_day"
    )
    files_df = (
        table.read().filter("pickup_day = DATE '2024-02-01'").select(input_file_name())
    )
    assert {Path(file).parent.name for (file,) in files_df.collect()} == {
        "pickup_day=2024-02-01"
    }


def test_layers_use_configured_names_and_locations(spark, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path), locations={"mart": str(tmp_path / "fast")}
    )
    set_up_layers(workspace, LayerNames(gold="mart.Vendors"))
    assert spark.sql("SELECT * FROM streaming_bronze.Taxi").schema == schemas.BRONZE
    assert spark.sql("SELECT * FROM streaming_silver.Taxi").schema == schemas.SILVER
    assert spark.sql("SELECT * FROM mart.Vendors").schema == schemas.GOLD
    assert (tmp_path / "fast" / "vendors").is_dir()


def test_reports_read_the_stored_silver_table(spark, workspace, folders):
    exported = read_dataset(spark, folders["awkward"], "silver_taxi")
    table = Layers(workspace).silver
    table.insert(exported)
    for report in (daily_trend, largest_trips, ingestion_lag):
        assert_same_rows(report(spark.table(table.name)), report(exported))


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "text"])
def test_feed_supports_multiple_file_formats(spark, workspace, tmp_path, source_format):
    messages = make_dataframe(
        spark, "trip_messages", [message({"vendorID": vendor}) for vendor in "ab"]
    )
    source_df = decode_body(messages) if source_format == "text" else messages
    source_df.write.save(str(tmp_path / "feed"), source_format)
    feed = read_message_stream(spark, source_format, {"path": str(tmp_path / "feed")})
    layers = Layers(workspace)
    start_bronze(feed, layers).awaitTermination()
    assert_same_rows(layers.bronze.read().select("vendorID"), [("a",), ("b",)])


def test_file_with_old_modification_time_is_not_skipped(lake):
    lake.run()
    lake.send(("a", 1))
    os.utime(max((lake.folder / "trip_messages.parquet").iterdir()), (0, 0))
    lake.run()
    assert lake.state() == (3, 3, {"a": 11, "b": 5})


@pytest.mark.parametrize(
    "job", [jobs.refine_bronze_to_silver, jobs.medallion_end_to_end]
)
def test_batch_rows_share_current_ingestion_timestamp(spark, folders, job):
    started_at = datetime.now(timezone.utc)
    (ingested_at,) = {
        row["ingestion_date"] for row in records(job(spark, folders["small"]))
    }
    assert started_at <= ingested_at <= datetime.now(timezone.utc)


def test_every_stage_can_be_previewed(spark, lake):
    lake.send(("a", 1), ("c", 1))
    lake.send(("d", 1))
    raw = lake.feed(maxFilesPerTrigger="1")
    silver = bronze_to_silver(bronze_trips(raw))
    for stage in (raw, decode_body(raw), bronze_trips(raw), silver):
        preview = preview_stream(stage, limit=3)
        assert (preview.columns, preview.count()) == (stage.columns, 3)
    gold = preview_stream(gold_vendor_totals(silver), "complete", limit=2)
    assert_same_rows(
        gold.select("vendor_id", "total_amount_per_vendor"), [("a", 11.0), ("b", 5.0)]
    )
    assert not spark.streams.active


def test_preview_returns_subset_of_feed_rows(spark, folders):
    messages = read_dataset(spark, folders["awkward"], "trip_messages")
    envelope_columns = ["partition_id", "sequence_number", "enqueued_time", "size"]
    messages_with_size = messages.withColumn("size", length("body"))
    trips = bronze_trips(
        messages_with_size, ["vendorID", "totalAmount"], envelope_columns
    )
    all_rows = Counter(map(repr, to_sorted_tuples(trips)))
    preview_rows = Counter(
        map(
            repr,
            to_sorted_tuples(jobs.preview_message_stream(spark, folders["awkward"])),
        )
    )
    assert preview_rows.total() == 100 and preview_rows <= all_rows


def test_streams_leave_session_config_unchanged(spark, lake):
    original_conf = spark.conf.getAll
    lake.run()
    assert spark.conf.getAll == original_conf


def test_progress_accounts_for_every_message_at_every_hop(spark, folders):
    messages = read_rows(folders["small"], "trip_messages")
    min_enqueued_time = min(row["enqueued_time"] for row in messages)
    progress = records(stream_hop_progress(spark, folders["small"]).orderBy("batch_id"))
    for hop in ("bronze", "silver", "gold"):
        batches = [row for row in progress if row["hop"] == hop]
        first, last = batches[0], batches[-1]
        assert sum(row["input_rows"] for row in batches) == len(messages)
        assert all(
            row["input_rows"] <= row["backlog_rows"] <= len(messages) for row in batches
        )
        assert all(
            row["rows_per_second"] > 0 and row["transit_seconds"] > 0 for row in batches
        )
        assert last["backlog_rows"] == last["input_rows"]
        assert (
            first["finished_at"] - timedelta(seconds=first["broker_delay_seconds"])
            == min_enqueued_time
        )
