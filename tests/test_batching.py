"""Tests that streaming results are unaffected by row order, batching, crashes and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.functions.instants import DAY, MINUTE, epoch_millis
from farelake.jobs import discover_jobs
from farelake.live.cabs import keep_overlapping_trips, stream_overlapping_trips
from farelake.live.gateways import stream_gateway_silences
from farelake.sources.datasets import DATASET_SCHEMAS, stream_dataset
from tests.crashes import crash_after_write
from tests.support import (
    NOON,
    append_input_file,
    assert_same_rows,
    message,
    list_parquet_files,
)

JOBS = discover_jobs()

STREAM_SOURCE_BY_JOB = {
    "aggregate_silver_to_gold": "silver_taxi",
    "upsert_gold_totals": "bronze_taxi",
    "quarantine_bad_messages": "trip_messages",
    "stream_deduplicated_totals": "trip_messages",
    "stream_hourly_vendor_totals": "silver_taxi",
    "stream_late_trip_routing": "trip_messages",
    "stream_sliding_zone_demand": "trip_messages",
    "stream_borough_totals": "trip_messages",
    "stream_top_routes": "trip_messages",
    "stream_cab_shifts": "trip_messages",
    "stream_latest_cab_state": "trip_messages",
    "stream_gateway_silences": "trip_messages",
    "stream_overlapping_trips": "trip_messages",
    "stream_fare_scoring": "trip_messages",
}


@pytest.mark.parametrize("name", STREAM_SOURCE_BY_JOB)
def test_shuffled_batches_with_crash_recovery_match_single_batch(
    spark, workspace, folders, tmp_path, name
):
    job = JOBS[name]
    source_table = STREAM_SOURCE_BY_JOB[name]
    tables = {
        table: pq.read_table(f"{folders['awkward']}/{table}.parquet")
        for table in DATASET_SCHEMAS
    }
    rows = tables.pop(source_table)
    for table, contents in tables.items():
        append_input_file(tmp_path, table, contents)
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))

    def append_batch_and_run(batch_index: int):
        append_input_file(
            tmp_path, source_table, rows.take(shuffled_indices[batch_index::3])
        )
        return job(spark, str(tmp_path), workspace)

    append_batch_and_run(0)
    with crash_after_write(), pytest.raises(StreamingQueryException, match="made up"):
        append_batch_and_run(1)
    assert_same_rows(append_batch_and_run(2), job(spark, folders["awkward"]))


def test_failed_write_stops_streaming_job(spark, workspace, folders):
    messages = stream_dataset(spark, folders["awkward"], "trip_messages")
    with crash_after_write("cabtrips"), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        keep_overlapping_trips(messages, workspace, every="1 minute").finish()
    assert not spark.streams.active


def test_small_batch_does_not_rewrite_old_alerts(spark, workspace, tmp_path):
    history = [message("{}", enqueued_time=NOON + day * DAY) for day in range(200)]
    append_input_file(tmp_path, "trip_messages", history)
    stream_gateway_silences(spark, str(tmp_path), workspace)
    existing_files = list_parquet_files(workspace.root)
    append_input_file(
        tmp_path, "trip_messages", [message("{}", enqueued_time=NOON + 70.5 * DAY)]
    )
    assert stream_gateway_silences(spark, str(tmp_path), workspace).count() == 200
    new_files = list_parquet_files(workspace.root) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 3


def test_trip_batch_reads_only_nearby_day_partitions(spark, workspace, tmp_path):
    def make_trip(day: int, minutes: int) -> dict:
        times = (
            epoch_millis(NOON + day * DAY + offset * MINUTE) for offset in (0, minutes)
        )
        return message(dict(zip(["tpepPickupDateTime", "tpepDropoffDateTime"], times)))

    append_input_file(tmp_path, "trip_messages", [make_trip(0, 10), make_trip(5, 10)])
    stream_overlapping_trips(spark, str(tmp_path), workspace)
    (pruned_file,) = (
        file
        for file in list_parquet_files(workspace.root)
        if "day=2024-04-01" in str(file)
    )
    pruned_file.write_text("damage made up for the test")
    append_input_file(tmp_path, "trip_messages", [make_trip(5, 10), make_trip(5, 20)])
    pairs = stream_overlapping_trips(spark, str(tmp_path), workspace)
    assert_same_rows(pairs.select("overlap_millis"), [(600_000,)])
