"""Test that downstream streams keep exact totals or raise a clear error after table maintenance."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.live.vendors import keep_amount_quantiles
from farelake.medallion import maintenance
from farelake.medallion.hops import catch_up_silver, start_bronze
from farelake.medallion.progress import ProgressLog, probe_input
from farelake.sources.datasets import read_dataset
from farelake.storage.appends import UnreadRows, read_table_stream
from farelake.storage.folders import Folder
from farelake.storage.tables import Table
from farelake.streaming.runner import CheckpointMismatch, reset_stream, start_stream
from farelake.streaming.sinks import start_append_stream
from tests.crashes import crash_after_write
from tests.support import (
    assert_same_rows,
    settings,
    list_parquet_files,
    to_sorted_tuples,
)

FAR_FUTURE = date(9999, 1, 1)


def fail_after_moves(num_moves: int):
    """Patch ``Folder.move_to`` to raise after ``num_moves`` successful file or folder moves."""
    remaining_moves = iter(range(num_moves, -1, -1))
    original_move_to = Folder.move_to

    def move_or_crash(source: Folder, target: Folder) -> None:
        if not next(remaining_moves):
            raise RuntimeError("a crash made up for the test")
        original_move_to(source, target)

    return patch.object(Folder, "move_to", move_or_crash)


def test_load_with_old_modification_times_reaches_gold(lake):
    bronze = lake.run().layers.bronze
    files_before = list_parquet_files(bronze.folder.uri)
    lake.send(("c", 1))
    start_bronze(lake.feed(), lake.layers).awaitTermination()
    for file in list_parquet_files(bronze.folder.uri) - files_before:
        os.utime(file, (0, time.time() - 8 * 86_400))
    lake.run()
    assert lake.state() == (3, 3, {"a": 10, "b": 5, "c": 1})


def test_streams_resume_after_backfill_and_expiry(lake):
    maintenance.backfill(lake.layers, lake.feed())
    lake.layers.silver.expire(FAR_FUTURE)
    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (3, 1, {"a": 10, "b": 6})


def test_batch_backfill_requires_bronze_checkpoint_reset(spark, lake):
    maintenance.backfill(
        lake.layers, read_dataset(spark, str(lake.folder), "trip_messages")
    )
    with pytest.raises(CheckpointMismatch, match="in bulk"):
        lake.run()
    maintenance.reset_bronze_to_latest(lake.layers, lake.feed())
    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (3, 3, {"a": 10, "b": 6})


def test_downstream_stream_requires_reset_after_silver_is_restated(lake):
    def get_trip_counts():
        result = keep_amount_quantiles(
            lake.layers.silver.stream(), lake.workspace
        ).finish()
        return dict(result.select("vendor_id", "trips").collect())

    lake.send(("a", 10))
    lake.run()
    assert get_trip_counts() == {"a": 2, "b": 1}
    maintenance.deduplicate_and_restate(lake.layers)
    with pytest.raises(CheckpointMismatch, match="count them again") as exc_info:
        get_trip_counts()
    reset_stream(exc_info.value.tables)
    assert get_trip_counts() == {"a": 1, "b": 1}


def test_interrupted_rewrite_blocks_reads_until_retried(spark, lake):
    lake.send(("a", 10))
    silver = lake.run().layers.silver
    with fail_after_moves(1), pytest.raises(RuntimeError, match="made up"):
        maintenance.deduplicate_and_restate(lake.layers)
    with pytest.raises(Exception, match="being rewritten"):
        spark.table(silver.name).count()
    with pytest.raises(RuntimeError, match="being rewritten"):
        lake.run()
    maintenance.deduplicate_and_restate(lake.layers)
    assert lake.state() == (3, 2, {"a": 10, "b": 5})


def test_expiring_unread_rows_requires_force(lake):
    layers = lake.layers
    start_bronze(lake.feed(), layers).awaitTermination()
    with pytest.raises(UnreadRows):
        layers.bronze.expire(FAR_FUTURE)
    with crash_after_write("silver"), pytest.raises(StreamingQueryException):
        catch_up_silver(layers)
    with pytest.raises(UnreadRows):
        layers.bronze.expire(FAR_FUTURE)
    catch_up_silver(layers)
    layers.bronze.expire(FAR_FUTURE)
    assert lake.state() == (0, 2, {})
    layers.silver.expire(FAR_FUTURE, force=True)
    assert lake.state() == (0, 0, {})


def test_existing_and_new_readers_process_compacted_rows_exactly_once(spark, lake):
    medallion = lake.run(every="0.1 seconds")
    try:
        for _ in range(3):
            medallion.catch_up()
            lake.send(("a", 1))
        medallion.catch_up()
        rows_before = to_sorted_tuples(medallion.layers.silver.read())
        maintenance.compact(medallion.layers)
        assert to_sorted_tuples(medallion.layers.silver.read()) == rows_before
        assert medallion.layers.silver.files().count() == 1
        lake.send(("b", 1))
        medallion.catch_up()
    finally:
        medallion.stop()
    lake.send(("c", 1))
    start_bronze(lake.feed(), lake.layers).awaitTermination()
    maintenance.compact(lake.layers)
    assert lake.layers.bronze.files().count() == 2
    lake.run()
    assert lake.state() == (7, 7, {"a": 13, "b": 6, "c": 1})
    new_stream = read_table_stream(spark, lake.layers.silver.name)
    copied = start_append_stream(new_stream, lake.workspace, "shop.Copy").finish()
    assert_same_rows(copied, lake.layers.silver.read())


def test_compaction_skips_large_files_and_merges_load_partitions(spark, workspace):
    table = workspace.append_table("shop.Numbers", spark.range(0).schema)
    table.append(spark.range(50_000, numPartitions=1).union(spark.range(1)), "first")
    large_file = max(list_parquet_files(table.folder.uri), key=os.path.getsize)
    stat_before = large_file.stat()
    for number in range(5):
        table.append(spark.range(number, number + 1), f"small{number}")
    rows_before = to_sorted_tuples(table.read())
    table.compact(file_bytes=100_000)
    assert (
        to_sorted_tuples(table.read()) == rows_before
        and large_file.stat().st_ino == stat_before.st_ino
    )
    assert len(list_parquet_files(table.folder.uri)) == 2
    assert [name for name in table.folder if name[0] != "_"] == ["load_id=first"]


def test_compaction_collects_only_output_file_names(spark, workspace):
    df = spark.range(4000, numPartitions=40)
    collected = []
    table = workspace.append_table("shop.Numbers", df.schema)
    table.append(df, "first")
    small_files = list_parquet_files(table.folder.uri)

    def spy_on(method_name: str):
        original_method = getattr(type(df), method_name)

        def collect_and_record(self):
            collected.append(list(original_method(self)))
            return collected[-1]

        return patch.object(type(df), method_name, collect_and_record)

    with spy_on("collect"), spy_on("toLocalIterator"):
        table.compact(file_bytes=sum(map(os.path.getsize, small_files)) // 4)
    assert_same_rows(table.read(), df)
    collected_files = {file for file in small_files if file.name in str(collected)}
    assert len(collected_files) == 4 and collected_files == list_parquet_files(
        table.folder.uri
    )


def test_compaction_lists_files_once_and_collects_plan_once(spark, workspace):
    df = spark.range(10)
    table = workspace.append_table("shop.Numbers", df.schema)
    for label in ("first", "second"):
        table.append(df, label)
    collect_patch = patch.object(
        type(df), "collect", autospec=True, side_effect=type(df).collect
    )
    with patch.object(
        table, "files", wraps=table.files
    ) as mock_files, collect_patch as mock_collect:
        table.compact()
    assert len(list_parquet_files(table.folder.uri)) == 1
    assert mock_files.call_count == 1
    # The other collect returns a scalar used to decide whether the plan can be broadcast.
    assert mock_collect.call_count == 2


def test_compaction_respects_slowest_reader_and_preserves_duplicates_and_nulls(
    spark, workspace
):
    df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (2, ''), (NULL, NULL) AS t(id, word)"
    ).coalesce(1)
    table = workspace.append_table("shop.Words", df.schema, awaits_reader=True)

    def run_reader(name: str):
        return start_append_stream(table.stream(), workspace, f"shop.{name}").finish()

    table.compact()
    for label in ("a", "c"):
        table.append(df, label)
    table.compact()
    assert table.unread_files().count() == table.files().count() == 2
    run_reader("Slow")
    table.append(df, "b")
    run_reader("Fast")
    table.append(df, "d")
    table.compact()
    assert to_sorted_tuples(table.files().select("load_id")) == [("a",), ("b",), ("d",)]
    assert to_sorted_tuples(table.unread_files().select("load_id")) == [("b",), ("d",)]
    for result in (table.read(), run_reader("Slow"), run_reader("Fast")):
        assert_same_rows(result, to_sorted_tuples(df) * 4)


def test_compaction_is_consistent_across_independent_catalogs(spark, workspace):
    def open_table(process_name: str):
        process_workspace = replace(
            workspace, suffix=f"{workspace.suffix}_{process_name}"
        )
        return process_workspace.append_table("shop.Numbers", spark.range(0).schema)

    first = open_table("first")
    second = open_table("second")
    for table in (first, second, second):
        table.insert(spark.range(1))
    first.compact()
    assert open_table("third").read().count() == 3
    second.insert(spark.range(1))
    with fail_after_moves(1), pytest.raises(RuntimeError, match="made up"):
        first.compact()
    restarted = open_table("restarted")
    with pytest.raises(Exception, match="being rewritten"):
        spark.table(restarted.name).collect()
    restarted.compact()
    assert restarted.read().count() == 4


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_interrupted_compaction_can_be_retried(lake, moves):
    lake.run()
    lake.send(("a", 1))
    lake.run()
    with fail_after_moves(moves), pytest.raises(RuntimeError, match="made up"):
        maintenance.compact(lake.layers)
    maintenance.compact(lake.layers)
    lake.send(("b", 1))
    lake.run()
    assert lake.state() == (4, 4, {"a": 11, "b": 6})


@pytest.mark.parametrize("moves", [2, 5])
def test_erase_vendors_deletes_rows_and_preserves_other_historical_totals(lake, moves):
    lake.run().layers.silver.expire(FAR_FUTURE)
    lake.send(("a", 1), ("b", 2), ("A", 3), (None, 4))
    lake.run()
    lake.send(("a", 100), ("b", 10))
    start_bronze(lake.feed(), lake.layers).awaitTermination()
    with fail_after_moves(moves), pytest.raises(Exception, match="made up"):
        maintenance.erase_vendors(lake.layers, ["a"])
    maintenance.erase_vendors(lake.layers, ["a"])
    for file in list_parquet_files(lake.workspace.root):
        assert "a" not in pq.ParquetFile(file).read().column(0).to_pylist()
    lake.send(("a", 7))
    lake.run()
    assert lake.state() == (6, 5, {"a": 7, "b": 17, "A": 3, None: 4})


@pytest.mark.parametrize("ignore_deletes", [True, False])
def test_planned_batch_tolerates_missing_files_only_with_ignore_deletes(
    lake, ignore_deletes
):
    source = lake.run().layers.bronze
    target = lake.workspace.append_table("shop.Copy", source.schema)

    def purge_and_append(batch_df, label: str) -> None:
        source.purge()
        target.append(batch_df, label)

    stream_df = read_table_stream(lake.spark, source.name, ignore_deletes)
    query = start_stream(
        stream_df, purge_and_append, [target], lake.workspace.checkpoint(target)
    )
    if ignore_deletes:
        query.awaitTermination()
        assert target.last_batch() == 0
    else:
        with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
            query.awaitTermination()


def test_only_append_only_tables_can_be_streamed_by_name(spark, lake):
    with pytest.raises(ValueError, match="append-only"):
        read_table_stream(spark, lake.layers.gold.name)


def test_restart_does_not_list_partitions(spark, lake):
    lake.run()
    lake.send(("a", 1))
    with patch.object(Table, "_partitions") as mock_partitions:
        with patch.object(type(spark.catalog), "recoverPartitions") as mock_recover:
            lake.run()
    assert not mock_partitions.called and not mock_recover.called
    assert lake.state() == (3, 3, {"a": 11, "b": 5})


def test_progress_log_records_every_batch_and_stopped_stream_backlog(spark, lake):
    log, backlogs = ProgressLog(lake.workspace), []
    with log.recording(lake.layers):
        lake.run(probe=probe_input)
    for num_batches in (1, 4):
        for _ in range(num_batches):
            lake.send(("a", 1), ("b", 1))
        feed = probe_input("bronze", lake.feed(maxFilesPerTrigger="1"))
        low_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "2"}
        with settings(spark, low_retention_conf), log.recording(lake.layers):
            start_bronze(feed, lake.layers).awaitTermination()
        backlogs += to_sorted_tuples(
            log.report().filter("batch_id IS NULL").select("hop", "backlog_rows")
        )
    assert backlogs == [("silver", 2), ("silver", 10)]
    logged_batches = log.report().filter("hop = 'bronze'").select("batch_id")
    assert_same_rows(logged_batches, [(batch_id,) for batch_id in range(6)])
