"""Examples of the streaming sources and sinks, each in a temporary workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farelake import schemas
from farelake.functions.measures import sum_measure
from farelake.operators.columns import lowercase_columns
from farelake.plans.layers import gold_vendor_totals
from farelake.sources.datasets import dataset_glob, read_dataset, stream_dataset
from farelake.sources.feeds import read_message_stream
from farelake.storage.workspace import Workspace
from farelake.streaming.preview import preview_stream
from farelake.streaming.sinks import (
    append_sink,
    complete_sink,
    start_append_stream,
    start_update_stream,
)
from farelake.streaming.state import running_totals


def count_deliveries_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """`read_message_stream`: read a feed by format and options; count deliveries per partition."""
    options = {"path": dataset_glob(data_dir, "trip_messages")}
    messages = read_message_stream(spark, "parquet", options)
    keys = ["partition_id"]
    measures = {
        "deliveries": count("*"),
        "last_sequence_number": F.max("sequence_number"),
    }
    totals = running_totals(messages, keys, measures)
    return start_update_stream(
        totals, Workspace.scratch(spark), "examples.Feed", keys
    ).finish()


def stream_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """`AppendTable.stream`: copy a table's existing rows and a later load exactly once."""
    return _stream_two_loads(spark, data_dir, purge_between=False)


def stream_table_copy_across_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """`ignore_deletes`: keep a streamed copy intact when its source is purged between loads."""
    return _stream_two_loads(spark, data_dir, purge_between=True)


def append_archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """`append_sink`: stream the archive into a table with the bronze schema."""
    workspace = Workspace.scratch(spark)
    table = workspace.append_table("examples.Bronze", schemas.BRONZE)
    archive = stream_dataset(spark, data_dir, "trip_archive").select(
        *schemas.BRONZE_FIELDS
    )
    append_sink(archive, table, workspace.checkpoint(table)).awaitTermination()
    return lowercase_columns(table.read())


def overwrite_totals_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """`complete_sink`: overwrite a table with the full vendor totals on each micro-batch."""
    workspace = Workspace.scratch(spark)
    table = workspace.snapshot_table("examples.Gold", schemas.GOLD)
    totals = gold_vendor_totals(stream_dataset(spark, data_dir, "silver_taxi"))
    complete_sink(totals, table, workspace.checkpoint(table)).awaitTermination()
    return lowercase_columns(table.read())


def preview_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """`preview_stream`: return the first 100 vendors of the gold stream without writing a table."""
    totals = gold_vendor_totals(stream_dataset(spark, data_dir, "silver_taxi"))
    return lowercase_columns(preview_stream(totals, mode="complete", limit=100))


def running_cab_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """`running_totals`: compute cumulative trip and passenger counts per cab."""
    measures = {"trips": count("*"), "passengers": sum_measure("passengercount")}
    archive = stream_dataset(spark, data_dir, "trip_archive")
    totals = running_totals(archive, ["publisher"], measures)
    return start_update_stream(
        totals, Workspace.scratch(spark), "examples.Cabs", ["publisher"]
    ).finish()


def resume_counts_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """`start_stream`: count rows per vendor, stop, and resume from the checkpointed state."""
    workspace = Workspace.scratch(spark)
    source = workspace.append_table("examples.Bronze", schemas.BRONZE)
    for dataset in ("bronze_taxi", "trip_archive"):
        source.insert(read_dataset(spark, data_dir, dataset))
        counts = running_totals(source.stream(), ["vendorID"], {"trips": count("*")})
        result_df = start_update_stream(
            counts, workspace, "examples.Counts", ["vendorID"]
        ).finish()
    return lowercase_columns(result_df)


def _stream_two_loads(
    spark: SparkSession, data_dir: str, purge_between: bool
) -> DataFrame:
    workspace = Workspace.scratch(spark)
    source = workspace.append_table("examples.Bronze", schemas.BRONZE)
    source.insert(read_dataset(spark, data_dir, "bronze_taxi"))
    stream = source.stream(ignore_deletes=purge_between)
    start_append_stream(stream, workspace, "examples.Copy").finish()
    if purge_between:
        source.purge()
    source.insert(read_dataset(spark, data_dir, "trip_archive"))
    return lowercase_columns(
        start_append_stream(stream, workspace, "examples.Copy").finish()
    )
