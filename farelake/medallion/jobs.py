"""Medallion job entry points that run on a directory of input tables.

Each job returns the data it wrote. If `workspace` is omitted, a temporary one is used. When rerun
in the same workspace, streams resume from their checkpoints and rebuilds overwrite their output.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, lit, octet_length, unix_millis

from farelake.medallion.hops import (
    run_medallion_pipeline,
    start_bronze,
    start_gold,
    start_silver,
)
from farelake.medallion.inspection import summarize_daily_partitions
from farelake.medallion.intake import preview_stages
from farelake.medallion.layers import Layers
from farelake.medallion.maintenance import backfill, compact_by_pickup_day
from farelake.medallion.upsert import merge_vendor_totals
from farelake.operators.columns import lowercase_columns
from farelake.operators.decoding import utf8_text
from farelake.plans.layers import TOTAL_AMOUNT_COLUMN, bronze_trips, bronze_to_silver
from farelake.schemas import POSITION_COLUMNS, SILVER, TRIP_FIELDS
from farelake.sources.datasets import dataset_glob, read_dataset, stream_dataset
from farelake.sources.feeds import read_message_stream
from farelake.storage.workspace import Workspace
from farelake.streaming.preview import preview_stream
from farelake.streaming.sinks import start_append_stream


def ingest_messages_to_bronze(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream broker messages into bronze: decode them, parse them and keep seven fields."""
    layers = Layers(workspace or Workspace.scratch(spark))
    messages = stream_dataset(
        spark, data_dir, "trip_messages", **(source_options or {})
    )
    start_bronze(messages, layers).awaitTermination()
    return lowercase_columns(layers.bronze.read())


def refine_bronze_to_silver(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream bronze into silver: rename columns, convert timestamps and add the ingestion time."""
    layers = Layers(workspace or Workspace.scratch(spark))
    bronze = stream_dataset(spark, data_dir, "bronze_taxi", ignoreMissingFiles="true")
    start_silver(bronze, layers).awaitTermination()
    return lowercase_columns(layers.silver.read())


def aggregate_silver_to_gold(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream silver into gold, aggregating all-time revenue, distance and passengers per vendor."""
    layers = Layers(workspace or Workspace.scratch(spark))
    silver = stream_dataset(spark, data_dir, "silver_taxi", ignoreMissingFiles="true")
    start_gold(silver, layers).awaitTermination()
    return lowercase_columns(layers.gold.read())


def medallion_end_to_end(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Process broker messages through bronze, silver and gold as three chained streams."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    pipeline = run_medallion_pipeline(messages, workspace or Workspace.scratch(spark))
    return lowercase_columns(pipeline.layers.gold.read())


def backfill_gold_from_messages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rebuild all three layers from retained messages in one batch run, and return gold."""
    layers = Layers(workspace or Workspace.scratch(spark))
    backfill(layers, read_dataset(spark, data_dir, "trip_messages"))
    return lowercase_columns(layers.gold.read())


def upsert_gold_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Initialize vendor totals from silver, then upsert affected vendors for each bronze batch."""
    history = read_dataset(spark, data_dir, "silver_taxi")
    trips = bronze_to_silver(stream_dataset(spark, data_dir, "bronze_taxi"))
    return merge_vendor_totals(
        history, trips, workspace or Workspace.scratch(spark)
    ).finish()


def compact_silver_by_day(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write a compacted copy of silver partitioned by pickup day, and summarize each partition."""
    workspace = workspace or Workspace.scratch(spark)
    table = workspace.daily_table("streaming_silver.TaxiByPickup", SILVER, "pickup_day")
    compact_by_pickup_day(read_dataset(spark, data_dir, "silver_taxi"), table)
    return summarize_daily_partitions(table)


def decode_message_bodies(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store every payload as text, even if malformed, and flag whether it was valid UTF-8."""
    decoded = stream_dataset(spark, data_dir, "trip_messages").select(
        *POSITION_COLUMNS,
        utf8_text(col("body")).alias("body_text"),
        is_valid_utf8(col("body").cast("string")).alias("valid_utf8"),
    )
    workspace = workspace or Workspace.scratch(spark)
    return start_append_stream(decoded, workspace, "streaming_bronze.TaxiText").finish()


def parse_all_trip_fields(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream messages into a flat table of all 21 trip fields."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    trips = lowercase_columns(
        bronze_trips(messages, TRIP_FIELDS, keep=POSITION_COLUMNS)
    )
    workspace = workspace or Workspace.scratch(spark)
    return start_append_stream(
        trips, workspace, "streaming_bronze.TaxiAllFields"
    ).finish()


def preview_message_stream(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Preview up to `limit` messages with their body size, vendor and total amount."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    with_size = messages.withColumn("body_bytes", octet_length("body").cast("bigint"))
    envelope_cols = [*POSITION_COLUMNS, "enqueued_time", "body_bytes"]
    trips = bronze_trips(with_size, ["vendorID", "totalAmount"], keep=envelope_cols)
    return preview_stream(
        trips.toDF(*envelope_cols, "vendor_id", "total_amount"), limit=limit
    )


def preview_feed_stages(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Preview the feed's raw, decoded, bronze, silver and gold stages in one DataFrame."""
    options = {"path": dataset_glob(data_dir, "trip_messages")}
    messages = read_message_stream(spark, "parquet", options)
    stage_cols = {
        "raw": {name: name for name in POSITION_COLUMNS},
        "decoded": {"body_text": "body"},
        "bronze": {
            "vendor_id": "vendorID",
            "pickup_millis": "tpepPickupDateTime",
            "amount": "totalAmount",
        },
        "silver": {
            "vendor_id": "vendor_id",
            "pickup_millis": unix_millis("pickup_datetime"),
            "amount": TOTAL_AMOUNT_COLUMN,
        },
        "gold": {"vendor_id": "vendor_id", "amount": "total_amount_per_vendor"},
    }
    previews = (
        df.select(lit(stage), *stage_cols[stage].values()).toDF(
            "stage", *stage_cols[stage]
        )
        for stage, df in preview_stages(messages, limit=limit).items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), previews)
