"""A bronze hop that quarantines invalid messages instead of silently storing them as nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from farelake.medallion.layers import Layers
from farelake.operators.decoding import (
    pushdown_barrier,
    is_blank,
    is_json,
    parse_json,
    parser_text,
)
from farelake.schemas import POSITION_COLUMNS, QUARANTINE, TRIP
from farelake.sources.datasets import stream_dataset
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import EARLIEST, start_stream
from farelake.streaming.sinks import cached


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed `trip` and, for invalid messages, the first matching `reason` below.

    - `empty`: the body is missing or contains only whitespace
    - `not_json`, or `not_object` for valid JSON that is not an object
    - `mistyped`: numeric fields, listed in `bad_fields`, have values that do not match their type
    - `no_vendor`: `vendorID` is missing or null
    """
    text = col("text")
    decoded_df = messages.withColumn("text", parser_text(col("body")))
    parsed_df = parse_json(decoded_df, "text", TRIP, into="trip", mistyped="bad_fields")
    parse_error = (
        when(is_blank(text), "empty")
        .when(is_json(text), "not_object")
        .otherwise("not_json")
    )
    reason = (
        when(col("trip").isNull(), parse_error)
        .when(col("bad_fields") != "", "mistyped")
        .when(col("trip.vendorID").isNull(), "no_vendor")
    )
    return (
        parsed_df.withColumn("reason", pushdown_barrier(reason))
        .withColumn("bad_fields", nullif("bad_fields", lit("")))
        .drop("text")
    )


def start_screened_bronze(
    messages: DataFrame, layers: Layers, every: str | None = None, start: str = EARLIEST
) -> StreamingQuery:
    """Start a stream that appends valid messages to bronze and invalid ones to the quarantine.

    It shares the bronze checkpoint, so it can resume where the default hop stopped. Pass it to
    `run_medallion_pipeline` as `bronze_hop`.
    """
    bronze = layers.bronze
    quarantine = layers.quarantine
    is_invalid = col("reason").isNotNull()
    # Each micro-batch is cached for two writes, so keep the raw body only for invalid messages.
    validated_df = (
        validate_messages(messages)
        .withColumn("body", when(is_invalid, col("body")))
        .select(*QUARANTINE.names, *(f"trip.{name}" for name in bronze.schema.names))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            quarantine.append(batch_df.filter(is_invalid), label)
            bronze.append(batch_df.filter(~is_invalid), label)

    checkpoint = layers.workspace.checkpoint(bronze)
    return start_stream(
        validated_df,
        write_batch,
        [bronze, quarantine],
        checkpoint,
        every=every,
        start=start,
    )


def ingest_and_read_quarantine(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Ingest all available messages into bronze and return the full quarantine table."""
    layers = Layers(workspace)
    start_screened_bronze(messages, layers).awaitTermination()
    return layers.quarantine.read()


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream the feed into bronze and list the quarantined messages with their rejection reasons."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    quarantine_df = ingest_and_read_quarantine(
        messages, workspace or Workspace.scratch(spark)
    )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return quarantine_df.select(*POSITION_COLUMNS, "reason", "bad_fields", body_bytes)
