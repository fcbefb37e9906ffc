"""Streaming vendor metrics that extend the basic gold-layer totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, sha2, unhex

from farelake.functions.instants import HOUR, period_start
from farelake.functions.measures import is_finite
from farelake.operators.totals import group_totals
from farelake.plans.layers import (
    TOTAL_AMOUNT_COLUMN,
    bronze_trips,
    finalize_totals,
    gold_sums,
)
from farelake.sources.datasets import stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult, start_stream
from farelake.streaming.sinks import start_update_stream
from farelake.streaming.state import deduplicate_stream, running_totals

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY, regardless of how sketches are merged.
QUANTILE_ACCURACY = 1000


def keep_deduplicated_totals(
    messages: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Maintain vendor totals, deduplicating each cab's messages however late duplicates arrive.

    The state stores a SHA-256 digest of each distinct body instead of the body itself.
    """
    require_columns(messages, "publisher")
    fields = ["vendorID", "totalAmount", "tripDistance", "passengerCount"]
    hashed_messages = messages.withColumn("digest", unhex(sha2("body", 256)))
    dedup_keys = ["publisher", "digest"]
    unique_trips = deduplicate_stream(
        bronze_trips(hashed_messages, fields, keep=dedup_keys), dedup_keys
    )

    def aggregate_by_vendor(trips: DataFrame) -> DataFrame:
        measures = {**gold_sums(*fields[1:]), "trips": count("*")}
        return group_totals(trips, [col("vendorID").alias("vendor_id")], measures)

    schema = aggregate_by_vendor(unique_trips).schema
    table = workspace.keyed_table("streaming_gold.TaxiDistinct", schema, ["vendor_id"])

    def process_batch(batch: DataFrame, load_id: str) -> None:
        table.accumulate(aggregate_by_vendor(batch), load_id)

    query = start_stream(
        unique_trips,
        process_batch,
        [table],
        workspace.checkpoint(table),
        "update",
        every,
    )
    return LiveResult(query, lambda: finalize_totals(table.read()))


def keep_hourly_totals(
    silver: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Maintain gold totals per vendor and pickup hour. A late trip updates its pickup hour."""
    keys = ["vendor_id", "hour_start"]
    valid_trips = silver.filter(col("pickup_datetime").isNotNull())
    hourly_trips = valid_trips.withColumn(
        "hour_start", period_start("pickup_datetime", HOUR)
    )
    totals = finalize_totals(
        running_totals(hourly_trips, keys, {"trips": count("*"), **gold_sums()})
    )
    return start_update_stream(
        totals, workspace, "streaming_gold.TaxiHourly", keys, every
    )


def keep_amount_quantiles(
    silver: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Maintain approximate percentiles of trip amounts, with one small sketch per vendor in state."""
    estimates = percentile_approx(
        TOTAL_AMOUNT_COLUMN, list(AMOUNT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    measures = {"trips": count("*"), "estimates": estimates}
    quantiles = running_totals(
        silver.filter(is_finite(TOTAL_AMOUNT_COLUMN)), ["vendor_id"], measures
    ).select(
        "vendor_id",
        "trips",
        *(
            col("estimates")[index].alias(name)
            for index, name in enumerate(AMOUNT_QUANTILES)
        ),
    )
    return start_update_stream(
        quantiles, workspace, "streaming_gold.TaxiQuantiles", ["vendor_id"], every
    )


def stream_deduplicated_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Aggregate trips per vendor, dropping duplicates from redelivery and cab retries."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_deduplicated_totals(
        messages, workspace or Workspace.scratch(spark)
    ).finish()


def stream_hourly_vendor_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Aggregate trips by vendor and pickup hour, updating past hours as late trips arrive."""
    silver = stream_dataset(spark, data_dir, "silver_taxi")
    return keep_hourly_totals(silver, workspace or Workspace.scratch(spark)).finish()


def approx_vendor_amount_quantiles(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each vendor's trip totals."""
    silver = stream_dataset(spark, data_dir, "silver_taxi")
    return keep_amount_quantiles(silver, workspace or Workspace.scratch(spark)).finish()
