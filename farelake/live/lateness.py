"""Hourly totals finalized after a grace period, with a side table for late-arriving trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from farelake.functions.instants import (
    HOUR,
    epoch_millis_to_exact_timestamp,
    duration_micros,
    micros_between,
    period_start,
)
from farelake.functions.measures import finite_sum, round_total
from farelake.operators.totals import group_totals
from farelake.plans.layers import bronze_trips
from farelake.sources.datasets import stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult, start_stream
from farelake.streaming.sinks import cached

ON_TIME_HOURS = "streaming_gold.OnTimeHours"
LATE_TRIPS = "streaming_silver.LateTrips"


def keep_closing_hours(
    messages: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    grace_period: timedelta = 2 * HOUR,
) -> LiveResult:
    """Aggregate each pickup hour until `grace_period` after it ends; store late trips individually.

    Lateness is based on the broker's enqueue time, not a watermark, so routing is deterministic on
    replay. A message with no enqueue time is late. The result has both on-time and late totals.
    """
    require_columns(messages, "enqueued_time")
    envelope_columns = ["partition_id", "sequence_number", "enqueued_time", "publisher"]
    trips = (
        bronze_trips(messages, keep=envelope_columns)
        .withColumn(
            "hour_start",
            period_start(epoch_millis_to_exact_timestamp("tpepPickupDateTime"), HOUR),
        )
        .filter(col("hour_start").isNotNull())
    )
    delay = micros_between("hour_start", "enqueued_time")
    is_late = delay.isNull() | (delay >= duration_micros(HOUR + grace_period))
    on_time_table = workspace.keyed_table(
        ON_TIME_HOURS, _aggregate_hourly(trips, "on_time").schema, ["hour_start"]
    )
    late_table = workspace.append_table(LATE_TRIPS, trips.schema)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            late_table.append(batch.filter(is_late), load_id)
            on_time_table.accumulate(
                _aggregate_hourly(batch.filter(~is_late), "on_time"), load_id
            )

    def read_result() -> DataFrame:
        late_totals = _aggregate_hourly(late_table.read(), "late")
        combined = on_time_table.read().unionByName(
            late_totals, allowMissingColumns=True
        )
        measures = {}
        for prefix in ("on_time", "late"):
            measures[f"{prefix}_trips"] = zeroifnull(F.sum(f"{prefix}_trips"))
            measures[f"{prefix}_amount"] = round_total(F.sum(f"{prefix}_amount"))
        return group_totals(combined, ["hour_start"], measures)

    checkpoint = workspace.checkpoint(on_time_table)
    query = start_stream(
        trips, process_batch, [on_time_table, late_table], checkpoint, every=every
    )
    return LiveResult(query, read_result)


def stream_late_trip_routing(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Finalize each pickup hour two hours after it ends, and report on-time and late totals."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_closing_hours(messages, workspace or Workspace.scratch(spark)).finish()


def _aggregate_hourly(trips: DataFrame, prefix: str) -> DataFrame:
    measures = {
        f"{prefix}_trips": count("*"),
        f"{prefix}_amount": finite_sum("totalAmount"),
    }
    return group_totals(trips, ["hour_start"], measures)
