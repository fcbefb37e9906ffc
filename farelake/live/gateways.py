"""Inactivity alerts for gateways.

The table stores each gateway's activity gaps: the long gaps between messages, which are the closed
alerts, and the two unbounded gaps before its first message and after its last. A message can only
split the gap it falls into, so a batch rewrites only those gaps, regardless of history size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lead,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
)

from farelake.functions.instants import HOUR, SECOND, floor_div, duration_micros
from farelake.operators.joins import join_null_safe
from farelake.schemas import BIGINT, STRING, schema_of
from farelake.sources.datasets import stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.results import KeyedTable
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult, start_stream
from farelake.streaming.sinks import cached

# Times are epoch microseconds, with -UNBOUNDED_TIME and UNBOUNDED_TIME for open-ended gaps.
GAPS_SCHEMA = schema_of(partition_key=STRING, began=BIGINT, ended=BIGINT)
UNBOUNDED_TIME = 2**61


def update_activity_gaps(
    table: KeyedTable,
    messages: DataFrame,
    timeout: timedelta,
    load_id: str | None = None,
) -> None:
    """Subtract a batch's active intervals from the stored gaps, keeping gaps longer than `timeout`."""
    # Bucket by `timeout`: messages in the same bucket cannot have a longer gap between them.
    enqueued_micros = unix_micros("enqueued_time")
    active_intervals = messages.groupBy(
        "partition_key", floor_div(enqueued_micros, duration_micros(timeout))
    )
    active_intervals = active_intervals.agg(
        F.min(enqueued_micros).alias("began"), F.max(enqueued_micros).alias("ended")
    )
    with cached(active_intervals.select(GAPS_SCHEMA.names)) as active_intervals:
        min_time, max_time = active_intervals.agg(
            F.min("began"), F.max("ended")
        ).first()
        if min_time is None:
            return
        stored_gaps = table.read_where(
            f"ended >= {min_time} AND (began <= {max_time} OR ended = {UNBOUNDED_TIME})"
        )
        active_gateways = active_intervals.select("partition_key").distinct()
        new_gateways = join_null_safe(
            active_gateways, stored_gaps, ["partition_key"], "anti"
        )
        gaps = stored_gaps.union(
            new_gateways.select("*", lit(-UNBOUNDED_TIME), lit(UNBOUNDED_TIME))
        )

        # Sweep line: a gateway is inactive when inside a gap and outside every active interval.
        sweep_window = Window.partitionBy("partition_key").orderBy("began")
        remaining_gaps = (
            _explode_interval_bounds(gaps, 1)
            .union(_explode_interval_bounds(active_intervals, -1))
            .groupBy("partition_key", col("at").alias("began"))
            .agg(F.sum("step").alias("step"))
            .withColumn("ended", lead("began").over(sweep_window))
            .withColumn("silent", F.sum("step").over(sweep_window) == 1)
            .filter(
                col("silent") & (col("ended") - col("began") > duration_micros(timeout))
            )
        )
        changes = (
            stored_gaps.withColumn("outdated", lit(True))
            .union(remaining_gaps.select(*GAPS_SCHEMA.names, lit(False)))
            .groupBy(GAPS_SCHEMA.names)
            .agg(F.max("outdated").alias("outdated"), count("*").alias("sides"))
        )
        table.upsert(changes.filter("sides = 1"), load_id, delete_if="outdated")


def build_inactivity_alerts(gaps: DataFrame, timeout: timedelta) -> DataFrame:
    """Build alerts from the stored gaps that exceed `timeout`.

    An alert stays open, with a null `resumed_at`, until the gateway sends a message. Open alerts are
    measured up to the latest message in the whole feed, so processing lag causes no false alerts.
    """
    resumed_at = nullif("ended", lit(UNBOUNDED_TIME))
    gap_micros = coalesce(resumed_at, gaps.agg(F.max("began")).scalar()) - col("began")
    is_alertable = col("partition_key").isNotNull() & (col("began") > -UNBOUNDED_TIME)
    return gaps.filter(is_alertable & (gap_micros > duration_micros(timeout))).select(
        "partition_key",
        timestamp_micros("began").alias("silent_from"),
        timestamp_micros(resumed_at).alias("resumed_at"),
        floor_div(gap_micros, duration_micros(SECOND)).alias("silent_seconds"),
    )


def keep_gateway_alerts(
    messages: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    timeout: timedelta = HOUR,
) -> LiveResult:
    """Maintain alerts for gaps longer than `timeout`. A late message can shorten or retract one."""
    require_columns(messages, "partition_key", "enqueued_time")
    activity = messages.select("partition_key", "enqueued_time").dropna(
        subset="enqueued_time"
    )
    gaps_table = workspace.keyed_table(
        "streaming_ops.GatewayPauses", GAPS_SCHEMA, GAPS_SCHEMA.names
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        update_activity_gaps(gaps_table, batch, timeout, load_id)

    query = start_stream(
        activity,
        process_batch,
        [gaps_table],
        workspace.checkpoint(gaps_table),
        every=every,
    )
    return LiveResult(
        query, lambda: build_inactivity_alerts(gaps_table.read(), timeout)
    )


def stream_gateway_silences(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Raise an alert when a gateway is inactive for over an hour, and close it when it resumes."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_gateway_alerts(messages, workspace or Workspace.scratch(spark)).finish()


def _explode_interval_bounds(intervals: DataFrame, step: int) -> DataFrame:
    def build_endpoint(time_column: str, delta: int) -> Column:
        return struct(col(time_column).alias("at"), lit(delta).alias("step"))

    endpoints = array(build_endpoint("began", step), build_endpoint("ended", -step))
    return intervals.select("partition_key", inline(endpoints))
