"""Streaming views per cab: shifts, last known location and overlapping trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from farelake.functions.instants import (
    HOUR,
    epoch_millis,
    epoch_millis_to_exact_timestamp,
    duration_millis,
    utc_datetime,
    utc_date,
)
from farelake.functions.measures import clamp, finite_sum, round_total
from farelake.operators.intervals import find_overlapping_pairs
from farelake.plans.layers import bronze_trips
from farelake.plans.trips import (
    MAX_TRIP_DURATION,
    is_possible_duration,
    reported_duration_minutes,
)
from farelake.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from farelake.sources.datasets import stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.appends import LOAD_DAY_COLUMN, AppendTable
from farelake.storage.scratch import scratch_space
from farelake.storage.tables import LOAD_ID_COLUMN
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult, start_stream
from farelake.streaming.sessions import Sessionizer
from farelake.streaming.sinks import start_update_stream
from farelake.streaming.state import running_totals

CAB_TRIPS_SCHEMA = schema_of(
    publisher=STRING, pickup=BIGINT, dropoff=BIGINT, filed_at=TIMESTAMP
)
OVERLAPS_SCHEMA = schema_of(
    publisher=STRING,
    first_pickup=BIGINT,
    first_dropoff=BIGINT,
    second_pickup=BIGINT,
    second_dropoff=BIGINT,
    overlap_millis=BIGINT,
)

_TRIP_KEY = ("publisher", "pickup", "dropoff")
_MAX_PARTITION_DAY = utc_datetime(2100, 1, 1)


def keep_cab_shifts(
    messages: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    session_gap: timedelta = 2 * HOUR,
) -> LiveResult:
    """Maintain each cab's shifts and revenue, splitting on pickup gaps longer than `session_gap`."""
    require_columns(messages, "publisher")
    trips = (
        bronze_trips(
            messages, ["tpepPickupDateTime", "totalAmount"], keep=["publisher"]
        )
        .withColumn("pickup", epoch_millis_to_exact_timestamp("tpepPickupDateTime"))
        .dropna(subset=["publisher", "pickup"])
    )
    measures = {"trips": count("*"), "amount": finite_sum("totalAmount")}
    sessionizer = Sessionizer("publisher", "pickup", session_gap, measures)
    table = sessionizer.table(trips, workspace, "streaming_gold.CabShifts")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        sessionizer.update(table, batch, load_id)

    def read_result() -> DataFrame:
        renames = {"first_at": "first_pickup", "last_at": "last_pickup"}
        return (
            table.read()
            .withColumnsRenamed(renames)
            .withColumn("amount", round_total("amount"))
        )

    query = start_stream(
        trips, process_batch, [table], workspace.checkpoint(table), every=every
    )
    return LiveResult(query, read_result)


def keep_latest_cab_state(
    messages: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Maintain each cab's latest drop-off, ignoring any dated after its enqueue time (clock skew)."""
    tie_breakers = ["enqueued_time", "sequence_number", "partition_id"]
    require_columns(messages, "publisher", "enqueued_time")
    state_columns = {
        "vendorID": "vendor_id",
        "doLocationId": "zone_id",
        "endLon": "lon",
        "endLat": "lat",
    }
    dropoff = col("tpepDropoffDateTime")
    trips = bronze_trips(
        messages.filter(col("publisher").isNotNull()),
        ["tpepDropoffDateTime", *state_columns],
        keep=["publisher", *tie_breakers],
    ).filter(dropoff.between(1, unix_millis("enqueued_time")))
    latest_trip = F.max(struct(dropoff, *tie_breakers, *state_columns))
    cab_states = running_totals(trips, ["publisher"], {"trip": latest_trip}).select(
        "publisher",
        timestamp_millis("trip.tpepDropoffDateTime").alias("dropoff_time"),
        *(col(f"trip.{field}").alias(name) for field, name in state_columns.items()),
        "trip.enqueued_time",
    )
    return start_update_stream(
        cab_states, workspace, "streaming_gold.CabState", ["publisher"], every
    )


def keep_overlapping_trips(
    messages: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Detect pairs of trips by the same cab that overlap in time, regardless of when they arrive.

    Distinct trips are stored partitioned by pickup day. A batch reads only the partitions that could
    overlap its trips, so its cost does not grow with history, and the query itself is stateless.
    """
    require_columns(messages, "publisher")
    time_fields = ["tpepPickupDateTime", "tpepDropoffDateTime"]
    valid_trips = (
        bronze_trips(
            messages.filter(col("publisher").isNotNull()),
            time_fields,
            keep=["publisher"],
        )
        .filter(is_possible_duration(reported_duration_minutes()))
        .toDF(*_TRIP_KEY)
    )
    trips_table = workspace.append_table(
        "streaming_silver.CabTrips", CAB_TRIPS_SCHEMA, dated_by="filed_at"
    )
    overlaps_table = workspace.append_table(
        "streaming_gold.OverlappingTrips", OVERLAPS_SCHEMA
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with scratch_space(workspace.spark) as materialize:
            trips = materialize(batch.distinct().withColumn("is_new", lit(True)))
            if (
                candidates := _read_overlap_candidates(trips_table, trips, load_id)
            ) is not None:
                combined = trips.union(candidates.select(*_TRIP_KEY, lit(False)))
                trips = materialize(
                    combined.groupBy(*_TRIP_KEY).agg(F.min("is_new").alias("is_new"))
                )
            pairs = find_overlapping_pairs(trips, *_TRIP_KEY, "is_new", materialize)
            overlap_millis = least("first.dropoff", "second.dropoff") - col(
                "second.pickup"
            )
            pairs = pairs.select("publisher", "first.*", "second.*", overlap_millis)
            overlaps_table.append(pairs.toDF(*OVERLAPS_SCHEMA.names), load_id)
            trips_table.insert(
                trips.filter("is_new").withColumn("filed_at", _partition_timestamp(0)),
                load_id,
            )

    query = start_stream(
        valid_trips,
        process_batch,
        [overlaps_table, trips_table],
        workspace.checkpoint(overlaps_table),
        every=every,
    )
    return LiveResult(query, overlaps_table.read)


def stream_cab_shifts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sessionize each cab's streaming trips into shifts, with revenue per shift."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_cab_shifts(messages, workspace or Workspace.scratch(spark)).finish()


def stream_latest_cab_state(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track each cab's last known drop-off, which late or misdated messages cannot overwrite."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_latest_cab_state(
        messages, workspace or Workspace.scratch(spark)
    ).finish()


def stream_overlapping_trips(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Detect overlapping trips reported by the same cab in the live feed."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_overlapping_trips(
        messages, workspace or Workspace.scratch(spark)
    ).finish()


def _partition_timestamp(offset_millis: int) -> Column:
    """Return the pickup time, clamped to the supported partition range, plus `offset_millis`."""
    pickup = clamp("pickup", 0, epoch_millis(_MAX_PARTITION_DAY))
    return timestamp_millis(pickup + offset_millis)


def _read_overlap_candidates(
    trips_table: AppendTable, trips: DataFrame, load_id: str
) -> DataFrame | None:
    """Read other batches' trips for the same cabs, from the day partitions that could overlap."""
    max_duration_millis = duration_millis(MAX_TRIP_DURATION)
    boundary_days = array(
        *(
            utc_date(_partition_timestamp(offset)).cast("string")
            for offset in (-max_duration_millis, max_duration_millis)
        )
    )
    cab_days = trips.select(
        "publisher", explode(boundary_days).alias(LOAD_DAY_COLUMN)
    ).distinct()
    days = [day for (day,) in cab_days.select(LOAD_DAY_COLUMN).distinct().collect()]
    stored_trips = trips_table.read_with_load().filter(
        col(LOAD_DAY_COLUMN).isin(days) & (col(LOAD_ID_COLUMN) != load_id)
    )
    return (
        None
        if stored_trips.isEmpty()
        else stored_trips.join(cab_days, ["publisher", LOAD_DAY_COLUMN], "semi")
    )
