"""Streaming demand aggregates by zone, borough and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, window

from farelake.functions.instants import epoch_millis_to_exact_timestamp, utc_date
from farelake.functions.measures import finite_sum, round_total
from farelake.operators.joins import LookupTable
from farelake.plans.layers import bronze_trips
from farelake.schemas import BIGINT, DATE, INT, STRING, schema_of
from farelake.sources.datasets import read_dataset, stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult, start_stream
from farelake.streaming.sinks import start_complete_stream, start_update_stream
from farelake.streaming.state import running_totals

LEADERBOARD_SCHEMA = schema_of(
    feed_day=DATE, place=INT, from_zone=STRING, to_zone=STRING, trips=BIGINT
)


def keep_zone_demand(
    messages: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> LiveResult:
    """Maintain pickup and passenger counts per zone over sliding windows of pickup time."""
    trips = bronze_trips(
        messages, ["tpepPickupDateTime", "puLocationId", "passengerCount"]
    )
    windowed = trips.filter(col("puLocationId").isNotNull()).select(
        window(
            epoch_millis_to_exact_timestamp("tpepPickupDateTime"),
            window_duration,
            slide_duration,
        ).start.alias("window_start"),
        col("puLocationId").alias("zone_id"),
        "passengerCount",
    )
    keys = ["window_start", "zone_id"]
    measures = {"pickups": count("*"), "passengers": F.sum("passengerCount")}
    demand = running_totals(windowed, keys, measures)
    return start_update_stream(
        demand, workspace, "streaming_gold.ZoneDemand", keys, every
    )


def keep_borough_totals(
    messages: DataFrame,
    zones: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> LiveResult:
    """Maintain trip count, amount and distance per borough pair. Unknown zones get a null borough."""
    borough_lookup = LookupTable(
        zones.select("location_id", "borough"), ["location_id"]
    )
    trips = bronze_trips(
        messages, ["puLocationId", "doLocationId", "totalAmount", "tripDistance"]
    )
    borough_columns = {
        "pickup_borough": "puLocationId",
        "dropoff_borough": "doLocationId",
    }
    for borough_column, zone_column in borough_columns.items():
        enriched = borough_lookup.join(
            trips.withColumnRenamed(zone_column, "location_id")
        )
        trips = enriched.drop("location_id").withColumnRenamed(
            "borough", borough_column
        )
    measures = {
        "trips": count("*"),
        "amount": round_total(finite_sum("totalAmount")),
        "distance": round_total(finite_sum("tripDistance")),
    }
    totals = running_totals(trips, list(borough_columns), measures)
    return start_complete_stream(
        totals, workspace, "streaming_gold.BoroughTotals", every
    )


def keep_top_routes(
    messages: DataFrame, workspace: Workspace, every: str | None = None, top_n: int = 10
) -> LiveResult:
    """Maintain the `top_n` busiest routes per enqueue date, with exact counts.

    Counts only increase, so a route can enter the leaderboard only in a batch that updates it.
    Ranking the stored top routes together with the updated routes is therefore sufficient.
    """
    require_columns(messages, "enqueued_time")
    trips = bronze_trips(
        messages, ["puLocationId", "doLocationId"], keep=["enqueued_time"]
    )
    routes = trips.select(
        utc_date("enqueued_time").alias("feed_day"),
        col("puLocationId").alias("from_zone"),
        col("doLocationId").alias("to_zone"),
    )
    counts = running_totals(routes.dropna(), routes.columns, {"trips": count("*")})
    table = workspace.snapshot_table("streaming_gold.TopRoutes", LEADERBOARD_SCHEMA)
    rank_window = Window.partitionBy("feed_day").orderBy(
        desc("trips"), "from_zone", "to_zone"
    )

    def process_batch(updated_counts: DataFrame, load_id: str) -> None:
        candidates = updated_counts.unionByName(table.read().drop("place"))
        latest_counts = candidates.groupBy(*routes.columns).agg(
            F.max("trips").alias("trips")
        )
        ranked = latest_counts.withColumn("place", row_number().over(rank_window))
        table.replace(ranked.filter(col("place") <= top_n), load_id)

    query = start_stream(
        counts, process_batch, [table], workspace.checkpoint(table), "update", every
    )
    return LiveResult(query, table.read)


def stream_sliding_zone_demand(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count pickups per zone in one-hour windows that slide every 15 minutes."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_zone_demand(messages, workspace or Workspace.scratch(spark)).finish()


def stream_borough_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join the live feed to the zone lookup and maintain running totals per borough pair."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    zones = read_dataset(spark, data_dir, "taxi_zones")
    return keep_borough_totals(
        messages, zones, workspace or Workspace.scratch(spark)
    ).finish()


def stream_top_routes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a leaderboard of each day's ten busiest routes between zones."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return keep_top_routes(messages, workspace or Workspace.scratch(spark)).finish()
