"""Origin-destination trip flows between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from farelake.functions.measures import finite_sum, round_total
from farelake.operators.graphs import pagerank
from farelake.operators.quantiles import exact_quantiles
from farelake.operators.totals import group_totals
from farelake.plans.trips import is_typical_duration, reported_duration_minutes
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

ZONE_PAIR_COLUMNS = ["from_zone", "to_zone"]


def build_flow_matrix(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, net trips, revenue and median duration per origin-destination pair.

    `net_trips` is the trip count minus the count in the reverse direction.
    """
    trips = archive.withColumnsRenamed(
        {"pulocationid": "from_zone", "dolocationid": "to_zone"}
    )
    minutes = when(
        is_typical_duration(reported_duration_minutes()), reported_duration_minutes()
    )
    measures = {"trips": count("*"), "amount": finite_sum("totalamount")}
    flows = exact_quantiles(
        trips.dropna(subset=ZONE_PAIR_COLUMNS),
        ZONE_PAIR_COLUMNS,
        minutes,
        {"median_minutes": 0.5},
        measures,
    )
    for prefix in ("from", "to"):
        zone_names = zones.select("location_id", "zone_name").toDF(
            f"{prefix}_zone", f"{prefix}_name"
        )
        flows = flows.join(zone_names, f"{prefix}_zone", "left")

    forward_trips = col("trips")
    total_trips = F.sum(forward_trips).over(
        Window.partitionBy(least(*ZONE_PAIR_COLUMNS), greatest(*ZONE_PAIR_COLUMNS))
    )
    reverse_trips = when(col("from_zone") == col("to_zone"), forward_trips).otherwise(
        total_trips - forward_trips
    )
    return flows.select(
        *ZONE_PAIR_COLUMNS,
        "from_name",
        "to_name",
        "trips",
        (forward_trips - reverse_trips).alias("net_trips"),
        round_total("amount").alias("amount"),
        "median_minutes",
    )


def rank_zones(
    archive: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its PageRank score.

    Edges are weighted by trip count. Only trips between known zones are included.
    """
    nodes = zones.select(col("location_id").alias("node"))
    edge_keys = [
        col("pulocationid").alias("source"),
        col("dolocationid").alias("target"),
    ]
    edges = materialize(
        group_totals(archive, edge_keys, {"weight": count("*")})
        .join(nodes.toDF("source"), "source")
        .join(nodes.toDF("target"), "target")
    )
    ranked = pagerank(nodes, edges, damping)
    for count_col, node_col in (("trips_out", "source"), ("trips_in", "target")):
        trip_counts = group_totals(
            edges, [col(node_col).alias("node")], {count_col: F.sum("weight")}
        )
        ranked = ranked.join(trip_counts, "node", "left").fillna(0, [count_col])
    return ranked.select(
        col("node").alias("location_id"), "trips_out", "trips_in", "score"
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of zones, with revenue, travel time and imbalance."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return build_flow_matrix(archive, read_dataset(spark, data_dir, "taxi_zones"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the graph of observed trips."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return rank_zones(archive, read_dataset(spark, data_dir, "taxi_zones"))
