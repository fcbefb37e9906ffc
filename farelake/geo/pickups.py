"""Spatial clustering of pickup locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, struct

from farelake.functions.geometry import BoundingBox
from farelake.operators.clustering import k_means
from farelake.operators.frames import create_small_df
from farelake.operators.graphs import connected_components
from farelake.operators.totals import group_totals
from farelake.plans.trips import CITY_BOUNDS, pickup_points
from farelake.schemas import BIGINT, DOUBLE, INT, schema_of
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

STANDS_SCHEMA = schema_of(
    stand_id=INT, lon=DOUBLE, lat=DOUBLE, pickups=BIGINT, cost=DOUBLE
)

# Adjacency is symmetric, so only four of a cell's eight neighbour offsets are needed.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspot_regions(
    archive: DataFrame,
    bounds: BoundingBox = CITY_BOUNDS,
    cells_per_degree: int = 1024,
    density_factor: int = 2,
) -> DataFrame:
    """Find grid cells with a high pickup density and group them into connected regions.

    A cell is dense if it has at least `density_factor` times the mean pickup count of non-empty
    cells. Dense cells that share a side or a corner form one region, identified by its first cell.
    """
    cell = _cell_struct(
        *(floor(col(axis) * cells_per_degree).cast("int") for axis in ("x", "y"))
    )
    points = pickup_points(archive, bounds)
    cells = materialize(
        group_totals(points, [cell.alias("node")], {"pickups": count("*")})
    )
    num_cells, total_pickups = cells.agg(count("*"), F.sum("pickups")).first()
    dense_cells = cells.filter(
        col("pickups") * num_cells >= density_factor * (total_pickups or 0)
    )

    x, y = col("node.x"), col("node.y")
    neighbour = explode(
        array(*(_cell_struct(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS))
    )
    candidate_edges = dense_cells.select(col("node").alias("a"), neighbour.alias("b"))
    regions = connected_components(
        candidate_edges.join(dense_cells.select(col("node").alias("b")), "b")
    )
    labelled_cells = dense_cells.join(regions, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    region_measures = {"region_cells": count("*"), "region_pickups": F.sum("pickups")}
    return labelled_cells.join(
        group_totals(labelled_cells, ["root"], region_measures), "root"
    ).select(
        x.alias("cell_x"),
        y.alias("cell_y"),
        "pickups",
        col("root.x").alias("region_x"),
        col("root.y").alias("region_y"),
        *region_measures,
    )


def compute_stand_positions(
    archive: DataFrame, num_stands: int = 20, bounds: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Return the k-means centroids of the pickups as stands, each with a pickup count and cost."""
    clusters = k_means(pickup_points(archive, bounds), num_stands, bounds)
    stand_rows = [
        (stand_id, *cluster) for stand_id, cluster in enumerate(clusters, start=1)
    ]
    return create_small_df(archive.sparkSession, stand_rows, STANDS_SCHEMA)


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-density grid cells into pickup hotspots of any shape."""
    return find_hotspot_regions(read_dataset(spark, data_dir, "trip_archive"))


def place_taxi_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 taxi stand positions by k-means clustering of pickup locations."""
    return compute_stand_positions(read_dataset(spark, data_dir, "trip_archive"))


def _cell_struct(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))
