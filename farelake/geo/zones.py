"""Point-in-polygon lookup of taxi zones.

Zones are indexed by grid cell. Each trip joins on its cell and is tested against the few candidate
zones there, so trips are not shuffled as long as the index is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    percentile_approx,
    sequence,
    struct,
    when,
)

from farelake.functions.geometry import (
    BoundingBox,
    contains_point,
    is_polygon,
    polygon_edges,
)
from farelake.functions.measures import is_finite
from farelake.operators.joins import LookupTable
from farelake.sources.datasets import read_dataset

INDEX_GRID_SIZE = 64

_CELL_COLUMNS = ["grid_column", "grid_row"]


def with_enclosing_zone(
    points: DataFrame, zones: DataFrame, lon: Column, lat: Column
) -> DataFrame:
    """Add `enclosing_zone`: the smallest id among the zones containing the point, or null."""
    lons = col("boundary.lon")
    lats = col("boundary.lat")
    polygons = zones.filter(is_polygon("boundary")).select(
        struct("location_id", polygon_edges("boundary").alias("edges")).alias("zone"),
        array_min(lons).alias("west"),
        array_min(lats).alias("south"),
        array_max(lons).alias("east"),
        array_max(lats).alias("north"),
    )
    grid = _compute_grid_bounds(polygons)
    grid_columns = sequence(
        grid.column_of("west", INDEX_GRID_SIZE), grid.column_of("east", INDEX_GRID_SIZE)
    )
    grid_rows = sequence(
        grid.row_of("south", INDEX_GRID_SIZE), grid.row_of("north", INDEX_GRID_SIZE)
    )
    zone_index = (
        polygons.withColumn("grid_column", explode(grid_columns))
        .withColumn("grid_row", explode(grid_rows))
        .groupBy(*_CELL_COLUMNS)
        .agg(collect_list("zone").alias("nearby_zones"))
    )

    has_coordinates = is_finite(lon) & is_finite(lat)
    cell = (
        when(has_coordinates, grid.column_of(lon, INDEX_GRID_SIZE)),
        grid.row_of(lat, INDEX_GRID_SIZE),
    )
    enclosing_zones = F.filter(
        "nearby_zones", lambda zone: contains_point(zone.edges, lon, lat)
    )
    return (
        LookupTable(zone_index, _CELL_COLUMNS)
        .join(points.withColumns(dict(zip(_CELL_COLUMNS, cell))))
        .withColumn("enclosing_zone", array_min(enclosing_zones.location_id))
        .drop(*_CELL_COLUMNS, "nearby_zones")
    )


def resolve_pickup_zones(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each trip's pickup zone: `reported` if it has a boundary, else `located` by position."""
    mapped_zones = zones.filter(col("boundary").isNotNull()).select(
        col("location_id").alias("pulocationid"),
        col("location_id").alias("reported_zone"),
    )
    trips = LookupTable(mapped_zones, ["pulocationid"]).join(archive)
    fallback_lon = when(col("reported_zone").isNull(), col("startlon"))
    zone_source = (
        when(col("reported_zone").isNotNull(), "reported")
        .when(col("enclosing_zone").isNotNull(), "located")
        .otherwise("none")
    )
    return with_enclosing_zone(trips, zones, fallback_lon, col("startlat")).select(
        "trip_id",
        coalesce("reported_zone", "enclosing_zone").alias("zone_id"),
        zone_source.alias("zone_source"),
    )


def fill_missing_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing or unusable pickup zones from the pickup coordinates."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return resolve_pickup_zones(archive, read_dataset(spark, data_dir, "taxi_zones"))


def _compute_grid_bounds(polygons: DataFrame) -> BoundingBox:
    """Compute a percentile-based bounding box, so an outlier zone does not coarsen the grid."""
    quantiles = {"west": 0.02, "south": 0.02, "east": 0.98, "north": 0.98}
    bounds = polygons.agg(
        *(percentile_approx(*item) for item in quantiles.items())
    ).first()
    return BoundingBox(*(bound or 0.0 for bound in bounds))
