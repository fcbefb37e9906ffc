"""Planar geometry for bounding boxes, grids and polygons, with coordinates in degrees.

A polygon is an array of vertices, each a struct with `lon` and `lat` fields.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    floor,
    forall,
    struct,
    transform,
    try_divide,
)

from farelake.functions import as_column
from farelake.functions.measures import clamp, is_finite


class BoundingBox(NamedTuple):
    """An axis-aligned rectangle with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds(self, lon: Column | str, lat: Column | str) -> Column:
        """Check whether the box contains a point. Null and NaN coordinates never match."""
        lon_in_bounds = as_column(lon).between(self.west, self.east)
        return lon_in_bounds & as_column(lat).between(self.south, self.north)

    def column_of(self, lon: Column | str, cells: int) -> Column:
        """Return a longitude's column index in a grid over the box, clamped to the grid."""
        return _grid_index(as_column(lon), self.west, self.east, cells)

    def row_of(self, lat: Column | str, cells: int) -> Column:
        """Return a latitude's row index in a grid over the box, clamped to the grid."""
        return _grid_index(as_column(lat), self.south, self.north, cells)


def is_polygon(vertices: Column | str) -> Column:
    """Check that there are at least three vertices and that all coordinates are finite."""
    all_finite = forall(
        vertices, lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat)
    )
    return (array_size(vertices) >= 3) & all_finite


def polygon_edges(vertices: Column | str) -> Column:
    """Return a polygon's edges from (`x1`, `y1`) to (`x2`, `y2`), including the closing edge."""
    vertices = as_column(vertices)

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = vertices[(index + 1) % array_size(vertices)]
        return struct(
            vertex.lon.alias("x1"),
            vertex.lat.alias("y1"),
            next_vertex.lon.alias("x2"),
            next_vertex.lat.alias("y2"),
        )

    return transform(vertices, build_edge)


def contains_point(edges: Column, lon: Column, lat: Column) -> Column:
    """Run a point-in-polygon test using ray casting (the even-odd rule).

    A point is inside if a ray cast due east crosses an odd number of edges.
    """

    def intersects_ray(edge: Column) -> Column:
        spans_latitude = (edge.y1 > lat) != (edge.y2 > lat)
        crossing_lon = edge.x1 + (edge.x2 - edge.x1) * try_divide(
            lat - edge.y1, edge.y2 - edge.y1
        )
        return spans_latitude & (lon < crossing_lon)

    return array_size(F.filter(edges, intersects_ray)) % 2 == 1


def _grid_index(value: Column, low: float, high: float, cells: int) -> Column:
    cell_width = (high - low) / cells or 1.0
    return clamp(floor((value - low) / cell_width), 0, cells - 1).cast("int")
