"""Tests of geospatial jobs with no SQL equivalent against brute-force implementations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelake.geo.flows import zone_flow_rank
from farelake.geo.pickups import place_taxi_stands
from farelake.geo.zones import fill_missing_pickup_zones
from tests.support import assert_same_rows, read_rows, to_sorted_tuples

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward"])


def all_finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def is_point_in_polygon(vertices: list[tuple], x: float, y: float) -> bool:
    """Test containment with the even-odd rule, casting the ray north (the job casts it east)."""
    crossings = sum(
        (x1 > x) != (x2 > x) and y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)
        for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1])
    )
    return crossings % 2 == 1


def test_pickup_zones_match_brute_force_lookup(spark, folders, tables):
    boundaries = {
        zone["location_id"]: [
            (vertex["lon"], vertex["lat"]) for vertex in zone["boundary"]
        ]
        for zone in read_rows(folders[tables], "taxi_zones")
        if zone["boundary"] is not None
    }
    valid_zones = [
        zone for zone, vertices in boundaries.items() if all_finite(*sum(vertices, ()))
    ]
    expected = []
    for trip in read_rows(folders[tables], "trip_archive"):
        point, zone_match = (trip["startlon"], trip["startlat"]), (None, "none")
        if trip["pulocationid"] in boundaries:
            zone_match = (trip["pulocationid"], "reported")
        elif all_finite(*point):
            candidates = [
                (zone, "located")
                for zone in valid_zones
                if is_point_in_polygon(boundaries[zone], *point)
            ]
            zone_match = min(candidates, default=zone_match)
        expected.append((trip["trip_id"], *zone_match))
    assert {row[2] for row in expected} == {"reported", "located", "none"}
    assert_same_rows(fill_missing_pickup_zones(spark, folders[tables]), expected)


def test_zone_ranks_match_exact_pagerank(spark, folders, tables):
    zones = [zone["location_id"] for zone in read_rows(folders[tables], "taxi_zones")]
    num_zones = len(zones)
    trip_counts = np.zeros((num_zones, num_zones), dtype=int)
    for trip in read_rows(folders[tables], "trip_archive"):
        if trip["pulocationid"] in zones and trip["dolocationid"] in zones:
            trip_counts[
                zones.index(trip["dolocationid"]), zones.index(trip["pulocationid"])
            ] += 1
    trips_out = trip_counts.sum(axis=0)
    trips_in = trip_counts.sum(axis=1)
    transition_matrix = np.where(
        trips_out > 0, trip_counts / np.maximum(trips_out, 1), 1 / num_zones
    )
    scores = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix,
        np.full(num_zones, 0.15 / num_zones),
    )
    expected = zip(zones, trips_out.tolist(), trips_in.tolist(), scores.tolist())
    assert_same_rows(zone_flow_rank(spark, folders[tables]), expected)


def test_stand_clustering_converges_and_covers_all_pickups(spark, folders, tables):
    archive = read_rows(folders[tables], "trip_archive")
    points = np.array(
        [(trip["startlon"], trip["startlat"]) for trip in archive], dtype=float
    )
    points = points[
        ((points >= (-41.12, 36.0)) & (points <= (-40.88, 36.2))).all(axis=1)
    ]
    stands = to_sorted_tuples(place_taxi_stands(spark, folders[tables]))
    centroids = [stand[1:3] for stand in stands]
    assert [stand[0] for stand in stands] == list(range(1, 21))
    assert centroids == sorted(set(centroids))

    assignments = (
        ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)
    )
    cost_at_means = 0.0
    for stand_id, lon, lat, pickups, cost in stands:
        cluster_points = points[assignments == stand_id - 1]
        assert pickups == len(cluster_points) > 0
        assert cost == pytest.approx(((cluster_points - (lon, lat)) ** 2).sum())
        cost_at_means += cluster_points.var(axis=0).sum() * len(cluster_points)
    total_cost = sum(stand[4] for stand in stands)
    assert cost_at_means >= 0.99 * total_cost
    assert total_cost <= 0.1 * points.var(axis=0).sum() * len(points)
