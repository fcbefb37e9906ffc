"""Two-dimensional k-means that needs very few passes over the data.

One pass aggregates the points on a fixed grid. Clustering that small summary gives nearly converged
centroids, so the exact Lloyd iterations that follow usually stop after the first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, col, desc, expr, lit

from farelake.functions.geometry import BoundingBox

SUMMARY_GRID_SIZE = 128
_RESTARTS = 8

Position = tuple[float, float]


class Cluster(NamedTuple):
    """A centroid, the number of points assigned to it, and their sum of squared distances."""

    x: float
    y: float
    points: int
    cost: float


def k_means(
    points_df: DataFrame, k: int, bbox: BoundingBox, tolerance: float = 0.002
) -> list[Cluster]:
    """Cluster the `x`, `y` points, which lie in `bbox`, and return the clusters sorted by position.

    The result has `k` non-empty clusters, or one per distinct point if there are fewer than `k`.
    Ties go to the first centroid in sort order. Iteration stops once moving the centroids to their
    cluster means would reduce the cost by a fraction of at most `tolerance`.
    """
    centroids = _init_centroids(points_df, k, bbox)
    while centroids:
        centroids = sorted(set(centroids))
        assigned_df = _assign_nearest_centroid(points_df, centroids)
        stats_df = assigned_df.groupBy("cx", "cy").agg(
            F.count("*").alias("points"),
            F.sum("distance").alias("cost"),
            avg(col("x") - col("cx")).alias("dx"),
            avg(col("y") - col("cy")).alias("dy"),
        )
        clusters = sorted(stats_df.collect())
        centroids = [(row.cx, row.cy) for row in clusters]
        cost = sum(row.cost for row in clusters)
        if len(clusters) < k and cost > 0:
            centroids += _find_farthest_points(assigned_df, k - len(clusters))
            continue
        means = [(row.cx + row.dx, row.cy + row.dy) for row in clusters]
        cost_reduction = sum(row.points * (row.dx**2 + row.dy**2) for row in clusters)
        if cost_reduction <= tolerance * cost or means == centroids:
            return [Cluster(row.cx, row.cy, row.points, row.cost) for row in clusters]
        centroids = means
    return []


def _assign_nearest_centroid(
    points_df: DataFrame, centroids: list[Position]
) -> DataFrame:
    """Add each point's nearest centroid (`cx`, `cy`) and the squared `distance` to it."""
    distances_sql = ", ".join(
        f"(x - {cx!r}D) * (x - {cx!r}D) + (y - {cy!r}D) * (y - {cy!r}D)"
        for cx, cy in centroids
    )
    xs, ys = (lit(list(values)) for values in zip(*centroids))
    return (
        points_df.withColumn("distances", expr(f"array({distances_sql})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("nearest", expr("array_position(distances, distance) - 1"))
        .withColumns({"cx": xs[col("nearest")], "cy": ys[col("nearest")]})
    )


def _find_farthest_points(assigned_df: DataFrame, count: int) -> list[Position]:
    candidates_df = (
        assigned_df.filter(col("distance") > 0).select("distance", "x", "y").distinct()
    )
    return [
        (row.x, row.y)
        for row in candidates_df.orderBy(desc("distance"), "x", "y").take(count)
    ]


def _init_centroids(points_df: DataFrame, k: int, bbox: BoundingBox) -> list[Position]:
    """Return initial centroids from the best of several k-means runs on a grid summary.

    The summary is collected to the driver and has at most `SUMMARY_GRID_SIZE` squared rows.
    """
    grouped_by_cell = points_df.groupBy(
        bbox.column_of("x", SUMMARY_GRID_SIZE), bbox.row_of("y", SUMMARY_GRID_SIZE)
    )
    summary_df = grouped_by_cell.agg(
        avg("x").alias("x"), avg("y").alias("y"), F.count("*").alias("points")
    )
    rows = np.array(sorted(summary_df.select("x", "y", "points").collect())).reshape(
        -1, 3
    )
    centroids = rows[:, :2]
    if len(rows) > k:
        rng = np.random.default_rng(0)
        runs = [
            _weighted_k_means(rows[:, :2], rows[:, 2], k, rng) for _ in range(_RESTARTS)
        ]
        _, centroids = min(runs, key=lambda run: run[0])
    return [tuple(centroid) for centroid in centroids.tolist()]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ seeding and Lloyd iterations. Return the cost and the centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, :1] - centroids[:, 0]) ** 2 + (
            cells[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids = np.empty((k, 2))
    min_distances = np.full((len(cells), 1), np.inf)
    sampling_weights = weights
    for i in range(k):
        candidates = cells[
            rng.choice(len(cells), size=4, p=sampling_weights / sampling_weights.sum())
        ]
        candidate_distances = np.minimum(
            min_distances, compute_squared_distances(candidates)
        )
        best_index = (weights @ candidate_distances).argmin()
        centroids[i], min_distances = (
            candidates[best_index],
            candidate_distances[:, [best_index]],
        )
        sampling_weights = weights * min_distances[:, 0]

    cost = np.inf
    while True:
        distances = compute_squared_distances(centroids)
        labels = distances.argmin(axis=1)
        previous_cost = cost
        cost = weights @ distances.min(axis=1)
        if cost >= previous_cost * (1 - 1e-4):
            return cost, centroids
        cluster_weights = np.bincount(labels, weights, k)
        for axis in (0, 1):
            weighted_sums = np.bincount(labels, weights * cells[:, axis], k)
            np.divide(
                weighted_sums,
                cluster_weights,
                out=centroids[:, axis],
                where=cluster_weights > 0,
            )
