"""Test the generic operators against brute-force results, forcing the large-data code paths."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id, when

from farelake.functions.geometry import BoundingBox
from farelake.operators import joins
from farelake.operators.clustering import k_means
from farelake.operators.frames import create_small_df
from farelake.operators.graphs import connected_components, pagerank
from farelake.operators.intervals import find_overlapping_pairs
from farelake.operators.joins import LookupTable
from farelake.operators.ordered import (
    SLICE_COLUMN,
    scan_in_order,
    with_even_slices,
    with_global_row_number,
)
from farelake.operators.quantiles import exact_quantiles
from farelake.operators.regression import fit_two_feature_ols
from farelake.schemas import BIGINT, DOUBLE, STRING, schema_of
from tests.support import assert_same_rows, records, settings, to_sorted_tuples

# Skewed key distribution: the hot key gets about half of the rows.
KEYS = ["hot"] * 4 + ["a", "b", "", None]


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def like_large_data(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize(
    ("sort_limit", "broadcast"), [(10_000, True), (5, True), (5, False)]
)
def test_quantiles_are_exact(
    spark, like_large_data, chance, monkeypatch, sort_limit, broadcast
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda rows, limit_bytes: broadcast)
    edge_values = [None, math.nan, math.inf, 0.0, 1e308, -1e308, 5e-324]
    rows = [
        (
            chance.choice(KEYS),
            chance.choice([1.0, 1 + chance.random() / 1e9, -chance.random()]),
        )
        for _ in range(3000)
    ]
    rows += [("odd", x) for x in edge_values] + [
        ("hundred", float(n)) for n in range(1, 101)
    ]
    rows += [("single", 4.0), ("blank", None)]
    probabilities = {"p07": 0.07, "p50": 0.5, "p99": 0.99, "top": 1}

    expected = []
    for key, count in Counter(key for key, _ in rows).items():
        values = sorted(
            x
            for row_key, x in rows
            if row_key == key and x is not None and x < math.inf
        )
        ranks = (
            math.ceil(Fraction(str(p)) * len(values)) for p in probabilities.values()
        )
        expected.append(
            (key, count, *(values[rank - 1] if values else None for rank in ranks))
        )
    df = create_small_df(spark, rows, schema_of(key=STRING, x=DOUBLE))
    result = exact_quantiles(
        df, ["key"], col("x"), probabilities, {"n": F.count("*")}, sort_limit
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


def test_scan_computes_running_totals_and_lead_across_slices(spark, chance):
    times = chance.sample(range(-2000, 2000), 300)
    rows = [(chance.choice(KEYS), ts, chance.randrange(9)) for ts in times]
    df = create_small_df(spark, rows, schema_of(key=STRING, at=BIGINT, x=BIGINT))
    scanned = scan_in_order(
        df, ["key"], ["at"], shiftright("at", 6), {"x": F.sum}, peek=[]
    )

    expected = []
    for key in set(KEYS):
        key_times, values = zip(*sorted(row[1:] for row in rows if row[0] == key))
        expected += [
            (key, *row)
            for row in zip(key_times, accumulate(values), [*key_times[1:], None])
        ]
    assert_same_rows(
        scanned.select("key", "at", "x", "next.at").toDF(*"abcd"), expected
    )


def test_unsliced_scan_matches_sliced_scan(spark, chance):
    times = chance.sample(range(-2000, 2000), 300)
    rows = [(chance.choice(KEYS), ts, chance.choice([None, 1, 2])) for ts in times]
    df = create_small_df(spark, rows, schema_of(key=STRING, at=BIGINT, x=BIGINT))
    unsliced, sliced = (
        scan_in_order(
            df, ["key"], ["at"], slice_by, {"x": F.sum}, peek=["key"]
        ).orderBy("at")
        for slice_by in (None, shiftright("at", 6))
    )
    assert records(unsliced) == records(sliced)


def test_slices_are_balanced_for_skewed_values(spark):
    skewed_col = when(col("id") < 9000, col("id")).otherwise(col("id") * 10**12)
    sliced = with_even_slices(spark.range(10_000).select(skewed_col.alias("at")), "at")
    slice_ids = [row[SLICE_COLUMN] for row in sliced.orderBy("at").collect()]
    assert slice_ids == sorted(slice_ids)
    assert (
        max(Counter(slice_ids).values())
        < len(slice_ids) / spark.sparkContext.defaultParallelism
    )


def test_global_row_numbers_are_consecutive_across_slices(spark, like_large_data):
    df = spark.range(1000).select((col("id") * 7 % 1000).alias("number"))
    assert_same_rows(
        with_global_row_number(df, ["number"], "place"),
        [(n, n + 1) for n in range(1000)],
    )


def test_overlapping_pairs_are_found_once_for_any_interval_length(spark, chance):
    rows = set()
    for _ in range(400):
        start = chance.randrange(
            -(2 ** chance.randrange(25)), 2 ** chance.randrange(25)
        )
        rows.add(
            (
                chance.choice("ab"),
                start,
                start + chance.randint(1, 2 ** chance.randrange(25)),
            )
        )
    rows |= {
        ("a", 2**63 - 90, 2**63 - 1),
        ("a", 2**63 - 2, 2**63 - 1),
        ("a", -(2**63), 1 - 2**63),
    }
    df = create_small_df(spark, rows, schema_of(key=STRING, begins=BIGINT, ends=BIGINT))
    pairs = find_overlapping_pairs(df, "key", "begins", "ends").select(
        "key", "first.*", "second.*"
    )
    same_key_pairs = ((a, b) for a, b in combinations(sorted(rows), 2) if a[0] == b[0])
    expected = [(*a, *b[1:]) for a, b in same_key_pairs if b[1] < a[2]]
    assert_same_rows(pairs.toDF(*"abcde"), expected)


def test_overlap_join_splits_skewed_cell_and_skips_old_pairs(spark, like_large_data):
    skewed_df = spark.range(900).selectExpr(
        "'a' AS key", "0L AS begins", "70000 + id AS ends", "id"
    )
    pairs = find_overlapping_pairs(
        skewed_df.withColumn("id", col("id") >= 100), *skewed_df.columns
    )
    partition_sizes = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (900 * 899 - 100 * 99) // 2
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_salts_hot_key(spark, like_large_data, chance, how):
    facts = [(chance.choice(KEYS), number) for number in range(4000)]
    weights = {"hot": 2000, "a": 500, None: 500, "unused": 0}
    facts_df = create_small_df(spark, facts, schema_of(key=STRING, number=BIGINT))
    lookup_df = create_small_df(
        spark, weights.items(), schema_of(key=STRING, weight=BIGINT)
    )
    expected = [
        (*fact, weights.get(fact[0]))
        for fact in facts
        if how == "left" or fact[0] in weights
    ]

    small_lookup = LookupTable(lookup_df, ["key"], "weight")
    large_lookup = LookupTable(lookup_df, ["key"], "weight", limit_bytes=10)
    assert small_lookup.is_small and not large_lookup.is_small
    for lookup in (small_lookup, large_lookup):
        assert_same_rows(lookup.join(facts_df, how, spread_by="number"), expected)
    joined = large_lookup.join(facts_df, how, spread_by="number").withColumn(
        "task", spark_partition_id()
    )
    assert len({row["task"] for row in records(joined) if row["key"] == "hot"}) == 12


@pytest.mark.parametrize("damping", [0.3, 0.85])
def test_pagerank_matches_exact_solution(spark, damping):
    edges = [(0, 1, 5), (0, 2, 1), (1, 1, 2), (1, 2, 7), (2, 0, 1), (2, 3, 1)]
    transitions = np.zeros((5, 5))
    for source, target, weight in edges:
        transitions[target, source] = weight
    transitions[:, 3:] = 1
    teleport = np.full(5, (1 - damping) / 5)
    expected = np.linalg.solve(
        np.eye(5) - damping * transitions / transitions.sum(axis=0), teleport
    )

    edges_df = create_small_df(
        spark, edges, schema_of(source=BIGINT, target=BIGINT, weight=BIGINT)
    )
    scores = pagerank(spark.range(5).toDF("node"), edges_df, damping, 1e-10)
    assert_same_rows(scores, enumerate(expected.tolist()))


def test_connected_components_handles_long_chains(spark, chance):
    nodes = chance.sample(range(1000), 60)
    chains = [nodes[:45], nodes[45:58], nodes[58:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = create_small_df(
        spark, [*edges, edges[0][::-1], (-1, -1)], schema_of(a=BIGINT, b=BIGINT)
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("distinct", [1, 3, 5, 9])
def test_k_means_separates_points_in_same_grid_cell(spark, distinct):
    coords = [(0.1 + n * 1e-7, 0.3) for n in range(distinct)]
    points = create_small_df(spark, coords * 7, schema_of(x=DOUBLE, y=DOUBLE))
    clusters = k_means(points, 5, BoundingBox(0, 0, 1, 1))
    assert len(clusters) == min(distinct, 5)
    assert sum(cluster.points for cluster in clusters) == 7 * distinct
    if distinct <= 5:
        assert clusters == [(*coord, 7, 0.0) for coord in coords]


def test_ols_requires_two_independent_features(spark):
    grid = [(float(a), float(b)) for a in range(4) for b in range(4)]
    rows = [("exact", a, b) for a, b in grid]
    rows += [("constant", 0.1, b) for _, b in grid] + [
        ("collinear", a, 3 * a) for a, _ in grid
    ]
    df = create_small_df(spark, rows, schema_of(key=STRING, p=DOUBLE, q=DOUBLE))
    fits = fit_two_feature_ols(
        df, ["key"], 3 + 2 * col("p") - col("q"), col("p"), col("q")
    )
    assert_same_rows(
        fits.select("key", "intercept", "slope_a", "slope_b", F.round("rmse", 6)),
        [
            ("exact", 3.0, 2.0, -1.0, 0.0),
            ("constant", *[None] * 4),
            ("collinear", *[None] * 4),
        ],
    )
