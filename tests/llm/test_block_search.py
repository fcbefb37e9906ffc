"""Tests for block-based top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from farelake.llm.block_search import BlockIndex, quantize, search_top_k
from tests.llm.corpus import table
from tests.support import assert_same_rows


def reference_top_k(
    vectors: dict[int, list[int]], query_id: int, k: int
) -> list[tuple]:
    scores = {
        i: sum(a * b for a, b in zip(vectors[query_id], v)) for i, v in vectors.items()
    }
    top_ids = sorted(vectors.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
    return [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]


def test_prunes_most_blocks_when_vectors_are_clustered_by_topic():
    rng = np.random.default_rng(1)
    ids = np.arange(3200)
    terms = rng.integers(0, 9, (3200, 40)) * (np.arange(40) // 2 == ids[:, None] // 160)
    index = BlockIndex(ids, terms)
    vectors = dict(enumerate(terms.tolist()))
    actual = zip(*index.search(ids[5::400], terms[5::400], 10))
    expected = (
        row
        for query in range(5, 3200, 400)
        for row in reference_top_k(vectors, query, 10)
    )
    assert list(actual) == [(query, doc, score) for query, _, doc, score in expected]
    assert index.blocks_scored <= 8 * 100 / 10


@pytest.mark.parametrize("offset", [0, 2**29], ids=["small", "beyond doubles"])
def test_dense_scores_are_exact_with_duplicate_vectors(offset):
    rng = np.random.default_rng(3)
    ids = np.arange(1501)
    terms = offset + rng.integers(-9, 9, (1501, 6))
    terms[::3] = terms[0]
    actual = zip(
        *BlockIndex(ids, terms, block_rows=4).search(ids[::100], terms[::100], 10)
    )
    vectors = dict(enumerate(terms.tolist()))
    expected = (
        row
        for query in range(0, 1501, 100)
        for row in reference_top_k(vectors, query, 10)
    )
    assert list(actual) == [(query, doc, score) for query, _, doc, score in expected]


def test_handles_ties_and_edge_case_vectors_across_shards(spark):
    rng = random.Random(2)
    rows = [(n - 50, rng.choices([-0.75, -0.0001, 0.0, 0.5], k=4)) for n in range(300)]
    rows += [(300 + n, [0.5] * 4) for n in range(100)]
    rows += [(400, []), (410, [2.0**21]), (411, [-(2.0**21)]), (420, [0.5] * 6)]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [1e30]]
    ignored_rows = [*enumerate(invalid_vectors, 500), (None, [1.0] * 4), rows[0]]
    embeddings = table(spark, "embeddings", rows + ignored_rows)
    vectors = quantize(embeddings.withColumnRenamed("label", "terms"))
    queries = vectors.filter("vec_id % 10 = 0")
    actual = search_top_k(
        queries, vectors, block_rows=8, shard_rows=90, batch_queries=20
    )
    terms = {vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows}
    expected = [
        row
        for query in terms
        if query % 10 == 0
        for row in reference_top_k(terms, query, 10)
    ]
    assert_same_rows(actual, expected)


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = quantize(
        table(spark, "embeddings", [(0, [1.0]), (1, [-1.0]), (2, [0.0])])
    )
    actual = search_top_k(vectors.filter("vec_id = 0"), vectors)
    assert_same_rows(actual, [(0, 1, 2, 0), (0, 2, 1, -(2**20))])
