"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farelake.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from farelake.operators.frames import create_small_df
from farelake.schemas import BIGINT, schema_of
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(rows: list[tuple], radius: int) -> list[tuple]:
    components = {value: {value} for _, value in rows}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= radius and components[left] is not components[
            right
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [row for row in rows if row[0] is not None]
    return [
        (
            doc_id,
            signed(value),
            min((i for i, v in rows_with_id if v in components[value]), default=None),
        )
        for doc_id, value in rows
    ]


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(0, 64, 3), rng.randrange(5)) for _ in range(count))
    return [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_search_matches_popcount(radius):
    fingerprints = make_clustered_fingerprints(radius, 300)
    bucket_ends = np.repeat([1, 64, 65, 200, 300], [1, 63, 1, 135, 100])
    actual = find_close_pairs(
        np.array([*map(signed, fingerprints)]), bucket_ends, radius
    )
    pairs = (
        pair for pair in combinations(range(300), 2) if pair[1] < bucket_ends[pair[0]]
    )
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == expected


def test_clustering_handles_skewed_buckets_and_long_chains(spark, in_small_pieces):
    chain = [0x0123456789ABCDEF ^ (2 ** (2 * step) - 1) for step in range(33)]
    rows = list(
        enumerate(
            random.Random(1).sample(make_clustered_fingerprints(1, 400) + chain, 433)
        )
    )
    schema = schema_of(doc_id=BIGINT, fingerprint=BIGINT)
    fingerprints = create_small_df(
        spark, ((doc_id, signed(value)) for doc_id, value in rows), schema
    )
    clustered = cluster_fingerprints(fingerprints, bucket_rows=30)
    expected = reference_connected_components(rows, radius=2)
    assert_same_rows(
        clustered.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_edge_case_document_groups_match_brute_force(spark):
    groups = find_near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = reference_connected_components(
        [(row[0], reference_simhash(row[1])) for row in EDGE_CASE_DOCUMENTS], 2
    )
    assert_same_rows(groups.select("doc_id", "fingerprint", "component_id"), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = generate_text(1, 20_000)
    expected = [
        (1, long_text),
        (3, None),
        (5, generate_text(5)),
        (5, generate_text(6)),
        (None, generate_text(7)),
    ]
    duplicates = [
        (2, long_text + " the end"),
        (4, " "),
        (5, generate_text(5)),
        (None, long_text),
        (None, generate_text(7)),
    ]
    deduplicated = drop_near_duplicates(documents(spark, duplicates + expected))
    assert_same_rows(deduplicated, documents(spark, expected))
