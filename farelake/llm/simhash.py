"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Identical fingerprints are deduplicated before comparison. Fingerprints within the Hamming radius
match on at least one of `radius + 1` disjoint bit sets, so each is assigned to one bucket per set.
Oversized buckets are split recursively on their remaining bits. No matching pair is missed, and
bucket sizes stay bounded however skewed the fingerprints are.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    ifnull,
    lit,
    struct,
    xxhash64,
)

from farelake.llm.arrays import (
    Batches,
    as_numpy,
    concat_ranges,
    run_start_mask,
    replace_text_with_columns,
)
from farelake.llm.tables import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_text_batches,
    row_struct,
)
from farelake.operators.graphs import connected_components
from farelake.operators.joins import LookupTable
from farelake.storage.scratch import Materializer, materialize, scratch_space

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
BUCKET_ROWS = 1024

_BITS = 64
_HASH_SEED = 42
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `DOCUMENT_KEY` and the `cluster_fingerprints` columns for each row of `docs`.

    Null text is treated as empty. Texts without words have fingerprint zero and so form one group.
    """
    fingerprints = map_text_batches(
        select_keyed_texts(docs),
        partial(_fingerprint_texts, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )
    return cluster_fingerprints(materialize(fingerprints), radius, bucket_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Null ids sort last. Exactly one row per group is kept, even if that row is duplicated.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    sort_key = struct(col("doc_id").isNull().alias("unknown"), *DOCUMENT_KEY)
    with scratch_space(docs.sparkSession) as store:
        members = groups.filter(col("group_size") > 1).groupBy("group", *DOCUMENT_KEY)
        members = store(members.agg(count("*").alias("copies")))
        representatives = members.groupBy("group").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
        duplicates = materialize(
            LookupTable(store(representatives), ["group"], weight="n")
            .join(members, spread_by="doc_id")
            .withColumn("stays", sort_key.eqNullSafe(col("first")))
            .filter(~col("stays") | (col("copies") > 1))
            .select(*DOCUMENT_KEY, "stays")
        )
    flagged_docs = LookupTable(duplicates, DOCUMENT_KEY).join(
        select_keyed_texts(docs, row_struct()).drop("text")
    )
    deduplicated = flagged_docs.filter(col("stays").isNull())
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("stays").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group fingerprints into connected components, linking those within Hamming distance `radius`.

    The input must be materialized and have `doc_id` and `fingerprint`. Adds `group` (the group's
    smallest fingerprint), `group_size` (its row count) and `component_id` (its smallest `doc_id`,
    null only if all are null). `bucket_rows` bounds the work per task without affecting the result.
    """
    with scratch_space(fingerprints.sparkSession) as store:
        aggs = F.min("doc_id").alias("first_id"), count("*").alias("copies")
        nodes = store(fingerprints.groupBy("fingerprint").agg(*aggs))
        edges = (
            _build_bounded_buckets(
                nodes.select("fingerprint"), radius, bucket_rows, store
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(partial(_link_buckets, radius=radius), "a long, b long")
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        # Most fingerprints belong to one document and have no edges, so they need no further work.
        linked_nodes = roots.union(roots.select("root", "root").distinct())
        duplicate_nodes = store(
            nodes.join(linked_nodes, "fingerprint", "left")
            .filter(col("root").isNotNull() | (col("copies") > 1))
            .withColumn("group", coalesce("root", "fingerprint"))
        )
        aggs = F.sum("copies").alias("group_size"), F.min("first_id").alias(
            "component_id"
        )
        groups = LookupTable(
            store(duplicate_nodes.groupBy("group").agg(*aggs)), ["group"], "group_size"
        )
        assignments = materialize(
            groups.join(duplicate_nodes, spread_by="fingerprint").drop(
                "root", "first_id"
            )
        )
    joined = LookupTable(assignments, ["fingerprint"], weight="copies").join(
        fingerprints, spread_by="doc_id"
    )
    singleton_defaults = {
        "group": col("fingerprint"),
        "group_size": lit(1),
        "component_id": col("doc_id"),
    }
    return joined.drop("copies").withColumns(
        {name: ifnull(name, singleton_defaults[name]) for name in singleton_defaults}
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Only ASCII letters
    are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = _unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return int(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view(np.int64)[0]
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs `i < j < ends[i]` whose fingerprints differ in at most `radius` bits.

    Fingerprints are bit-sliced in blocks of 64: each word holds one bit of every fingerprint, one
    per lane. A probe is compared with a whole block at once. The 64 distances accumulate in
    bit-sliced counters, initialized to overflow as soon as a distance exceeds the radius.
    """
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % _BITS, np.int64)]
    )
    transposed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    bit_planes = np.ascontiguousarray(transposed).view(np.uint64)

    starts = np.arange(len(fingerprints)) + 1
    block_counts = np.where(starts < ends, (ends - 1) // _BITS - starts // _BITS + 1, 0)
    probe, block = np.repeat(starts - 1, block_counts), concat_ranges(
        starts // _BITS, block_counts
    )
    lanes_before = np.maximum(starts[probe] - block * _BITS, 0).astype(np.uint64)
    lanes_after = np.maximum((block + 1) * _BITS - ends[probe], 0).astype(np.uint64)
    active_lanes = (_ALL_LANES_MASK << lanes_before) & (_ALL_LANES_MASK >> lanes_after)

    counter_bits = max(radius.bit_length(), 1)
    counters = np.zeros((counter_bits, len(probe)), np.uint64)
    counters[[not radius >> digit & 1 for digit in range(counter_bits)]] = (
        _ALL_LANES_MASK
    )
    for bit in range(0, _BITS, 2):
        low_diff, high_diff = (
            bit_planes[plane, block]
            ^ (-(fingerprints[probe] >> plane & 1)).view(np.uint64)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder consumes two bit planes and propagates a single carry.
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_lanes &= ~carry
        candidates = np.flatnonzero(active_lanes)
        probe, block, active_lanes = (
            probe[candidates],
            block[candidates],
            active_lanes[candidates],
        )
        counters = counters[:, candidates]
    row, lane = np.nonzero(_unpack_bits(active_lanes))
    return probe[row], block[row] * _BITS + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _BITS)


def _fingerprint_texts(chunks: Batches, shingle_words: int) -> Batches:
    for chunk in chunks:
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = [fingerprint(text, shingle_words) for text in texts]
        yield replace_text_with_columns(
            chunk, fingerprint=pa.array(fingerprints, pa.int64())
        )


def _build_bounded_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int, store: Materializer
) -> DataFrame:
    """Assign distinct fingerprints to bounded-size buckets so any two within `radius` share one."""
    # A bucket with more rows than this has enough unmasked bits to be split again.
    max_rows = max(bucket_rows, 2**radius)
    df, masks, completed_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        mask_map_entries = (
            lit(value).cast(data_type)
            for mask in masks
            for value, data_type in (
                (mask, "long"),
                (_refine_mask(mask, radius), "array<long>"),
            )
        )
        df = df.withColumn("mask", explode(create_map(*mask_map_entries)[col("mask")]))
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        df = df.withColumn("bucket", xxhash64("mask", masked_bits))
        oversized_buckets = store(
            df.groupBy("mask", "bucket").count().filter(col("count") > max_rows)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, df).select(
                "bucket", "fingerprint"
            )
        completed_dfs.append(df.join(oversized_buckets, ["mask", "bucket"], "anti"))
        df = store(df.join(oversized_buckets, ["mask", "bucket"], "semi"))


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend `mask` with each of `radius + 1` disjoint sets of its unset bits, as signed longs."""
    bit_values = [*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
    unset_bits = [value for value in bit_values if not mask & value]
    return [
        mask + sum(unset_bits[offset :: radius + 1]) for offset in range(radius + 1)
    ]


def _link_buckets(batches: Batches, radius: int) -> Batches:
    buckets, fingerprints = np.empty((2, 0), np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, as_numpy(batch["bucket"])])
        fingerprints = np.concatenate([fingerprints, as_numpy(batch["fingerprint"])])
        # Buffer the last bucket, since it may continue in the next batch.
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _find_spanning_edges(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], radius
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _find_spanning_edges(buckets, fingerprints, radius)


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the close pairs in each bucket, with at most one edge per row."""
    is_bucket_start = run_start_mask(buckets)
    ends = np.append(np.flatnonzero(is_bucket_start), len(buckets))[
        np.cumsum(is_bucket_start)
    ]
    left, right = find_close_pairs(fingerprints, ends, radius)
    roots = np.arange(len(fingerprints))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}
    )
