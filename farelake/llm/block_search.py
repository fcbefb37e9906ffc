"""Exact top-k inner product search with block-max pruning.

Documents are hash-partitioned into shards, and each shard is sorted by id and split into blocks. A
block stores each term's maximum and minimum weight, whose query-weighted sum is an upper bound on
its scores. A query visits blocks in descending order of bound, scores each using its forward index,
and stops once the bounds fall below its k-th best score. Queries advance together, a few blocks per
step, so queries that reach the same block are scored in one matrix multiplication. Each pair of
query batch and shard runs in a task of bounded size, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from farelake.llm.arrays import as_numpy, run_start_mask
from farelake.storage.scratch import materialize

BLOCK_ROWS = 32
SHARD_ROWS = 32_768
BATCH_QUERIES = 16_384

_QUERY_CHUNK_SIZE = 1024
_MAX_STEP = 128
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `terms`, quantizing each component x of `embedding` to floor(scale * x).

    Rows are dropped if the id, the vector or a component is null or not finite, or if the norm is so
    large that a score could overflow 64 bits. For duplicate ids, the greatest vector is kept.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    terms = F.max(transform(scaled, lambda x: floor(x))).alias("terms")
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(terms)


def search_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` documents.

    Both inputs are in the format returned by `quantize`. Self-matches are excluded, ties go to the
    smaller id, and shorter vectors are zero-padded. The size parameters do not affect the result.
    """
    queries = materialize(queries.select("vec_id", "terms"))
    documents = materialize(documents.select("vec_id", "terms"))
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_batches = max(math.ceil(queries.count() / batch_queries), 1)
    num_shards = max(
        math.ceil(documents.count() / shard_rows), math.ceil(parallelism / num_batches)
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    queries = queries.withColumn("shard", explode_buckets(num_shards)).withColumn(
        "batch", hash_to_bucket(num_batches)
    )
    documents = documents.withColumn("shard", hash_to_bucket(num_shards)).withColumn(
        "batch", explode_buckets(num_batches)
    )
    tiles = queries.groupBy("shard", "batch").cogroup(
        documents.groupBy("shard", "batch")
    )
    candidates = tiles.applyInArrow(
        lambda query_batch, shard: _search_tile(query_batch, shard, k, block_rows),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BlockIndex:
    """Blocks of documents sorted by id, each with a forward index and per-term min/max weights."""

    def __init__(
        self, ids: np.ndarray, terms: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        slots = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        # Pad the last block by repeating its last row, which leaves its min/max weights unchanged.
        rows = np.argsort(ids)[slots.clip(max=len(ids) - 1)]
        self._ids = ids[rows]
        self._forward = terms[rows]
        self._is_real = slots < len(ids)
        self._highest = self._forward.max(axis=1).astype(float).T
        self._lowest = self._forward.min(axis=1).astype(float).T
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, document ids and scores of each query's top `k` matches."""
        weights = terms.astype(float)
        magnitude_bounds = np.abs(weights) @ np.maximum(self._highest, -self._lowest)
        upper_bounds = (
            weights.clip(min=0) @ self._highest + weights.clip(max=0) @ self._lowest
        )
        # Doubles multiply much faster than integers, but lose precision for sums beyond 2**53.
        upper_bounds += 1e-9 * magnitude_bounds
        weights = weights if magnitude_bounds.max() < 2**52 else terms

        scores = np.full((len(terms), k), _NO_SCORE)
        ids = np.zeros((len(terms), k), np.int64)
        pending_blocks = np.argsort(-upper_bounds, axis=1)
        step = 1
        while (
            is_candidate := np.take_along_axis(
                upper_bounds, pending_blocks[:, :step], 1
            )
            >= scores[:, -1:]
        ).any():
            blocks = pending_blocks[:, :step][is_candidate]
            block_order = np.argsort(blocks)
            query_indices = np.nonzero(is_candidate)[0][block_order]
            blocks = blocks[block_order]
            new_scores = self._score(weights, query_indices, blocks)
            pair_indices, row_indices = np.nonzero(
                (new_scores >= scores[query_indices, -1:]) & self._is_real[blocks]
            )
            query_indices = query_indices[pair_indices]
            new_ids = self._ids[blocks[pair_indices], row_indices]
            not_self = new_ids != query_ids[query_indices]
            new_scores = new_scores[pair_indices, row_indices].astype(np.int64)
            scores, ids = _merge_top_k(
                scores,
                ids,
                query_indices[not_self],
                new_scores[not_self],
                new_ids[not_self],
            )
            pending_blocks = pending_blocks[:, step:]
            step = min(2 * step, _MAX_STEP)
        has_score = scores != _NO_SCORE
        return query_ids[np.nonzero(has_score)[0]], ids[has_score], scores[has_score]

    def _score(
        self, weights: np.ndarray, query_indices: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute a row of scores for each (query, block) pair. Pairs are sorted by block."""
        self.blocks_scored += len(blocks)
        scores = np.empty((len(blocks), self._ids.shape[1]), weights.dtype)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(blocks)), len(blocks)]
        ):
            block_terms = self._forward[blocks[start]].astype(weights.dtype)
            np.matmul(
                weights[query_indices[start:end]], block_terms.T, out=scores[start:end]
            )
        return scores


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_indices: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored documents into each query's top-k `scores` and `ids`."""
    num_queries, k = scores.shape
    kth_scores = scores[query_indices, -1]
    is_better = (new_scores > kth_scores) | (
        (new_scores == kth_scores) & (new_ids < ids[query_indices, -1])
    )
    query_indices = np.append(
        np.repeat(np.arange(num_queries), k), query_indices[is_better]
    )
    scores = np.append(scores, new_scores[is_better])
    ids = np.append(ids, new_ids[is_better])
    order = np.lexsort((ids, ~scores, query_indices))
    top_indices = order[
        np.flatnonzero(run_start_mask(query_indices[order]))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(shard):
        vectors = pa.chunked_array([*queries["terms"].chunks, *shard["terms"].chunks])
        lengths = as_numpy(pc.list_value_length(vectors))
        terms = np.zeros((len(vectors), lengths.max()), np.int64)
        terms[np.arange(lengths.max()) < lengths[:, None]] = as_numpy(
            pc.list_flatten(vectors)
        )
        index = BlockIndex(as_numpy(shard["vec_id"]), terms[len(queries) :], block_rows)
        query_ids = as_numpy(queries["vec_id"])
        for chunk in np.array_split(
            np.arange(len(queries)), -(-len(queries) // _QUERY_CHUNK_SIZE)
        ):
            results.append(index.search(query_ids[chunk], terms[chunk], k))
    return pa.table([*np.hstack(results)], ["query_id", "vec_id", "score"])
