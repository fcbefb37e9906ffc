"""Suffix array construction on Spark using DC3, the difference cover {1, 2} modulo 3.

The input has one row per symbol: `at` is its position, `symbol` is a non-negative long, and `string`
identifies the run of consecutive positions it belongs to. Suffixes stop at the end of their string.
Two thirds of the suffixes are sampled and labeled with the rank of their first three symbols. These
ranks form shorter strings, whose suffixes are sorted recursively. Any two suffixes can then be
compared using at most two symbols and the rank of one sampled suffix.

Every sort is a sample sort. Rows that tie with a splitter need no sorting and are spread over one
partition per tied splitter, so very frequent symbols or substrings do not cause partition skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from farelake.llm.arrays import Batches, as_numpy, dense_ranks
from farelake.storage.scratch import Materializer, scratch_space

# Target number of rows a task sorts in memory. Partitions grow once the splitter limit is reached.
PARTITION_ROWS = 100_000
MAX_SPLITTERS = 1 << 16

_OVERSAMPLING = 16
_END_SENTINEL = -1

# Maps sort key columns to ranks that order the rows. Tied rows get equal ranks.
OrderFunction = Callable[..., np.ndarray]


def rank_suffixes(
    symbols: DataFrame,
    depth: int,
    store: Materializer,
    part_rows: int = PARTITION_ROWS,
    stride: int = 1,
) -> DataFrame:
    """Return `string`, `at`, `part` and `rank` for the suffix starting at each symbol.

    The input must be materialized, and the result is materialized with `store`. Ordering by
    (`part`, `rank`) sorts the suffixes by at least their first `depth` symbols, shorter before
    longer. Setting `depth` to the longest string's length gives the full suffix array, while a
    smaller value saves recursion levels. Each partition has about `part_rows` rows. `stride` is the
    distance between a string's positions, which triples at each level.
    """
    string_window = Window.partitionBy("string", col("at") % stride).orderBy("at")

    def lead_or_sentinel(column: str, offset: int) -> Column:
        return coalesce(lead(column, offset).over(string_window), lit(_END_SENTINEL))

    triple_columns = ["symbol", "second", "third"]
    phase = expr(f"at div {stride} % 3")
    with scratch_space(symbols.sparkSession) as store_temp:
        triples = symbols.withColumns(
            {
                "second": lead_or_sentinel("symbol", 1),
                "third": lead_or_sentinel("symbol", 2),
            }
        )
        triples = store_temp(triples.select("string", "at", *triple_columns))
        if depth <= len(triple_columns):
            return store(_sample_sort(triples, triple_columns, dense_ranks, part_rows))

        triple_ranks = _sample_sort(
            triples.filter(phase != 0), triple_columns, dense_ranks, part_rows
        )
        triple_ranks = triple_ranks.select("string", "at", col("rank").alias("symbol"))
        sample_ranks = rank_suffixes(
            triple_ranks, math.ceil(depth / 3), store_temp, part_rows, 3 * stride
        )

        # Partitioning both sides by string lets the join and the window share a single shuffle.
        suffixes = (
            triples.drop("third")
            .unionByName(sample_ranks.drop("part"), allowMissingColumns=True)
            .repartition("string")
            .groupBy("string", "at")
            .agg(*(F.max(name).alias(name) for name in ("symbol", "second", "rank")))
        )
        sort_keys = {
            "phase": phase,
            "own_rank": coalesce("rank", lit(_END_SENTINEL)),
            "next_rank": lead_or_sentinel("rank", 1),
            "later_rank": lead_or_sentinel("rank", 2),
        }
        suffixes = store_temp(suffixes.withColumns(sort_keys).drop("rank"))
        return store(
            _sample_sort(
                suffixes, ["symbol", "second", *sort_keys], merged_ranks, part_rows
            )
        )


def merged_ranks(
    symbol: np.ndarray,
    second: np.ndarray,
    phase: np.ndarray,
    own_rank: np.ndarray,
    next_rank: np.ndarray,
    later_rank: np.ndarray,
) -> np.ndarray:
    """Rank each suffix by the number of smaller suffixes across all three phases.

    No single sort key covers all phases, but each pair of phases has one: the symbols up to the
    offset at which both suffixes are sampled, followed by the rank at that offset. The phases are
    therefore merged by summing pairwise counts.
    """
    keys_by_phase_pair = {
        (0, 1): (symbol, next_rank),
        (1, 2): (own_rank,),
        (2, 0): (symbol, second, later_rank),
    }
    smaller_counts = np.zeros(len(phase), np.int64)
    for (left_phase, right_phase), sort_key in keys_by_phase_pair.items():
        left_indices = np.flatnonzero(phase == left_phase)
        right_indices = np.flatnonzero(phase == right_phase)
        indices = np.concatenate([left_indices, right_indices])
        ranks = dense_ranks(*(column[indices] for column in sort_key))
        left_ranks = ranks[: len(left_indices)]
        right_ranks = ranks[len(left_indices) :]
        smaller_counts[left_indices] += np.searchsorted(np.sort(ranks), left_ranks)
        smaller_counts[right_indices] += np.searchsorted(
            np.sort(left_ranks), right_ranks
        )
    return smaller_counts


def _sample_sort(
    df: DataFrame, sort_columns: Sequence[str], order: OrderFunction, part_rows: int
) -> DataFrame:
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(max(row_count // part_rows, parallelism), MAX_SPLITTERS)
    is_sampled = (
        pmod(xxhash64("at"), lit(max(row_count // (num_partitions * _OVERSAMPLING), 1)))
        == 0
    )
    sample = [
        as_numpy(column)
        for column in df.filter(is_sampled).select(*sort_columns).toArrow().columns
    ]
    splitter_indices = np.argsort(order(*sample), kind="stable")[
        _OVERSAMPLING - 1 :: _OVERSAMPLING
    ]
    splitters = {
        name: column[splitter_indices] for name, column in zip(sort_columns, sample)
    }

    def rank_partition(partition: pa.Table) -> pa.Table:
        ranks = as_numpy(partition["rank"])
        if partition["part"][0].as_py() % 2 == 0:
            ranks = ranks + order(*(as_numpy(partition[name]) for name in sort_columns))
        return partition.select(["string", "at", "part"]).append_column(
            "rank", pa.array(ranks)
        )

    schema = StructType([*df.schema]).add("part", "long").add("rank", "long")
    return (
        df.mapInArrow(
            partial(_assign_partitions, splitters=splitters, order=order), schema
        )
        .groupBy("part")
        .applyInArrow(rank_partition, "string long, at long, part long, rank long")
    )


def _assign_partitions(
    batches: Batches, splitters: dict[str, np.ndarray], order: OrderFunction
) -> Batches:
    """Add each row's partition id and base rank. Odd partitions hold rows tied with a splitter."""
    for batch in batches:
        sort_key = (
            np.concatenate([as_numpy(batch[name]), splitters[name]])
            for name in splitters
        )
        row_ranks, splitter_ranks = np.split(order(*sort_key), [len(batch)])
        splitter_ranks = np.sort(splitter_ranks)
        smaller_counts = np.searchsorted(splitter_ranks, row_ranks)
        tie_counts = (
            np.searchsorted(splitter_ranks, row_ranks, "right") - smaller_counts
        )
        salt = as_numpy(batch["at"]) * 0x2545F4914F6CDD1D >> 32
        base_partition_ids = 2 * smaller_counts + (tie_counts > 0)
        partition_ids = base_partition_ids + 2 * (salt % np.maximum(tie_counts, 1))
        with_partition = batch.append_column("part", pa.array(partition_ids))
        yield with_partition.append_column("rank", pa.array(base_partition_ids << 32))
