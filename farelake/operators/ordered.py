"""Skew-resistant running totals and next-row lookups.

A plain window sorts all rows of a key in a single task. Here each key's rows are split into
*slices* of consecutive rows. One window runs within each slice, and a second window, over one
summary row per slice, supplies the totals of the preceding slices and the first row of the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from farelake.operators.frames import get_shuffle_partitions
from farelake.operators.joins import MAX_HOT_KEYS
from farelake.operators.totals import group_totals
from farelake.storage.scratch import materialize

SLICE_COLUMN = "_slice"

_SLICES_PER_CORE = 4

# Unsliced keys balance across tasks as long as it takes at least this many to fill a task.
_KEYS_PER_TASK = 16
# Hash buckets per potential hot key, enough that colliding small keys rarely form a hot bucket.
_BUCKETS_PER_HOT_KEY = 64


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys so frequent in `df` that they must be sliced to avoid task skew.

    One pass counts rows per key hash bucket. The number of buckets is bounded regardless of the
    input. A small key that shares a bucket with a hot key is also treated as hot.
    """
    hot_key_limit = min(
        _KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS
    )
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_HOT_KEY * hot_key_limit))
    bucket_counts_df = df.select(bucket.alias("bucket")).rollup("bucket").count()
    top_counts = dict(bucket_counts_df.orderBy(desc("count")).take(hot_key_limit + 1))
    total_rows = top_counts.pop(None, 0)
    return bucket.isin(
        [
            bucket_id
            for bucket_id, count in top_counts.items()
            if count > total_rows / hot_key_limit
        ]
    )


def with_even_slices(
    df: DataFrame, column: str, like: DataFrame | None = None
) -> DataFrame:
    """Add `SLICE_COLUMN`, the ascending quantile bucket of a numeric column, with a few per core.

    Unlike hourly or daily buckets, these have about equal row counts even if the values are skewed.
    Boundaries come from one pass over `like`, a cheaper DataFrame with a similar distribution, or
    over `df` if `like` is omitted.
    """
    slice_count = _SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    probabilities = [i / slice_count for i in range(1, slice_count)]
    quantiles = (df if like is None else like).approxQuantile(
        column, probabilities, 0.25 / slice_count
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol=column, outputCol=SLICE_COLUMN).transform(
        df
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
    running: Mapping[str, Callable[[str], Column]] | None = None,
    peek: Sequence[str] | None = None,
) -> DataFrame:
    """Compute running aggregates and next-row values for each key in ascending `order`.

    `order` must be unique within a key, and `slice_by` must be non-decreasing along it. Each column
    in `running` is replaced by its cumulative aggregate; the function must be able to merge its own
    partial results, as `sum` can. With `peek`, the struct `next` holds the next row's `order` and
    `peek` columns, and is null on a key's last row.

    If there are no hot keys, pass None for `slice_by`. This skips slicing and the summary rows, and
    input that is already partitioned by key is not shuffled again.
    """
    running = running or {}
    lead_struct = None if peek is None else struct(*order, *peek)
    if slice_by is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        output_exprs = {
            name: agg_fn(name).over(key_window) for name, agg_fn in running.items()
        }
        if lead_struct is not None:
            output_exprs["next"] = lead(lead_struct).over(key_window)
        return df.withColumns(output_exprs)

    # Spark sorts fastest when the 8-byte prefix of the first sort column distinguishes most rows.
    sliced_df = df.withColumn(SLICE_COLUMN, slice_by).withColumn(
        "_hash", xxhash64(*keys, SLICE_COLUMN)
    )
    slice_keys = ["_hash", *keys, SLICE_COLUMN]

    # Prepend a seed row to each slice, with the earlier slices' totals and the next one's first row.
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    slice_window = Window.partitionBy(*slice_keys).orderBy("_is_row", *order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary_exprs = {name: agg_fn(name) for name, agg_fn in running.items()}
    seed_exprs = {
        name: lag(agg_expr.over(cross_slice_window)).over(cross_slice_window)
        for name, agg_expr in summary_exprs.items()
    }
    output_exprs = {
        name: agg_expr.over(running_window) for name, agg_expr in summary_exprs.items()
    }
    if lead_struct is not None:
        summary_exprs["next"] = F.min(lead_struct)
        seed_exprs["next"] = lead("next").over(cross_slice_window)
        output_exprs["next"] = coalesce(
            lead(lead_struct).over(slice_window), first("next").over(running_window)
        )

    seeds_df = group_totals(sliced_df, slice_keys, summary_exprs).withColumns(
        seed_exprs
    )
    return (
        sliced_df.withColumn("_is_row", lit(True))
        .unionByName(
            seeds_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(output_exprs)
        .filter("_is_row")
        .drop("_is_row", "_hash", SLICE_COLUMN)
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1, sorted by `order`, which must be unique.

    The slices are the partitions of a global sort. Their boundaries are sampled, so the sorted rows
    are materialized to ensure that counting and numbering use the same partitioning.
    """
    id_exprs = {
        SLICE_COLUMN: spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    numbered_df = materialize(df.orderBy(*order).withColumns(id_exprs))
    slice_stats_df = numbered_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.max(output_column).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(SLICE_COLUMN)) - col("last")
    offsets_df = slice_stats_df.select(SLICE_COLUMN, offset.alias("_shift"))
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    joined_df = numbered_df.join(broadcast(offsets_df), SLICE_COLUMN)
    return joined_df.withColumn(output_column, col(output_column) + col("_shift")).drop(
        SLICE_COLUMN, "_shift"
    )
