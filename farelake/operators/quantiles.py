"""Exact per-key quantiles without a full sort or collecting a key's values in a single task.

Spark's `percentile` does the latter. Here, the first pass builds a log-scale histogram per key to
find the bucket containing each target rank. The second pass sorts only those buckets. A bucket
that is still too large for one task is first refined with additional histogram passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    when,
)

from farelake.functions.measures import finite_or_null
from farelake.operators.joins import LookupTable
from farelake.operators.totals import group_totals
from farelake.storage.scratch import materialize

SORT_LIMIT = 200_000

# Each bucket is about 3% wider than the previous one, so fewer than 46,000 cover all doubles.
_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_REFINEMENT = 8192


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return one row per key with the optional `sums` and the named quantiles of `value`.

    Uses the nearest-rank method: quantile p of n values is the value at ascending rank ceil(p * n).
    Only finite values are included; a key with none gets null quantiles. `sums` must be additive
    aggregates and need no extra pass. `df` is scanned at least twice, so it should be materialized
    or cheap to recompute.
    """
    sums = sums or {}
    signed_log = signum("value") * log1p(F.abs("value"))
    bucketed_df = df.withColumn("value", finite_or_null(value)).withColumn(
        "band", floor(signed_log * _BUCKETS_PER_LOG_UNIT)
    )
    # A search range locates a key's quantile at rank `place` of the `size` values in [low, high].
    ranges_df = materialize(_init_search_ranges(bucketed_df, keys, quantiles, sums))
    rank, size, low, high = map(col, ("place", "size", "low", "high"))
    is_resolved = (rank <= 1) | (rank == size) | (low == high)
    needs_refinement = ~is_resolved & (size > sort_limit)
    while not ranges_df.filter(needs_refinement).isEmpty():
        refined_df = _refine_search_ranges(
            bucketed_df, keys, ranges_df.filter(needs_refinement)
        )
        ranges_df = materialize(
            ranges_df.filter(~needs_refinement).unionByName(refined_df)
        )

    resolved_value = when(rank == size, high).otherwise(low)
    resolved_df = ranges_df.filter(is_resolved).withColumns(
        {"value": resolved_value, "copies": size}
    )
    candidates_df = _values_in_range(
        bucketed_df, keys, ranges_df.filter(~is_resolved)
    ).unionByName(resolved_df)
    value_window = Window.partitionBy(*keys, "quantile").orderBy("value")
    ranked_df = candidates_df.repartition(*keys).withColumn(
        "reach", F.sum("copies").over(value_window)
    )
    rank_reached = col("reach") >= rank
    quantile_aggs = {
        name: F.min(when(rank_reached & (col("quantile") == index), col("value")))
        for index, name in enumerate(quantiles)
    }
    return group_totals(
        ranked_df, keys, {**{name: F.max(name) for name in sums}, **quantile_aggs}
    )


def _init_search_ranges(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column],
) -> DataFrame:
    range_aggs = {"size": count("value"), "low": F.min("value"), "high": F.max("value")}
    cumulative_window = Window.partitionBy(*keys).orderBy("band")
    key_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = group_totals(
        bucketed_df, [*keys, "band"], {**range_aggs, **sums}
    ).withColumns(
        {
            "before": F.sum("size").over(cumulative_window) - col("size"),
            "total": F.sum("size").over(key_window),
            **{name: F.sum(name).over(key_window) for name in sums},
        }
    )
    ranks = array(
        *(_quantile_rank(p, col("total")) - col("before") for p in quantiles.values())
    )
    return (
        histogram_df.select("*", posexplode(ranks).alias("quantile", "place"))
        .filter(col("place").between(1, col("size")) | (col("total") == 0))
        .drop("before", "total")
    )


def _refine_search_ranges(
    bucketed_df: DataFrame, keys: Sequence[str], ranges_df: DataFrame
) -> DataFrame:
    """Split each range into equal-width buckets and keep the one containing the target rank."""
    normalized_value = (col("value") - col("low")) / (col("high") - col("low"))
    range_aggs = {
        "size": F.sum("copies"),
        "low": F.min("value"),
        "high": F.max("value"),
    }
    group_keys = [name for name in ranges_df.columns if name not in range_aggs]
    histogram_df = group_totals(
        _values_in_range(bucketed_df, keys, ranges_df),
        [*group_keys, floor(normalized_value * _BUCKETS_PER_REFINEMENT).alias("part")],
        range_aggs,
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "quantile").orderBy("part")
    )
    return (
        histogram_df.withColumn(
            "place", col("place") - (cumulative_count - col("size"))
        )
        .filter(col("place").between(1, col("size")))
        .drop("part")
    )


def _values_in_range(
    bucketed_df: DataFrame, keys: Sequence[str], ranges_df: DataFrame
) -> DataFrame:
    """Join each search range to every `value` within it, weighted by the row count `copies`."""
    lookup = LookupTable(ranges_df, [*keys, "band"], weight="size")
    values_df = bucketed_df.select(*keys, "band", "value", lit(1).alias("copies"))
    if not lookup.is_small:
        values_df = group_totals(
            values_df, [*keys, "band", "value"], {"copies": count("*")}
        )
    joined_df = lookup.join(values_df, "inner", spread_by="value")
    return joined_df.filter(col("value").between(col("low"), col("high")))


def _quantile_rank(quantile: float, total: Column) -> Column:
    """Compute ceil(quantile * total) with integers; with doubles, 0.07 * 100 would give rank 8."""
    if not 0 < quantile <= 1:
        raise ValueError(f"a quantile lies above 0 and at most at 1, not at {quantile}")
    fraction = Fraction(quantile).limit_denominator(100_000)
    scaled = total * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
