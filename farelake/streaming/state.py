"""Stateful streaming operators that use partial aggregation to combine rows before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros

from farelake.operators.totals import group_totals


def running_totals(
    stream: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute all-time totals per key. State grows with key cardinality, not row count.

    The watermark is deliberately omitted: one cab with its clock set in the future would advance
    it, causing all subsequent valid rows to be dropped as late.
    """
    if not stream.isStreaming:
        raise ValueError("running totals need a stream; use group_totals for a batch")
    return group_totals(stream, keys, measures)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Requires `update` output mode.

    Rows with the same key must be exact duplicates.

    `dropDuplicates` would shuffle all duplicates of a row to one task, which a producer stuck in a
    retry loop can overload. Aggregation combines them map-side instead. The state tracks each key's
    earliest and latest batch timestamps, which are equal only in its first batch. Batch timestamps
    are checkpointed with the offsets, so replays are deterministic.
    """
    # Duplicates also match on string columns. Grouping by these avoids a sort-based aggregation.
    keys = [name for name, dtype in stream.dtypes if name in keys or dtype == "string"]
    measures = {
        "_first_batch": F.min("_batch_time"),
        "_last_batch": F.max("_batch_time"),
        **{name: F.min(name) for name in stream.columns if name not in keys},
    }
    timestamped_df = stream.withColumn("_batch_time", unix_micros(current_timestamp()))
    aggregated_df = running_totals(timestamped_df, keys, measures)
    return aggregated_df.filter(col("_first_batch") == col("_last_batch")).select(
        *stream.columns
    )
