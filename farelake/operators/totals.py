"""Per-key aggregation. Map-side partial aggregation means skewed keys add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def group_totals(
    df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by `keys`, including null keys, and return one named column per measure.

    On a stream these are running totals: Spark checkpoints the state between micro-batches.
    There is no watermark, so state never expires and late rows are never dropped.
    """
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
