"""Preview a stream's rows without affecting its jobs, tables or checkpoints."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.operators.frames import create_small_df
from farelake.storage.folders import Folder
from farelake.storage.scratch import new_scratch_path
from farelake.streaming.runner import start_foreach_batch

_POLL_SECONDS = 0.05


def preview_stream(
    stream: DataFrame, mode: str = "append", limit: int = 100
) -> DataFrame:
    """Return up to `limit` of the rows currently available in a stream.

    Use `append` for unaggregated rows: the preview stops as soon as it reaches the limit. Use
    `complete` for an aggregation, which must process all available input to be correct.
    """
    if mode not in ("append", "complete"):
        raise ValueError(f"mode must be 'append' or 'complete', not {mode!r}")
    spark = stream.sparkSession
    collected: list[pa.Table] = []

    def get_remaining_limit() -> int:
        return limit - sum(map(len, collected))

    def collect_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            # Sorting evaluates every partition, which the aggregation needs to commit its state.
            collected[:] = [
                batch_df.orderBy(batch_df.columns[0]).limit(limit).toArrow()
            ]
        elif get_remaining_limit():
            # A single task scans partitions sequentially and stops at the limit, skipping the rest.
            collected.append(
                batch_df.coalesce(1).limit(get_remaining_limit()).toArrow()
            )

    query = start_foreach_batch(
        stream, collect_batch, Folder(spark, new_scratch_path(spark)), mode
    )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if mode == "append" and not get_remaining_limit() and query.lastProgress:
                break
    finally:
        query.stop()
    if not collected:
        return create_small_df(spark, [], stream.schema)
    return spark.createDataFrame(pa.concat_tables(collected), stream.schema)
