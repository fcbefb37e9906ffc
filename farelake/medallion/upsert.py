"""Vendor totals maintained by incremental upserts, for when overwriting all of gold is too slow.

The table is the only state, so it can be seeded with totals computed elsewhere. Sums are stored
unrounded, because rounding in every batch would accumulate error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from farelake.operators.totals import group_totals
from farelake.plans.layers import finalize_totals, gold_sums
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult, start_stream

MERGED_TOTALS_TABLE = "streaming_gold.TaxiMerged"


def merge_vendor_totals(
    history: DataFrame, trips: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Seed the totals from the silver rows in `history`, then upsert from a stream of silver rows.

    `history` is read only on the first start. `change_kind` indicates whether the stream inserted
    a vendor's row, updated it or left it untouched.
    """
    initial_totals = _aggregate_by_vendor(history, streamed=False)
    table = workspace.keyed_table(
        MERGED_TOTALS_TABLE, initial_totals.schema, ["vendor_id"]
    )
    if table.writer() is None:
        table.replace(initial_totals)

    def upsert_batch(batch: DataFrame, batch_label: str) -> None:
        table.accumulate(_aggregate_by_vendor(batch, streamed=True), batch_label)

    def read_totals() -> DataFrame:
        change_kind = (
            when(col("opening_trips") == 0, "inserted")
            .when(col("streamed_trips") == 0, "untouched")
            .otherwise("updated")
        )
        totals = finalize_totals(table.read()).withColumn("change_kind", change_kind)
        return totals.drop("opening_trips", "streamed_trips")

    query = start_stream(
        trips, upsert_batch, [table], workspace.checkpoint(table), every=every
    )
    return LiveResult(query, read_totals)


def _aggregate_by_vendor(silver: DataFrame, streamed: bool) -> DataFrame:
    counts = {
        "opening_trips": count_if(lit(not streamed)),
        "streamed_trips": count_if(lit(streamed)),
    }
    return group_totals(silver, ["vendor_id"], {**gold_sums(), **counts})
