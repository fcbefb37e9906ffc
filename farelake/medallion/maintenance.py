"""Maintenance of the layer tables. Each operation is safe to rerun and lets the pipeline resume.

Operations that rewrite silver also reset gold's checkpoint, because the old one would treat the
rewritten rows as new. Gold then reflects only silver's current rows, excluding expired or purged
ones. Stop the pipeline before such an operation. Any other stream that reads silver is rejected
until it restarts from a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelake import schemas
from farelake.functions.instants import utc_date
from farelake.functions.measures import finite_or_null
from farelake.medallion.hops import catch_up_gold, catch_up_silver
from farelake.medallion.inspection import reconcile_by_day
from farelake.medallion.layers import Layers
from farelake.operators.columns import conform_schema
from farelake.operators.frames import create_small_df
from farelake.plans.layers import (
    bronze_trips,
    combine_gold_totals,
    gold_vendor_totals,
    bronze_to_silver,
    with_ingestion_timestamp,
)
from farelake.sources.feeds import require_columns
from farelake.storage.appends import TARGET_FILE_BYTES
from farelake.storage.daily import DatePartitionedTable
from farelake.storage.folders import unique_name
from farelake.storage.scratch import scratch_space
from farelake.streaming.runner import (
    UNKNOWN_POSITION,
    CheckpointMismatch,
    drain,
    skip_to_end,
    reset_stream,
)

# Deduplication key: silver rows that match on these columns are the same trip.
TRIP_COLUMNS = tuple(name for name in schemas.SILVER.names if name != "ingestion_Date")


def backfill(layers: Layers, messages: DataFrame) -> None:
    """Overwrite all three layers from retained messages, using enqueue time as ingestion time.

    If `messages` is the source stream, the pipeline resumes exactly where the backfill ends. A
    batch DataFrame has no offsets, so bronze ingestion is then blocked until
    `reset_bronze_to_latest` is called.
    """
    require_columns(messages, "enqueued_time")
    _prepare_for_rewrite(layers)
    bronze = layers.bronze
    silver = layers.silver
    workspace = layers.workspace
    parsed = bronze_trips(messages, bronze.schema.names, ["enqueued_time"])
    with scratch_space(workspace.spark) as materialize:
        if messages.isStreaming:
            batches = [create_small_df(workspace.spark, [], parsed.schema)]
            checkpoint = workspace.checkpoint(bronze)
            writer = drain(
                parsed, checkpoint, lambda batch: batches.append(materialize(batch))
            )
        else:
            batches, writer = [materialize(parsed)], UNKNOWN_POSITION
        trips = reduce(DataFrame.union, batches)
        # If the backfill fails from here on, the pipeline is blocked until it is rerun.
        bronze.assign_writer(UNKNOWN_POSITION)
        _purge_carried_totals(layers)
        bronze.replace(trips)
        silver.replace(bronze_to_silver(trips, clock=col("enqueued_time")))
    skip_to_end(bronze.stream(), silver, workspace.checkpoint(silver))
    rebuild_gold(layers)
    bronze.assign_writer(writer)


def reset(layers: Layers) -> None:
    """Truncate all layers and the quarantine, and reset their streams to reprocess the feed."""
    _prepare_for_rewrite(layers)
    for table in (layers.silver, layers.bronze):
        table.replace(table.read().limit(0))
    _purge_carried_totals(layers)
    tables = list(layers.tables().values())
    if layers.workspace.has_table(layers.names.quarantine):
        tables.append(layers.quarantine)
    reset_stream(tables)


def compact(layers: Layers, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small bronze and silver loads already consumed downstream. Safe while streaming."""
    for table in (layers.bronze, layers.silver):
        table.compact(file_bytes)
    if layers.workspace.has_table(layers.names.quarantine):
        layers.quarantine.compact(file_bytes)


def erase_vendors(layers: Layers, vendor_ids: Collection[str]) -> None:
    """Delete the given vendors' rows from all three layers. Their totals restart from zero.

    Gold's streaming state includes their totals, so it is rebuilt from silver. For other vendors,
    the contribution of expired rows is carried over, to the cent. The old checkpoint, the
    quarantine and the outputs of other downstream streams are not modified.
    """
    if isinstance(vendor_ids, str):
        raise TypeError("pass a collection of vendor ids, not a single text")
    _prepare_for_rewrite(layers)
    catch_up_gold(layers)
    # Subtract silver's rows, as they will be re-aggregated. Non-finite totals need no adjustment.
    total_columns = [name for name in schemas.GOLD.names if name.startswith("Total")]
    adjustments = gold_vendor_totals(layers.silver.read())
    adjustments = adjustments.withColumns(
        {name: -finite_or_null(name) for name in total_columns}
    )
    is_erased = coalesce(col("vendor_id").isin(*vendor_ids), lit(False))
    layers.carried.replace(
        combine_gold_totals(layers.gold.read(), adjustments).filter(~is_erased)
    )
    layers.bronze.delete_where(col("vendorID").isin(*vendor_ids))
    layers.silver.delete_where(is_erased)
    layers.gold.release_writer()
    catch_up_gold(layers)
    if layers.gold.last_batch() is None:
        layers.gold.replace(layers.carried.read())
    for table in (layers.gold, layers.carried):
        table.drop_outdated()


def reset_bronze_to_latest(layers: Layers, messages: DataFrame) -> None:
    """Move the bronze stream to the latest offset, keeping all rows, e.g. after checkpoint loss.

    Bronze does not store source offsets, so any unread messages are skipped. If the feed still
    retains every message, `reset` avoids this data loss.
    """
    skip_to_end(messages, layers.bronze, layers.workspace.checkpoint(layers.bronze))


def recover_silver(layers: Layers, force: bool = False) -> bool:
    """Catch silver up, or rebuild it from bronze if its checkpoint is lost. Return True if rebuilt.

    Rows have no primary key to show which bronze rows are already in silver, so recovery requires
    a full rebuild.
    """
    try:
        catch_up_silver(layers)
    except CheckpointMismatch:
        rebuild_silver(layers, force)
        return True
    return False


def rebuild_silver(layers: Layers, force: bool = False) -> None:
    """Truncate silver and reprocess all of bronze with a new checkpoint.

    Unless `force` is set, raise RuntimeError if silver has more rows than bronze for any pickup
    day, since those rows would be lost. This happens after an archive merge or a bronze expiry.
    """
    layers.silver.finish_rewrite()
    if not force:
        daily_counts = reconcile_by_day(layers.bronze.read(), layers.silver.read())
        if mismatch := daily_counts.filter(
            col("silver_rows") > col("bronze_rows")
        ).first():
            raise RuntimeError(
                f"bronze cannot restore silver's rows of {mismatch.pickup_day}"
            )
    layers.silver.require_idle()
    _purge_carried_totals(layers)
    layers.silver.replace(layers.silver.read().limit(0))
    layers.silver.release_writer()
    catch_up_silver(layers)


def recover_gold(layers: Layers) -> bool:
    """Catch gold up, or rebuild it from silver if its checkpoint is lost. Return True if rebuilt."""
    try:
        catch_up_gold(layers)
    except CheckpointMismatch:
        rebuild_gold(layers)
        return True
    return False


def rebuild_gold(layers: Layers) -> None:
    """Recompute gold's running totals from silver's current rows."""
    _purge_carried_totals(layers)
    catch_up_gold(layers)
    if layers.gold.last_batch() is None:
        # An empty silver table triggers no micro-batch to overwrite the stale totals.
        layers.gold.purge()


def widen_bronze(layers: Layers) -> None:
    """Add all trip fields to bronze. They are populated after a restart and null in old rows."""
    layers.bronze.widen(schemas.TRIP)


def find_missing_trips(silver: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct trips in `candidates` that are not in `silver`.

    A single aggregation over the union replaces a distinct and an anti join. It is null-safe and
    NaN-safe, and collapses duplicates, such as the many all-null rows, before the shuffle.
    """
    existing = silver.select(*TRIP_COLUMNS, lit(True).alias("held"))
    incoming = candidates.select(*TRIP_COLUMNS, lit(False).alias("held"))
    trips = (
        existing.union(incoming).groupBy(*TRIP_COLUMNS).agg(F.max("held").alias("held"))
    )
    return trips.filter(~col("held")).drop("held")


def merge_archive(
    layers: Layers, archive: DataFrame, ingestion_time: Column | None = None
) -> str:
    """Insert the archived trips that are missing from silver and return their load ID."""
    missing = find_missing_trips(layers.silver.read(), bronze_to_silver(archive))
    load_id = f"archive-{unique_name()}"
    layers.silver.append(with_ingestion_timestamp(missing, ingestion_time), load_id)
    return load_id


def deduplicate_trips(silver: DataFrame) -> DataFrame:
    """Return one row per trip, with its earliest ingestion timestamp."""
    return silver.groupBy(*TRIP_COLUMNS).agg(
        F.min("ingestion_Date").alias("ingestion_Date")
    )


def deduplicate_and_restate(layers: Layers) -> None:
    """Deduplicate silver and recompute gold's running totals from the result."""
    layers.silver.require_idle()
    layers.silver.require_unfollowed()
    layers.silver.finish_rewrite()
    _purge_carried_totals(layers)
    layers.silver.replace(deduplicate_trips(layers.silver.read()))
    rebuild_gold(layers)


def compact_by_pickup_day(silver: DataFrame, table: DatePartitionedTable) -> None:
    """Overwrite `table` with silver's rows, compacted into a few files per pickup-day partition."""
    conformed = conform_schema(silver, schemas.SILVER)
    table.replace(conformed.withColumn(table.day_column, utc_date("pickup_Datetime")))


def _prepare_for_rewrite(layers: Layers) -> None:
    layers.require_idle()
    for table in (layers.bronze, layers.silver):
        table.require_unfollowed()
        table.finish_rewrite()


def _purge_carried_totals(layers: Layers) -> None:
    layers.gold.release_writer()
    if layers.workspace.has_table(layers.names.carried):
        layers.carried.purge()
