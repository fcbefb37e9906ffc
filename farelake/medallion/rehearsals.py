"""Dry runs of layer table operations, using real data in a temporary workspace.

Use them to preview a restart, purge, recovery, merge or cleanup before applying it to production
tables. All results are read from the tables that the dry run wrote.
The time of each step is a parameter; choose values within your data's time range.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelake.functions.instants import HOUR, epoch_millis, utc_datetime
from farelake.functions.measures import round_total, sum_measure
from farelake.medallion import maintenance
from farelake.medallion.hops import (
    catch_up_gold,
    catch_up_silver,
    run_medallion_pipeline,
    start_bronze,
)
from farelake.medallion.inspection import (
    union_layers,
    join_gold_with_counts,
    count_rows_by_layer,
    reconcile_by_day,
    count_rows_by_vendor,
    count_layer_rows_by_vendor,
)
from farelake.medallion.layers import Layers, set_up_layers
from farelake.medallion.progress import ProgressLog, probe_input
from farelake.operators.columns import lowercase_columns
from farelake.operators.frames import create_small_df
from farelake.operators.joins import join_null_safe
from farelake.operators.totals import group_totals
from farelake.plans.layers import TOTAL_AMOUNT_COLUMN, gold_vendor_totals
from farelake.schemas import BIGINT, INT, STRING, TRIP_FIELDS, schema_of
from farelake.sources.datasets import read_dataset, stream_dataset
from farelake.sources.feeds import read_message_stream
from farelake.storage.appends import LOAD_DAY_COLUMN, read_table_stream
from farelake.storage.folders import Folder
from farelake.storage.scratch import materialize, new_scratch_path
from farelake.storage.tables import LOAD_ID_COLUMN
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LATEST
from farelake.streaming.sinks import start_append_stream

DEFAULT_CUTOFF = utc_datetime(2024, 4, 4)

_FAST_TRIGGER_INTERVAL = "0.1 seconds"

COLUMN_LISTING_SCHEMA = schema_of(
    layer=STRING,
    ordinal=INT,
    column_name=STRING,
    data_type=STRING,
    rows_before=BIGINT,
    rows_after=BIGINT,
)


class FeedReplay:
    """Replays retained messages as a streaming source, one enqueue time range at a time."""

    def __init__(self, messages: DataFrame):
        self.messages = messages
        self.spark = messages.sparkSession
        self.folder = Folder(self.spark, new_scratch_path(self.spark)).make()
        self._delivered_until: datetime | None = None

    def deliver(self, until: datetime | None = None) -> None:
        """Publish the remaining messages enqueued before `until`, or all of them if it is None."""
        batch = self.messages
        if self._delivered_until:
            batch = batch.filter(col("enqueued_time") >= self._delivered_until)
        if until:
            batch = batch.filter(col("enqueued_time") < until)
        batch.write.parquet(self.folder.uri, mode="append")
        self._delivered_until = until

    def stream(self) -> DataFrame:
        """Return a new streaming DataFrame over the replayed feed."""
        return read_message_stream(self.spark, "parquet", {"path": self.folder.uri})


def setup_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun setup on populated layers, then purge them; list columns and before/after row counts."""
    layers = set_up_layers(_create_populated_layers(spark, data_dir).workspace)
    rows_before = count_rows_by_layer(layers)
    layers.purge()
    rows_after = count_rows_by_layer(layers)
    columns = [
        (
            layer,
            ordinal,
            field.name,
            field.dataType.simpleString(),
            rows_before[layer],
            rows_after[layer],
        )
        for layer, table in layers.tables().items()
        for ordinal, field in enumerate(table.read().schema, start=1)
    ]
    return create_small_df(spark, columns, COLUMN_LISTING_SCHEMA)


def inspect_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the three layers and read all their rows back by table name."""
    return union_layers(_create_populated_layers(spark, data_dir))


def medallion_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Restart the pipeline without and then with new messages to show exactly-once processing."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    workspace = Workspace.scratch(spark)
    feed.deliver(until=stop_at)
    run_medallion_pipeline(feed.stream(), workspace)
    layers = run_medallion_pipeline(feed.stream(), workspace).layers
    counts_at_stop = materialize(
        count_rows_by_vendor(layers.silver.read(), "vendor_id", "rows_at_stop")
    )
    feed.deliver()
    run_medallion_pipeline(feed.stream(), workspace)
    return join_gold_with_counts(
        layers, counts_at_stop, *count_layer_rows_by_vendor(layers)
    )


def medallion_purge_and_continue(
    spark: SparkSession, data_dir: str, purge_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Purge all layers mid-stream and resume; gold's totals are restored, purged rows are not."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    workspace = Workspace.scratch(spark)
    feed.deliver(until=purge_at)
    layers = run_medallion_pipeline(feed.stream(), workspace).layers
    layers.purge()
    feed.deliver()
    run_medallion_pipeline(feed.stream(), workspace)
    return join_gold_with_counts(layers, *count_layer_rows_by_vendor(layers))


def ingest_from_start_position(
    spark: SparkSession,
    data_dir: str,
    start: str = LATEST,
    first_start_at: datetime = utc_datetime(2024, 4, 3),
    stop_at: datetime = utc_datetime(2024, 4, 6),
) -> DataFrame:
    """Ingest into bronze from `start` (default: latest); only the first run skips the backlog."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    layers = Layers(Workspace.scratch(spark))
    for until in (first_start_at, stop_at, None):
        feed.deliver(until)
        start_bronze(feed.stream(), layers, start=start).awaitTermination()
    return lowercase_columns(layers.bronze.read())


def widen_bronze_schema(
    spark: SparkSession, data_dir: str, widen_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Evolve bronze's schema to all 21 trip fields mid-stream, without a replay; return bronze."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    layers = Layers(Workspace.scratch(spark))
    feed.deliver(until=widen_at)
    start_bronze(feed.stream(), layers).awaitTermination()
    maintenance.widen_bronze(layers)
    feed.deliver()
    start_bronze(feed.stream(), layers).awaitTermination()
    return lowercase_columns(layers.bronze.read().select(*TRIP_FIELDS))


def catch_up_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring gold up to date when the feed, bronze and silver each have unprocessed rows."""
    layers = Layers(Workspace.scratch(spark))
    layers.bronze.insert(read_dataset(spark, data_dir, "bronze_taxi"))
    layers.silver.insert(read_dataset(spark, data_dir, "silver_taxi"))
    run_medallion_pipeline(
        stream_dataset(spark, data_dir, "trip_messages"), layers.workspace
    )
    return join_gold_with_counts(layers, *count_layer_rows_by_vendor(layers))


def replay_after_checkpoint_loss(
    spark: SparkSession, data_dir: str, lost_at: datetime = utc_datetime(2024, 3, 25)
) -> DataFrame:
    """Recover the silver stream from checkpoint loss and reconcile silver with bronze."""
    trips = read_dataset(spark, data_dir, "bronze_taxi")
    is_before_loss = coalesce(
        col("tpeppickupdatetime") < epoch_millis(lost_at), lit(False)
    )
    layers = Layers(Workspace.scratch(spark))
    layers.bronze.insert(trips.filter(is_before_loss))
    catch_up_silver(layers)
    # Simulate checkpoint loss by using the same tables with an empty checkpoint directory.
    layers = Layers(replace(layers.workspace, checkpoints=new_scratch_path(spark)))
    layers.bronze.insert(trips.filter(~is_before_loss))
    maintenance.recover_silver(layers)
    return reconcile_by_day(layers.bronze.read(), layers.silver.read())


def merge_archive_into_silver(
    spark: SparkSession,
    data_dir: str,
    ingestion_time: datetime = utc_datetime(2024, 4, 15),
) -> DataFrame:
    """Insert the archived trips missing from silver and return silver with those rows flagged."""
    layers = Layers(Workspace.scratch(spark))
    layers.silver.insert(read_dataset(spark, data_dir, "silver_taxi"))
    archive = read_dataset(spark, data_dir, "trip_archive")
    load_id = maintenance.merge_archive(layers, archive, lit(ingestion_time))
    silver = layers.silver.read_with_load().withColumn(
        "inserted", col(LOAD_ID_COLUMN) == load_id
    )
    return lowercase_columns(silver.drop(LOAD_ID_COLUMN, LOAD_DAY_COLUMN))


def restate_gold_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver, rebuild gold, and report each vendor's overcount."""
    layers = Layers(Workspace.scratch(spark))
    layers.silver.insert(read_dataset(spark, data_dir, "silver_taxi"))
    measures = {
        "rows_before": F.count("*"),
        "amount_before": round_total(sum_measure(TOTAL_AMOUNT_COLUMN)),
    }
    totals_before = materialize(
        group_totals(layers.silver.read(), ["vendor_id"], measures)
    )
    maintenance.deduplicate_and_restate(layers)
    counts_after = count_rows_by_vendor(layers.silver.read(), "vendor_id", "rows_after")
    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    overcount = join_null_safe(totals_before, counts_after, ["vendor_id"])
    gold = lowercase_columns(layers.gold.read())
    return join_null_safe(gold, overcount, ["vendor_id"]).select(
        *gold.columns, rows_removed, "amount_before"
    )


def expire_old_silver_rows(
    spark: SparkSession,
    data_dir: str,
    retention_cutoff: date = date(2024, 2, 15),
    expire_at: datetime = utc_datetime(2024, 3, 1),
) -> DataFrame:
    """Expire old silver rows between two gold batches; gold keeps its all-time totals."""
    silver = read_dataset(spark, data_dir, "silver_taxi")
    layers = Layers(Workspace.scratch(spark))
    layers.silver.insert(silver.filter(col("ingestion_date") < expire_at))
    catch_up_gold(layers)
    layers.silver.expire(before=retention_cutoff)
    layers.silver.insert(silver.filter(col("ingestion_date") >= expire_at))
    catch_up_gold(layers)
    measures = {"rows_kept": F.count("*"), "oldest_kept": F.min("ingestion_date")}
    return join_gold_with_counts(
        layers, group_totals(layers.silver.read(), ["vendor_id"], measures)
    )


def hand_over_backfill_to_streams(
    spark: SparkSession,
    data_dir: str,
    cutover_at: datetime = DEFAULT_CUTOFF,
    retention_cutoff: date = date(2024, 4, 3),
) -> DataFrame:
    """Backfill the layers, expire old silver rows, and cut over to streaming."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    layers = Layers(Workspace.scratch(spark))
    feed.deliver(until=cutover_at)
    maintenance.backfill(layers, feed.stream())
    layers.silver.expire(before=retention_cutoff)
    feed.deliver()
    run_medallion_pipeline(feed.stream(), layers.workspace)
    return join_gold_with_counts(layers, *count_layer_rows_by_vendor(layers))


def compact_live_layers(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = utc_datetime(2024, 4, 1, 12),
    interval_hours: int = 12,
    num_loads: int = 15,
) -> DataFrame:
    """Stream many small loads, compacting midway (with one load unconsumed) and at the end."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    layers = set_up_layers(Workspace.scratch(spark))
    cutoffs = [
        *(first_cutoff + i * interval_hours * HOUR for i in range(num_loads - 1)),
        None,
    ]

    def process_loads(load_cutoffs: list[datetime | None]) -> None:
        pipeline = run_medallion_pipeline(
            feed.stream(), layers.workspace, every=_FAST_TRIGGER_INTERVAL
        )
        try:
            pipeline.catch_up()
            for until in load_cutoffs:
                feed.deliver(until)
                pipeline.catch_up()
        finally:
            pipeline.stop()

    def count_data_files() -> int:
        return layers.bronze.files().union(layers.silver.files()).count()

    process_loads(cutoffs[: num_loads // 2])
    feed.deliver(cutoffs[num_loads // 2])
    start_bronze(feed.stream(), layers).awaitTermination()
    maintenance.compact(layers)
    process_loads(cutoffs[num_loads // 2 + 1 :])
    file_counts = {"files_before": count_data_files()}
    maintenance.compact(layers)
    file_counts["files_after"] = count_data_files()
    run_medallion_pipeline(feed.stream(), layers.workspace)
    report = join_gold_with_counts(layers, *count_layer_rows_by_vendor(layers))
    return report.withColumns(
        {name: lit(count).cast("bigint") for name, count in file_counts.items()}
    )


def erase_vendors_from_layers(
    spark: SparkSession,
    data_dir: str,
    vendor_ids: Collection[str] = ("17", "KQX"),
    erase_at: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Erase the given vendors from all layers mid-stream, so only their later trips are counted."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    workspace = Workspace.scratch(spark)
    feed.deliver(until=erase_at)
    layers = run_medallion_pipeline(feed.stream(), workspace).layers
    maintenance.erase_vendors(layers, vendor_ids)
    feed.deliver()
    run_medallion_pipeline(feed.stream(), workspace)
    return join_gold_with_counts(layers, *count_layer_rows_by_vendor(layers))


def subscribe_to_table_by_name(
    spark: SparkSession,
    data_dir: str,
    retention_cutoff: date = date(2024, 2, 15),
    expire_at: datetime = utc_datetime(2024, 3, 1),
) -> DataFrame:
    """Stream silver by table name to two consumers, one started before an expiry and one after."""
    silver = read_dataset(spark, data_dir, "silver_taxi")
    layers = Layers(Workspace.scratch(spark))

    def run_consumer(consumer: str) -> DataFrame:
        stream = read_table_stream(spark, layers.silver.name)
        output = start_append_stream(
            stream, layers.workspace, f"consumers.{consumer}"
        ).finish()
        return output.select(lit(consumer).alias("consumer"), "*")

    layers.silver.insert(silver.filter(col("ingestion_date") < expire_at))
    run_consumer("early")
    layers.silver.expire(before=retention_cutoff)
    layers.silver.insert(silver.filter(col("ingestion_date") >= expire_at))
    return lowercase_columns(run_consumer("early").union(run_consumer("late")))


def stream_hop_progress(
    spark: SparkSession, data_dir: str, pause_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the hops concurrently as messages arrive; report throughput, backlog and latency."""
    feed = FeedReplay(read_dataset(spark, data_dir, "trip_messages"))
    workspace = Workspace.scratch(spark)
    log = ProgressLog(workspace)
    with log.recording(Layers(workspace)):
        pipeline = run_medallion_pipeline(
            feed.stream(), workspace, every=_FAST_TRIGGER_INTERVAL, probe=probe_input
        )
        try:
            for until in (pause_at, None):
                feed.deliver(until)
            pipeline.catch_up()
        finally:
            pipeline.stop()
    return log.report()


def _create_populated_layers(spark: SparkSession, data_dir: str) -> Layers:
    layers = set_up_layers(Workspace.scratch(spark))
    silver = read_dataset(spark, data_dir, "silver_taxi")
    layers.bronze.insert(read_dataset(spark, data_dir, "bronze_taxi"))
    layers.silver.insert(silver)
    layers.gold.replace(gold_vendor_totals(silver))
    return layers
