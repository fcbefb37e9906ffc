"""Micro-batch logging for the three hops, with derived throughput, backlog and latency metrics.

The layer tables do not store the broker's enqueue time. Bronze batches therefore log their enqueue
time range, downstream batches log which upstream batches they read, and the report traces that
lineage from gold back to the broker.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from queue import SimpleQueue

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    inline,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming.listener import (
    StreamingQueryListener,
    StreamingQueryProgress,
)

from farelake.functions.instants import DAY, SECOND, duration_micros, period_index
from farelake.medallion.layers import Layers
from farelake.operators.frames import create_small_df
from farelake.operators.ordered import scan_in_order
from farelake.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from farelake.storage.scratch import materialize
from farelake.storage.workspace import Workspace

PROGRESS_LOG_TABLE = "streaming_ops.HopProgress"

# `first_input` and `last_input` are a batch's input range: enqueue times in epoch microseconds for
# bronze, and upstream batch IDs for silver and gold.
LOG_SCHEMA = schema_of(
    hop=STRING,
    batch_id=BIGINT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    input_rows=BIGINT,
    first_input=BIGINT,
    last_input=BIGINT,
)

_OBSERVATION_NAME = "hop_input"
_DELIVERY_TIMEOUT_MILLIS = 600_000


def probe_input(hop: str, source: DataFrame) -> DataFrame:
    """Attach observed metrics for the progress log. Pass as `probe` to `run_medallion_pipeline`."""
    if hop == "bronze":
        position = unix_micros("enqueued_time")
    else:
        batch_id = regexp_extract(
            "_metadata.file_path", r"/load_id=[0-9a-f]+-(\d+)/", 1
        )
        position = batch_id.try_cast("bigint")
    return (
        source.withColumn("_position", position)
        .observe(
            _OBSERVATION_NAME,
            count("*").alias("input_rows"),
            F.min("_position").alias("first_input"),
            F.max("_position").alias("last_input"),
        )
        .drop("_position")
    )


class _ProgressListener(StreamingQueryListener):
    """Adds a log entry to an unbounded queue for each micro-batch that a hop completes."""

    def __init__(self, hops_by_query: Mapping[str, str], entries: SimpleQueue):
        self._hops, self._entries = hops_by_query, entries

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if (
            progress.name in self._hops
            and _OBSERVATION_NAME in progress.observedMetrics
        ):
            self._entries.put(_build_log_entry(self._hops[progress.name], progress))

    def onQueryStarted(self, event) -> None:
        """No-op: only progress events are logged."""

    def onQueryTerminated(self, event) -> None:
        """No-op: only progress events are logged."""


class ProgressLog:
    """A table that records the micro-batch progress of each hop."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.append_table(PROGRESS_LOG_TABLE, LOG_SCHEMA)
        self._entries: SimpleQueue = SimpleQueue()

    @contextmanager
    def recording(self, layers: Layers) -> Iterator[None]:
        """Record every micro-batch the hops complete within the context, and `flush` on exit."""
        spark = self.table.spark
        hops_by_query = {table.name: hop for hop, table in layers.tables().items()}
        listener = _ProgressListener(hops_by_query, self._entries)
        spark.streams.addListener(listener)
        try:
            yield
        finally:
            spark._jsc.sc().listenerBus().waitUntilEmpty(_DELIVERY_TIMEOUT_MILLIS)
            spark.streams.removeListener(listener)
            self.flush()

    def flush(self) -> None:
        """Append the entries queued since the last flush to the log table."""
        if entries := [self._entries.get() for _ in range(self._entries.qsize())]:
            self.table.insert(
                create_small_df(self.table.spark, entries, LOG_SCHEMA).hint("rebalance")
            )

    def report(self) -> DataFrame:
        """Return the result of `build_progress_report` for the entire log."""
        return build_progress_report(self.table.read())


def build_progress_report(log: DataFrame) -> DataFrame:
    """Return one row per logged batch, plus one with a null batch ID per hop with pending rows.

    `backlog_rows` counts rows committed upstream but unread when the batch started, including the
    batch's own input. Rows quarantined by bronze count until silver reads a later batch. Broker
    messages count only once bronze has read them. `broker_delay_seconds` is the latency from the
    enqueue time of the batch's oldest message to the end of the batch, and `transit_seconds` is
    measured from when bronze started processing that message. Both are null for bulk-inserted rows.
    """
    bronze = log.filter(col("hop") == "bronze").withColumns(
        {
            "oldest_enqueued": timestamp_micros("first_input"),
            "taken_up_at": col("started_at"),
            "ready_at": timestamp_micros("last_input"),
        }
    )
    silver = _with_upstream_lineage(log.filter(col("hop") == "silver"), bronze)
    gold = _with_upstream_lineage(log.filter(col("hop") == "gold"), silver)
    batches = materialize(bronze.unionByName(silver).unionByName(gold))
    unread = _get_unread_backlog(batches, "bronze", "silver").union(
        _get_unread_backlog(batches, "silver", "gold")
    )
    pending = unread.groupBy("hop").agg(F.sum("change").alias("backlog_rows"))
    pending = pending.filter("backlog_rows > 0").withColumn("input_rows", lit(0))
    return (
        _with_backlog(batches, unread)
        .unionByName(pending, allowMissingColumns=True)
        .select(
            "hop",
            "batch_id",
            "started_at",
            "finished_at",
            "input_rows",
            try_divide("input_rows", _seconds_since("started_at")).alias(
                "rows_per_second"
            ),
            "backlog_rows",
            _seconds_since("taken_up_at").alias("transit_seconds"),
            _seconds_since("oldest_enqueued").alias("broker_delay_seconds"),
        )
    )


def _build_log_entry(hop: str, progress: StreamingQueryProgress) -> tuple:
    started_at = datetime.fromisoformat(progress.timestamp)
    finished_at = started_at + timedelta(
        milliseconds=progress.durationMs["triggerExecution"]
    )
    return (
        hop,
        progress.batchId,
        started_at,
        finished_at,
        *progress.observedMetrics[_OBSERVATION_NAME],
    )


def _with_upstream_lineage(
    batches: DataFrame, upstream_batches: DataFrame
) -> DataFrame:
    """Add lineage timestamps to each batch from the upstream batches it read."""
    sources = upstream_batches.select(
        col("batch_id").alias("source"),
        struct("started_at", "finished_at", "oldest_enqueued", "taken_up_at").alias(
            "origin"
        ),
    )
    inputs = batches.withColumn(
        "read", explode_outer(sequence("first_input", "last_input"))
    )
    # Batch IDs restart after a rebuild, so use the latest match that started before this batch ended.
    started_before_end = col("origin.started_at") < col("finished_at")
    join_condition = (col("read") == col("source")) & started_before_end
    return (
        inputs.join(sources, join_condition, "left")
        .groupBy(*LOG_SCHEMA.names, "read")
        .agg(F.max("origin").alias("origin"))
        .groupBy(*LOG_SCHEMA.names)
        .agg(
            F.min("origin.oldest_enqueued").alias("oldest_enqueued"),
            F.min("origin.taken_up_at").alias("taken_up_at"),
            F.max("origin.finished_at").alias("ready_at"),
        )
    )


def _get_unread_backlog(batches: DataFrame, upstream_hop: str, hop: str) -> DataFrame:
    """Return a backlog increment for each `upstream_hop` batch that `hop` has not yet read."""
    high_water_mark = batches.filter(col("hop") == hop).agg(F.max("ready_at")).scalar()
    is_unread = coalesce(col("finished_at") > high_water_mark, lit(True))
    unread = batches.filter((col("hop") == upstream_hop) & is_unread)
    increments = unread.select(lit(hop), "finished_at", lit(False), "input_rows")
    return increments.toDF("hop", "at", "begins", "change")


def _with_backlog(batches: DataFrame, unread: DataFrame) -> DataFrame:
    """Add `backlog_rows`. A batch's rows count from when all are ready until the batch starts."""

    def build_event(event_time: Column, is_start: bool, delta: Column) -> Column:
        return struct(
            event_time.alias("at"), lit(is_start).alias("begins"), delta.alias("change")
        )

    input_rows = col("input_rows")
    ready_event = build_event(least("ready_at", "started_at"), False, input_rows)
    start_event = build_event(col("started_at"), True, -input_rows)
    events = batches.select("*", inline(array(ready_event, start_event)))
    events = events.unionByName(unread, allowMissingColumns=True)
    day = period_index("at", DAY)
    order_by = ["at", "begins", "batch_id"]
    running_totals = scan_in_order(
        events, ["hop"], order_by, day, running={"change": F.sum}
    )
    return running_totals.filter("begins").withColumn(
        "backlog_rows", col("change") + input_rows
    )


def _seconds_since(start_column: str) -> Column:
    return (unix_micros("finished_at") - unix_micros(start_column)) / duration_micros(
        SECOND
    )
