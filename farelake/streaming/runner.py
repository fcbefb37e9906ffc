"""Start streaming queries from the checkpoint associated with their target tables.

Spark replays a written but uncommitted batch with the same batch id, which tables use to
deduplicate writes. This only works while the table and checkpoint are consistent. Each table
therefore records its writer id, and the checkpoint is named after that id. A stream fails to start
if its checkpoint is missing or stale, or if a source table has been overwritten, so that it cannot
skip or duplicate rows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.storage.folders import Folder, unique_name
from farelake.storage.readers import TableConsumer, get_source_tables
from farelake.storage.rewrites import Rewrite
from farelake.storage.tables import Table, batch_label

EARLIEST, LATEST = "earliest", "latest"

# Sentinel writer id for a table that was loaded from an unknown range of source offsets.
UNKNOWN_POSITION = "unknown"

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"

# Default streaming configuration. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Unbounded state must not have to fit in the heap or be uploaded in full on every batch.
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A batch usually covers a single day, so skip the sort before a date-partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# On `file:` paths, the default checkpoint file manager spawns several shell commands per rename.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = threading.Lock()


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's target `tables`, source and checkpoint are no longer consistent."""

    def __init__(self, reason: str, tables: Sequence[Table]):
        super().__init__(reason)
        self.tables = tables


@dataclass(frozen=True)
class LiveResult:
    """A running streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the stream to terminate and return its result."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the stream. It resumes when restarted in the same workspace."""
        self.query.stop()


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    tables: Sequence[Table],
    checkpoint: str,
    mode: str = "append",
    every: str | None = None,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Start or resume a stream that passes each micro-batch and its label to `write_batch`.

    `tables` are the targets of `write_batch`; the first one identifies the stream. If `every` sets
    a trigger interval, such as "30 seconds", the stream runs until stopped. Otherwise it terminates
    after processing the available input. `start` is the initial position of a stateless stream,
    `earliest` or `latest`. On later runs, the checkpoint takes precedence.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")
    checkpoint_root = Folder(stream.sparkSession, checkpoint)
    writer_id = _get_validated_writer(tables, checkpoint_root)
    if writer_id is None:
        writer_id = _create_writer(stream, checkpoint_root, start)
    _register_with_sources(stream, tables, checkpoint_root, writer_id)
    for table in reversed(tables):
        if table.writer() != writer_id:
            table.assign_writer(writer_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.note_batch(batch_id)
        write_batch(batch_df, batch_label(writer_id, batch_id))

    return start_foreach_batch(
        stream,
        process_batch,
        checkpoint_root / writer_id,
        mode,
        every,
        name=tables[0].name,
    )


def skip_to_end(stream: DataFrame, table: Table, checkpoint: str) -> None:
    """Assign `table` a new checkpoint positioned at the latest offsets of `stream`."""
    table.require_idle()
    checkpoint_root = Folder(stream.sparkSession, checkpoint)
    writer_id = _create_writer(stream, checkpoint_root, LATEST)
    _register_with_sources(stream, [table], checkpoint_root, writer_id)
    table.assign_writer(writer_id)


def drain(
    stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame], None]
) -> str:
    """Pass all available input to `on_batch` and return a writer id that resumes after it."""
    writer_id = unique_name()
    folder = Folder(stream.sparkSession, checkpoint) / writer_id
    start_foreach_batch(
        stream, lambda batch_df, batch_id: on_batch(batch_df), folder.make()
    ).awaitTermination()
    return writer_id


def reset_stream(tables: Sequence[Table]) -> None:
    """Purge a stream's target tables and reset its progress, so that it reprocesses its source."""
    for table in tables:
        table.require_idle()
    for table in reversed(tables):
        table.purge()
        table.release_writer()


def start_foreach_batch(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    mode: str = "append",
    every: str | None = None,
    name: str | None = None,
    defaults: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query with the streaming defaults, independent of any table."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    settings = {**STREAM_DEFAULTS, **(defaults or {})}
    if checkpoint.absolute_uri().startswith("file:"):
        settings.update(MOUNTED_FOLDER_DEFAULTS)
    with _start_lock, _session_defaults(stream.sparkSession, settings):
        return writer.start(
            outputMode=mode, queryName=name, checkpointLocation=checkpoint.uri
        )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys, as a query copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_validated_writer(
    tables: Sequence[Table], checkpoint_root: Folder
) -> str | None:
    """Return the first table's writer id, after validating that its checkpoint is up to date."""
    table, writer_id = tables[0], tables[0].writer()
    if writer_id is None:
        return None
    checkpoint = checkpoint_root / writer_id
    last_planned = max(
        (int(name) for name in checkpoint / "offsets" if name.isdigit()), default=-1
    )
    last_started = table.last_batch()
    if writer_id == UNKNOWN_POSITION:
        reason = f"{table.name} was filled in bulk, so its stream does not know where to go on"
    elif not checkpoint.exists():
        reason = f"the checkpoint of {table.name} is not at {checkpoint.uri}"
    elif last_started is not None and last_started > last_planned:
        reason = f"{checkpoint.uri} is older than batch {last_started} of {table.name}"
    else:
        return writer_id
    raise CheckpointMismatch(reason, tables)


def _create_writer(stream: DataFrame, checkpoint_root: Folder, start: str) -> str:
    if start == LATEST:
        # Batches are lazy, so this advances the offsets past the backlog without reading any rows.
        return drain(stream, checkpoint_root.uri, lambda batch_df: None)
    writer_id = unique_name()
    (checkpoint_root / writer_id).make()
    return writer_id


def _register_with_sources(
    stream: DataFrame, tables: Sequence[Table], checkpoint_root: Folder, writer_id: str
) -> None:
    """Register the stream with its source tables. Raise if any was overwritten since it began."""
    name = tables[0].name
    checkpoint = (checkpoint_root / writer_id).absolute_uri()
    for index, source in get_source_tables(stream).items():
        rewrite = Rewrite(source)
        if rewrite.is_unfinished():
            raise RuntimeError(
                f"{source.uri} is being rewritten; if that broke off, run it again"
            )
        consumer = TableConsumer(
            name, tables[0].folder.uri, writer_id, checkpoint, index, rewrite.generation
        )
        if consumer.register(source) != rewrite.generation:
            reason = f"the rows of {source.uri} were replaced, and {name} would count them again"
            raise CheckpointMismatch(reason, tables)
