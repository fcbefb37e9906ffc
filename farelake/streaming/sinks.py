"""Streaming table sinks. Each resumes from its checkpoint and writes every batch exactly once.

See `start_stream` for the `every` and `start` parameters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.storage.appends import AppendTable
from farelake.storage.results import KeyedTable, SnapshotTable
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import EARLIEST, LiveResult, start_stream


def append_sink(
    stream: DataFrame,
    table: AppendTable,
    checkpoint: str,
    every: str | None = None,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Append each batch to `table`."""
    return start_stream(
        stream, table.append, [table], checkpoint, "append", every, start
    )


def complete_sink(
    stream: DataFrame, table: SnapshotTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite `table` with the full aggregation result after each batch."""
    return start_stream(stream, table.replace, [table], checkpoint, "complete", every)


def update_sink(
    stream: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the aggregate rows that changed in each batch."""
    return start_stream(stream, table.upsert, [table], checkpoint, "update", every)


def deduplicated_sink(
    stream: DataFrame, table: AppendTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the output of `deduplicate_stream` to `table`."""
    return start_stream(stream, table.append, [table], checkpoint, "update", every)


def start_append_stream(
    stream: DataFrame, workspace: Workspace, name: str, every: str | None = None
) -> LiveResult:
    """Start `append_sink` on a workspace table, creating the table if needed."""
    table = workspace.append_table(name, stream.schema)
    return LiveResult(
        append_sink(stream, table, workspace.checkpoint(table), every), table.read
    )


def start_complete_stream(
    stream: DataFrame, workspace: Workspace, name: str, every: str | None = None
) -> LiveResult:
    """Start `complete_sink` on a workspace table, creating the table if needed."""
    table = workspace.snapshot_table(name, stream.schema)
    return LiveResult(
        complete_sink(stream, table, workspace.checkpoint(table), every), table.read
    )


def start_update_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str],
    every: str | None = None,
) -> LiveResult:
    """Start `update_sink` on a workspace table, creating the table if needed."""
    table = workspace.keyed_table(name, stream.schema, keys)
    return LiveResult(
        update_sink(stream, table, workspace.checkpoint(table), every), table.read
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist `rows` for reuse. Lineage is kept, so executor loss is recoverable."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
