"""The three streaming hops: feed to bronze, bronze to silver and silver to gold.

The queries share only the tables, and each has its own checkpoint, so they can be started, stopped
and scaled independently. See `streaming.runner.start_stream` for `every` and `start`.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.medallion.layers import LayerNames, Layers, set_up_layers
from farelake.plans.layers import (
    bronze_trips,
    combine_gold_totals,
    gold_vendor_totals,
    bronze_to_silver,
)
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import EARLIEST, start_stream
from farelake.streaming.sinks import append_sink, complete_sink

_POLL_SECONDS = 0.2


def start_bronze(
    messages: DataFrame, layers: Layers, every: str | None = None, start: str = EARLIEST
) -> StreamingQuery:
    """Append a stream of messages to bronze, parsing the fields in the table's schema."""
    table = layers.bronze
    trips = bronze_trips(messages, table.schema.names)
    return append_sink(trips, table, layers.workspace.checkpoint(table), every, start)


def start_silver(
    bronze: DataFrame,
    layers: Layers,
    every: str | None = None,
    clock: Column | None = None,
) -> StreamingQuery:
    """Append a stream of bronze rows to silver."""
    table = layers.silver
    trips = bronze_to_silver(bronze, clock)
    return append_sink(trips, table, layers.workspace.checkpoint(table), every)


def start_gold(
    silver: DataFrame, layers: Layers, every: str | None = None
) -> StreamingQuery:
    """Aggregate a silver stream into vendor totals, overwriting gold after each micro-batch."""
    table = layers.gold
    checkpoint = layers.workspace.checkpoint(layers.gold)
    totals = gold_vendor_totals(silver)
    if not layers.workspace.has_table(layers.names.carried):
        return complete_sink(totals, table, checkpoint, every)

    def overwrite_gold(batch_df: DataFrame, label: str) -> None:
        table.replace(combine_gold_totals(batch_df, layers.carried.read()), label)

    return start_stream(totals, overwrite_gold, [table], checkpoint, "complete", every)


def catch_up_silver(layers: Layers) -> None:
    """Load all unprocessed bronze rows into silver."""
    start_silver(layers.bronze.stream(), layers).awaitTermination()


def catch_up_gold(layers: Layers) -> None:
    """Aggregate all unprocessed silver rows into gold."""
    start_gold(layers.silver.stream(), layers).awaitTermination()


@dataclass(frozen=True)
class MedallionPipeline:
    """The layer tables and their streaming queries, keyed by target layer."""

    layers: Layers
    queries: dict[str, StreamingQuery]

    def catch_up(self) -> None:
        """Block until gold reflects all available messages."""
        for query in self.queries.values():
            query.processAllAvailable()

    def keeps_running(self, timeout_seconds: float) -> bool:
        """Return True if all queries are still active after roughly `timeout_seconds`.

        Return False early if a query terminates, or raise its exception if it failed.
        """
        deadline = time.monotonic() + timeout_seconds
        while not any(
            query.awaitTermination(_POLL_SECONDS) for query in self.queries.values()
        ):
            if time.monotonic() >= deadline:
                return True
        return False

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints on restart."""
        for query in self.queries.values():
            query.stop()


def run_medallion_pipeline(
    messages: DataFrame,
    workspace: Workspace,
    *,
    names: LayerNames | None = None,
    every: str | None = None,
    start: str = EARLIEST,
    batch_bytes: int | None = None,
    bronze_hop: Callable[..., StreamingQuery] = start_bronze,
    probe: Callable[[str, DataFrame], DataFrame] = lambda hop, source: source,
) -> MedallionPipeline:
    """Create any missing layer tables and run all three hops over a stream of messages.

    If the trigger interval `every` is set, the hops run concurrently and this returns immediately.
    Otherwise they run sequentially, each until its input is exhausted. `batch_bytes` limits the
    micro-batch size for silver and gold, so a large backlog is committed incrementally.
    `bronze_hop` starts the first stream, and `probe` may attach metrics to each hop's input.
    """
    layers = set_up_layers(workspace, names)
    read_options = {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {}
    hops = {
        "bronze": (partial(bronze_hop, start=start), messages),
        "silver": (start_silver, layers.bronze.stream(**read_options)),
        "gold": (start_gold, layers.silver.stream(**read_options)),
    }
    pipeline = MedallionPipeline(layers, {})
    try:
        for hop, (start_hop, source) in hops.items():
            pipeline.queries[hop] = start_hop(probe(hop, source), layers, every)
            if every is None:
                pipeline.queries[hop].awaitTermination()
    except BaseException:
        pipeline.stop()
        raise
    return pipeline
