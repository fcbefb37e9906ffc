"""Feed onboarding: union feeds from multiple brokers and preview each pipeline stage."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length

from farelake.operators.decoding import decode_body
from farelake.plans.layers import bronze_trips, gold_vendor_totals, bronze_to_silver
from farelake.schemas import MESSAGE, POSITION_COLUMNS, STRING, schema_of
from farelake.sources.feeds import Envelope, read_message_stream
from farelake.storage.workspace import Workspace
from farelake.streaming.preview import preview_stream
from farelake.streaming.runner import LiveResult
from farelake.streaming.sinks import append_sink

MESSAGES_TABLE = "streaming_bronze.Messages"

STAGES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "raw": lambda messages: messages,
    "decoded": decode_body,
    "bronze": bronze_trips,
    "silver": lambda messages: bronze_to_silver(bronze_trips(messages)),
    "gold": lambda messages: gold_vendor_totals(
        bronze_to_silver(bronze_trips(messages))
    ),
}


@dataclass(frozen=True)
class Feed:
    """Source configuration for reading a broker's messages with `read_message_stream`."""

    source_format: str
    options: Mapping[str, str]
    envelope: Envelope | None = None


def merge_feeds(
    feeds: Mapping[str, Feed], workspace: Workspace, every: str | None = None
) -> LiveResult:
    """Append all feeds to one messages table, keeping raw bodies and adding a `feed` name column.

    A single query reads all feeds, so a restart must use the same feed names, in any order.
    """
    streams = [
        read_message_stream(
            workspace.spark, feed.source_format, feed.options, feed.envelope
        ).withColumn("feed", lit(name))
        for name, feed in sorted(feeds.items())
    ]
    schema = schema_of(feed=STRING, **{field.name: field.dataType for field in MESSAGE})
    table = workspace.append_table(MESSAGES_TABLE, schema)
    messages = reduce(DataFrame.union, streams)
    return LiveResult(
        append_sink(messages, table, workspace.checkpoint(table), every), table.read
    )


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Return the envelope, size, vendor and total amount of each message from `merge_feeds`."""
    with_size = messages.withColumn("body_bytes", octet_length("body").cast("bigint"))
    cols = [
        "feed",
        *POSITION_COLUMNS,
        "enqueued_time",
        "partition_key",
        "publisher",
        "body_bytes",
    ]
    trips = bronze_trips(with_size, ["vendorID", "totalAmount"], keep=cols)
    return trips.toDF(*cols, "vendor_id", "total_amount")


def preview_stages(
    messages: DataFrame, stages: Sequence[str] = tuple(STAGES), limit: int = 100
) -> dict[str, DataFrame]:
    """Return up to `limit` rows at each of the given `STAGES`. Gold aggregates the whole feed."""
    modes = {stage: "complete" if stage == "gold" else "append" for stage in stages}
    return {
        name: preview_stream(STAGES[name](messages), modes[name], limit)
        for name in stages
    }
