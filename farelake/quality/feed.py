"""Feed health checks based on message envelopes: sequence gaps and partition load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_subtract,
    when,
    zeroifnull,
)

from farelake.functions.instants import HOUR, period_start
from farelake.operators.joins import LookupTable
from farelake.operators.ordered import scan_in_order
from farelake.operators.totals import group_totals
from farelake.schemas import POSITION_COLUMNS
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

# Each partition is scanned for gaps in blocks of 2**20 sequence numbers.
_BLOCK_BITS = 20


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing sequence ranges and the adjacent messages' enqueue times.

    Sequence numbers are packed into 64-bit bitmaps, so only one row per 64 messages is shuffled. A
    second scan of the envelopes fetches timestamps for the few messages at the gap boundaries.
    """
    sequence_number = col("sequence_number")
    bitmap = col("seen")
    prev_seq = col("below")
    next_seq = col("above")

    def decode_bitmap(bits: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda pos: getbit(bits, pos) == 1
        )
        return transform(positions, lambda pos: col("base") + pos)

    base = sequence_number.bitwiseAND(-64).alias("base")
    bitmaps_df = group_totals(
        messages, ["partition_id", base], {"seen": _sequence_bitmap()}
    )
    run_starts = decode_bitmap(
        bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    ).alias("first")
    run_ends = decode_bitmap(
        bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    ).alias("last")
    runs_df = bitmaps_df.select(
        "partition_id", inline(arrays_zip(run_starts, run_ends))
    )
    block = shiftright("first", _BLOCK_BITS)
    boundaries_df = materialize(
        scan_in_order(runs_df, ["partition_id"], ["first"], block, peek=[])
        .select(
            "partition_id", col("last").alias("below"), col("next.first").alias("above")
        )
        .filter(next_seq - 1 > prev_seq)
        .withColumn("sequence_number", explode(array(prev_seq, next_seq)))
    )
    time_aggs = {
        "time_before": F.min(when(sequence_number == prev_seq, col("enqueued_time"))),
        "time_after": F.min(when(sequence_number == next_seq, col("enqueued_time"))),
    }
    boundary_times_df = LookupTable(boundaries_df, POSITION_COLUMNS).join(
        messages.select(*POSITION_COLUMNS, "enqueued_time"), "inner"
    )
    return group_totals(
        boundary_times_df, ["partition_id", prev_seq, next_seq], time_aggs
    ).select(
        "partition_id",
        (prev_seq + 1).alias("first_missing"),
        (next_seq - 1).alias("last_missing"),
        try_subtract(next_seq - 1, prev_seq).alias("missing_count"),
        *time_aggs,
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute volume, redeliveries, share of the feed and busiest gateway per partition and hour."""
    group_keys = ["partition_id", "hour_start"]
    # Sequence numbers are nearly consecutive, so 64-bit bitmaps give an exact distinct count with a
    # smaller shuffle. Redeliveries are exact duplicates, so per-gateway counts are additive.
    bitmaps_df = group_totals(
        messages.withColumn("hour_start", period_start("enqueued_time", HOUR)),
        [*group_keys, "partition_key", shiftright("sequence_number", 6)],
        {
            "deliveries": count("*"),
            "seen": _sequence_bitmap(),
            "body_bytes": F.sum(zeroifnull(octet_length("body"))),
        },
    ).withColumn("redeliveries", col("deliveries") - bit_count("seen"))

    sums = {name: F.sum(name) for name in ("deliveries", "redeliveries", "body_bytes")}
    gateways_df = group_totals(bitmaps_df, [*group_keys, "partition_key"], sums)
    has_gateway = col("partition_key").isNotNull()
    sort_key = when(has_gateway, struct(-col("deliveries"), "partition_key"))
    load_df = group_totals(
        gateways_df, group_keys, {**sums, "top_gateway": F.min(sort_key).partition_key}
    )
    hour_share = col("deliveries") / F.sum("deliveries").over(
        Window.partitionBy("hour_start")
    )
    return load_df.select(
        *group_keys, *sums, hour_share.alias("hour_share"), "top_gateway"
    )


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from gaps in each broker partition's sequence numbers."""
    return find_sequence_gaps(read_dataset(spark, data_dir, "trip_messages"))


def feed_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly volume, redelivery and skew for each broker partition."""
    return compute_partition_load(read_dataset(spark, data_dir, "trip_messages"))


def _sequence_bitmap() -> Column:
    """Aggregate a group into a bitmap of which of 64 consecutive sequence numbers are present."""
    return bit_or(expr("shiftleft(1L, int(sequence_number & 63))"))
