"""Proposed repairs for producer errors. The medallion layers never apply these heuristics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    map_filter,
    map_values,
    posexplode,
    regexp_extract,
    struct,
    try_multiply,
    unix_millis,
    when,
)
from pyspark.sql.types import StructField

from farelake.functions.instants import (
    DAY,
    MINUTE,
    epoch_millis_to_exact_timestamp,
    floor_div,
    duration_millis,
    millis_between,
)
from farelake.functions.text import ascii_lower
from farelake.operators.decoding import (
    JSON_OPTIONS,
    pushdown_barrier,
    parser_text,
    shorten_long_keys,
)
from farelake.plans.layers import bronze_trips
from farelake.plans.trips import (
    MAX_DELIVERY_DELAY,
    is_possible_duration,
    reported_duration_minutes,
)
from farelake.quality.quarantine import ingest_and_read_quarantine
from farelake.schemas import BIGINT, BRONZE, DOUBLE, POSITION_COLUMNS, STRING
from farelake.sources.datasets import read_dataset, stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.workspace import Workspace

_INTEGER_PATTERN = r"\A *(-?[0-9]+)(\.0*)? *\z"
_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z|\A(NaN|-?Infinity)\z"
_ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9-]+T[0-9:.]+(Z|[+-][0-9:]+)\z"


def recover_trips(quarantine_df: DataFrame) -> DataFrame:
    """Parse quarantined messages leniently and return the bronze fields of the recovered trips.

    Accepts wrong-case keys, quoted numbers, values wrapped as `{"value": ...}`, integers with a
    decimal point, ISO 8601 timestamps with a time zone, and arrays of trips, indexed by `item`. A
    trip is returned only if it has a vendor and all its non-null bronze fields can be coerced.
    """
    text = shorten_long_keys(parser_text(col("body")))
    json_array = when(col("reason") == "not_object", text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    objects = from_json(json_array, "array<map<string, string>>", JSON_OPTIONS)
    raw_struct = struct(
        *(
            _get_case_insensitive(col("object"), name).alias(name)
            for name in BRONZE.names
        )
    )
    raw_values = {field.name: col(f"texts.{field.name}") for field in BRONZE}
    typed_values = {
        field.name: _coerce_value(raw_values[field.name], field) for field in BRONZE
    }
    all_coerced = reduce(
        and_,
        (
            raw_values[name].isNull() | typed_values[name].isNotNull()
            for name in typed_values
        ),
    )
    return (
        quarantine_df.filter(col("reason").isin("not_object", "mistyped", "no_vendor"))
        .select(
            *POSITION_COLUMNS, "reason", posexplode(objects).alias("item", "object")
        )
        .withColumn("texts", pushdown_barrier(raw_struct))
        .filter(typed_values["vendorID"].isNotNull() & all_coerced)
        .select(
            *POSITION_COLUMNS,
            "item",
            "reason",
            *(typed_values[name].alias(name.lower()) for name in typed_values),
        )
    )


def propose_timestamp_repairs(messages: DataFrame) -> DataFrame:
    """Return messages with a trip timestamp far from the enqueue time, with proposed corrections.

    Each timestamp is checked independently; `wrong_time` is `pickup`, `dropoff` or `both`. `fault`
    is `seconds`, `microseconds` or `mixed` if unit conversion brings the invalid timestamps into
    range and gives a possible duration. It is `offset` if only the duration is plausible, in which
    case the trip is assumed to end at the enqueue time. Otherwise it is `unknown`, and invalid
    timestamps are set to null.
    """
    require_columns(messages, "enqueued_time")
    time_fields = {"pickup": "tpepPickupDateTime", "dropoff": "tpepDropoffDateTime"}
    enqueued_ms = unix_millis("enqueued_time")
    pickup_unit = col("pickup.unit")
    dropoff_unit = col("dropoff.unit")
    start_ms = col("pickup.instant")
    end_ms = col("dropoff.instant")

    def build_repair(fault: Column | str, start_ms: Column, end_ms: Column) -> Column:
        return struct(
            lit(fault).alias("fault"), start_ms.alias("start"), end_ms.alias("end")
        )

    has_known_units = ~pickup_unit.eqNullSafe("unknown") & ~dropoff_unit.eqNullSafe(
        "unknown"
    )
    has_valid_duration = coalesce(
        is_possible_duration((end_ms - start_ms) / duration_millis(MINUTE)), lit(True)
    )
    unit = when(pickup_unit != dropoff_unit, "mixed").otherwise(
        coalesce(pickup_unit, dropoff_unit)
    )
    has_clock_offset = (
        (pickup_unit == "unknown")
        & (pickup_unit == dropoff_unit)
        & is_possible_duration(reported_duration_minutes())
    )
    best_repair = (
        when(has_known_units & has_valid_duration, build_repair(unit, start_ms, end_ms))
        .when(
            has_clock_offset,
            build_repair(
                "offset",
                enqueued_ms - millis_between(*time_fields.values()),
                enqueued_ms,
            ),
        )
        .otherwise(
            build_repair(
                "unknown",
                when(pickup_unit.isNull(), start_ms),
                when(dropoff_unit.isNull(), end_ms),
            )
        )
    )
    invalid_field = (
        when(dropoff_unit.isNull(), "pickup")
        .when(pickup_unit.isNull(), "dropoff")
        .otherwise("both")
    )
    return (
        bronze_trips(
            messages,
            [*time_fields.values()],
            keep=[*POSITION_COLUMNS, "publisher", "enqueued_time"],
        )
        .withColumns(
            {
                name: _infer_timestamp(col(field), enqueued_ms)
                for name, field in time_fields.items()
            }
        )
        .filter(coalesce(pickup_unit, dropoff_unit).isNotNull())
        .withColumn("best", best_repair)
        .select(
            *POSITION_COLUMNS,
            "publisher",
            invalid_field.alias("wrong_time"),
            "best.fault",
            epoch_millis_to_exact_timestamp("best.start").alias("pickup_datetime"),
            epoch_millis_to_exact_timestamp("best.end").alias("dropoff_datetime"),
        )
    )


def salvage_quarantined_trips(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Recover trips from quarantined messages that can still be parsed unambiguously."""
    messages = stream_dataset(spark, data_dir, "trip_messages")
    return recover_trips(
        ingest_and_read_quarantine(messages, workspace or Workspace.scratch(spark))
    )


def repair_trip_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cab clock errors using broker enqueue times and propose corrected trip timestamps."""
    return propose_timestamp_repairs(read_dataset(spark, data_dir, "trip_messages"))


def _infer_timestamp(raw_epoch: Column, enqueued_ms: Column) -> Column:
    """Infer the unit of an epoch value by comparing it with the enqueue time.

    Returns a struct of `unit` (null for milliseconds) and `instant` (the value in epoch millis).
    """

    def build_result(unit: str | None, epoch_ms: Column) -> Column:
        return struct(lit(unit).cast(STRING).alias("unit"), epoch_ms.alias("instant"))

    candidates = {
        None: raw_epoch,
        "seconds": try_multiply(raw_epoch, lit(1000)),
        "microseconds": floor_div(raw_epoch, 1000),
    }
    result = when(raw_epoch.isNull(), build_result(None, raw_epoch))
    for unit, epoch_ms in candidates.items():
        in_range = epoch_ms.between(
            enqueued_ms - duration_millis(MAX_DELIVERY_DELAY),
            enqueued_ms + duration_millis(DAY),
        )
        result = result.when(in_range, build_result(unit, epoch_ms))
    return result.otherwise(build_result("unknown", lit(None).cast(BIGINT)))


def _get_case_insensitive(map_col: Column, key: str) -> Column:
    """Look up `key` in a map, falling back to a case-insensitive match."""
    matches = map_filter(map_col, lambda name, _: ascii_lower(name) == key.lower())
    return coalesce(map_col[key], array_min(map_values(matches)))


def _coerce_value(raw_value: Column, field: StructField) -> Column:
    """Coerce a string to the field's type, or return null if it is invalid or ambiguous."""
    unwrapped = when(
        raw_value.startswith("{"), get_json_object(raw_value, "$.value")
    ).otherwise(raw_value)
    if field.dataType == STRING:
        return when(~unwrapped.rlike(r"\A[{\[]"), unwrapped)
    if field.dataType == DOUBLE:
        return when(unwrapped.rlike(_DECIMAL_PATTERN), unwrapped.try_cast(DOUBLE))
    integer_value = regexp_extract(unwrapped, _INTEGER_PATTERN, 1).try_cast(
        field.dataType
    )
    if field.dataType != BIGINT:
        return integer_value
    timestamp = when(
        unwrapped.rlike(_ISO_TIMESTAMP_PATTERN), unwrapped.try_cast("timestamp")
    )
    return coalesce(integer_value, unix_millis(timestamp))
