"""Schema drift detection: observed JSON keys and value types versus the declared trip schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    col,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    substr,
    transform,
    when,
)

from farelake.functions.text import ascii_lower
from farelake.operators.decoding import (
    JSON_OPTIONS,
    pushdown_barrier,
    parser_text,
    index_long_keys,
)
from farelake.operators.totals import group_totals
from farelake.schemas import TRIP_FIELDS
from farelake.sources.datasets import read_dataset

# Matches the integer or fractional digits of a number at the end of a member's value. Replacing
# them with 1 preserves keys, types and JSON validity.
_VALUE_DIGITS_PATTERN = (
    r'\d(?<=[:" -][1-9]|\.\d)\d*+(?=(?:\.\d++)?"?(?:,\s*+"\w|\s*+\}\z))'
)

# Matches a JSON string, captured after its opening quote. The closing quote is optional so that a
# message truncated inside a string is still scanned only once.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"

# Maps a value's first character to its JSON type, once strings are prefixed with the marker.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Return schema status, message count and first/last seen per top-level key and JSON type.

    Bodies that are not JSON objects or that contain duplicate keys are ignored.
    """
    # Messages differ mostly in their digits, so normalizing those leaves few distinct ones to parse.
    template = regexp_replace(
        parser_text(col("body")), _VALUE_DIGITS_PATTERN, "1"
    ).alias("shape")
    templates_df = group_totals(
        messages,
        [template],
        _occurrence_aggregates(lit(1), "enqueued_time", "enqueued_time"),
    )

    # A string map cannot distinguish "7" from 7, so prefix all strings, keys included, with a marker.
    marked_json = regexp_replace("shape", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    indexed_json, long_keys = index_long_keys(col("marked"))
    parsed = from_json(indexed_json, "map<string, string>", JSON_OPTIONS)

    def restore_key(key: Column) -> Column:
        restored = get("long_keys", key.try_cast("int"))
        return when(key.startswith(_STRING_MARKER), key).otherwise(restored)

    entries = arrays_zip("keys", map_values("object"))
    entries_df = (
        templates_df.withColumn("marked", pushdown_barrier(marked_json))
        .withColumn("long_keys", long_keys)
        .withColumn("object", pushdown_barrier(parsed))
        .withColumn(
            "keys", pushdown_barrier(transform(map_keys("object"), restore_key))
        )
        .filter(array_size(array_distinct("keys")) == array_size("keys"))
        .select("*", inline(entries).alias("key", "value"))
    )
    usage_df = group_totals(
        entries_df,
        ["key", _json_type(col("value")).alias("json_type")],
        _occurrence_aggregates(col("messages"), "first_seen", "last_seen"),
    )
    key = substr("key", lit(len(_STRING_MARKER) + 1))
    status = (
        when(key.isin(*TRIP_FIELDS), "declared")
        .when(
            ascii_lower(key).isin(*(name.lower() for name in TRIP_FIELDS)), "wrong_case"
        )
        .otherwise("unknown")
    )
    occurrence_cols = ["messages", "first_seen", "last_seen"]
    return usage_df.select(
        key.alias("json_key"), "json_type", status.alias("status"), *occurrence_cols
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in the feed and when each first appeared."""
    return profile_json_keys(read_dataset(spark, data_dir, "trip_messages"))


def _occurrence_aggregates(
    count: Column, first_seen_col: str, last_seen_col: str
) -> dict[str, Column]:
    return {
        "messages": F.sum(count),
        "first_seen": F.min(first_seen_col),
        "last_seen": F.max(last_seen_col),
    }


def _json_type(value: Column) -> Column:
    """Infer the JSON type of a parsed value.

    The parser writes integers as plain digits. Other numbers have a decimal point or a quoted name
    such as "NaN".
    """
    json_type = when(value.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    return json_type.when(
        value.contains(".") | value.startswith('"'), "decimal"
    ).otherwise("integer")
