"""Decode payload bytes into typed fields without failing on or dropping malformed messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    contains,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# The parser's default limits would mark a message as corrupt for a single long number or deeply
# nested value, even under an unused key.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    **dict.fromkeys(("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

# Spark has no option for the parser's key length limit, so keys that might reach it are renamed
# before parsing. The limit is in UTF-16 code units, and one character may take two.
_MAX_KEY_LENGTH = 50_000
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY_PATTERN = rf'(?={_STRING_PATTERN}[ \t\r\n]*+:)"{_CHARACTER_PATTERN}{{{_MAX_KEY_LENGTH // 2},}}+"'
# Consume whole strings so that no other quote is mistaken for the opening quote of a key.
_UP_TO_LONG_KEY_PATTERN = (
    rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN})*+)({_LONG_KEY_PATTERN})'
)

_CORRUPT_RECORD_COLUMN = "_fault"
_PARSE_ATTEMPT_COLUMN = "_attempt"


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with one U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def parser_text(payload: Column) -> Column:
    """Decode bytes for JSON parsing or regex matching, with the same results as `utf8_text`.

    The parser and regex engine replace invalid sequences themselves, and deviate from the Unicode
    recommendation only for those starting with byte 0xED. Repairing only those payloads reduces
    feed parsing time by 10%.
    """
    needs_repair = contains(payload, lit(b"\xed"))
    return when(needs_repair, utf8_text(payload)).otherwise(payload.cast("string"))


def decode_body(
    rows: DataFrame,
    column: str = "body",
    keep: Sequence[str] = (),
    decode: Callable[[Column], Column] = utf8_text,
) -> DataFrame:
    """Select the `keep` columns, followed by the payload decoded as text."""
    return rows.select(*keep, decode(col(column)).alias(column))


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown. Use in `withColumn` for an expensive value that is filtered later.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot push through a generator, so the value is wrapped in a one-element explode.
    """
    return explode(array(value))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*\z")


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    The parser ignores trailing content after the first value. No trailing content can close both
    an array and an object, so the text is parsed inside each.
    """
    return _parses_as_object_member(text) & _parses_as_object_member(
        concat(lit("["), text, lit("]"))
    )


def shorten_long_keys(text: Column) -> Column:
    """Replace all JSON keys that are too long for the parser with the same short placeholder."""
    shortened = regexp_replace(text, _UP_TO_LONG_KEY_PATTERN, '$1"long key"')
    return when(octet_length(text) > _MAX_KEY_LENGTH, shortened).otherwise(text)


def index_long_keys(text: Column) -> tuple[Column, Column]:
    """Rename oversized JSON keys to "0", "1", etc. Return the new text and the original keys."""
    pattern = lit(_UP_TO_LONG_KEY_PATTERN)
    is_long = octet_length(text) > _MAX_KEY_LENGTH
    prefixes, keys = (regexp_extract_all(text, pattern, group) for group in (1, 2))
    segments = transform(
        prefixes, lambda prefix, index: format_string('%s"%s"', prefix, index)
    )
    indexed_text = concat(array_join(segments, ""), regexp_replace(text, pattern, ""))
    keys_json = format_string("[%s]", array_join(keys, ","))
    original_keys = from_json(keys_json, "array<string>", JSON_OPTIONS)
    return when(is_long, indexed_text).otherwise(text), when(is_long, original_keys)


def parse_json(
    rows: DataFrame,
    column: str,
    schema: StructType,
    into: str = "parsed",
    mistyped: str | None = None,
) -> DataFrame:
    """Parse the JSON text in `column` with `schema` and add the result as the struct column `into`.

    The struct is null unless the text is a JSON object. Keys are case-sensitive and unknown ones
    are ignored. A missing or mistyped field becomes null without affecting the others. Pass only
    the fields you need: the parser skips the rest, and Catalyst does not prune the schema for you.

    If `mistyped` is set, a column of that name holds a comma-separated list of the numeric fields
    whose values were rejected, or an empty string if there are none.
    """
    parse_result = from_json(
        shorten_long_keys(col(column)),
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # The parser flags both type mismatches and syntax errors as corrupt, and returns partial
    # results for both. Only the few flagged rows are parsed again to distinguish the two cases.
    is_object = col(_PARSE_ATTEMPT_COLUMN).isNotNull() & (
        col(f"{_PARSE_ATTEMPT_COLUMN}.{_CORRUPT_RECORD_COLUMN}").isNull()
        | _is_json_object(col(column))
    )
    fields_sql = ", ".join(
        f"{_value_sql(field, column)} AS `{field.name}`" for field in schema
    )
    parsed_df = rows.withColumn(
        _PARSE_ATTEMPT_COLUMN, pushdown_barrier(parse_result)
    ).withColumn(into, when(is_object, expr(f"struct({fields_sql})")))
    if mistyped:
        parsed_df = _with_type_mismatches(parsed_df, column, schema, into, mistyped)
    return parsed_df.drop(_PARSE_ATTEMPT_COLUMN)


def _is_json_object(text: Column) -> Column:
    in_braces = text.rlike(r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z")
    return in_braces & _parses_as_object_member(text)


def _parses_as_object_member(text: Column) -> Column:
    """Check whether the parser can skip the text as an object member and reach a sentinel field."""
    wrapped = concat(
        lit('{"skipped":'), shorten_long_keys(text), lit(',"arrived":true}')
    )
    strict_options = {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parse_result = from_json(
        wrapped,
        f"arrived boolean, {_CORRUPT_RECORD_COLUMN} string",
        JSON_OPTIONS | strict_options,
    )
    return parse_result.eqNullSafe(
        expr(f"struct(true AS arrived, string(NULL) AS {_CORRUPT_RECORD_COLUMN})")
    )


def _value_sql(field: StructField, column: str) -> str:
    """Return SQL for a field's value, mapping Spark-specific infinity literals to null."""
    value_sql = f"{_PARSE_ATTEMPT_COLUMN}.`{field.name}`"
    if not isinstance(field.dataType, DoubleType):
        return value_sql
    raw_value_sql = f"get_json_object(`{column}`, '$.{field.name}')"
    is_invalid_sql = f"abs({value_sql}) <=> double('inf') AND {raw_value_sql} IN ('+INF', '-INF', '+Infinity')"
    return f"if({is_invalid_sql}, NULL, {value_sql})"


def _with_type_mismatches(
    parsed_df: DataFrame, column: str, schema: StructType, into: str, mistyped: str
) -> DataFrame:
    """Reparse suspect rows as strings to list numeric fields with a raw value but no typed one."""
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    reparse_conditions = [
        f"{_PARSE_ATTEMPT_COLUMN}.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"
    ] + [
        f"abs(double({_PARSE_ATTEMPT_COLUMN}.`{name}`)) = double('inf')"
        for name in numeric_fields
    ]
    string_schema = StructType(
        [StructField(name, StringType()) for name in numeric_fields]
    )
    needs_reparse = col(into).isNotNull() & expr(" OR ".join(reparse_conditions))
    mismatched_fields = [
        expr(
            f"if(_texts.`{name}` IS NOT NULL AND `{into}`.`{name}` IS NULL, '{name}', NULL)"
        )
        for name in numeric_fields
    ]
    raw_values = from_json(shorten_long_keys(col(column)), string_schema, JSON_OPTIONS)
    return (
        parsed_df.withColumn("_texts", when(needs_reparse, raw_values))
        .withColumn(mistyped, concat_ws(",", *mismatched_fields))
        .drop("_texts")
    )
