"""Read broker messages from any Spark streaming source and conform them to a common schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from farelake import schemas
from farelake.sources import NO_FILE_AGE_LIMIT_OPTIONS

# Maps message column names to source column names.
Envelope = Mapping[str, str]

KAFKA_ENVELOPE = {
    "sequence_number": "offset",
    "partition_id": "partition",
    "enqueued_time": "timestamp",
    "partition_key": "key",
    "body": "value",
}

# Brokers that use these names also expose `offset`, but it is a byte offset, not a sequence number.
CAMEL_CASE_ENVELOPE = {
    "sequence_number": "sequenceNumber",
    "partition_id": "partition",
    "enqueued_time": "enqueuedTime",
    "partition_key": "partitionKey",
    "publisher": "publisher",
    "body": "body",
}

# Metadata key that flags a message column as null-filled because it is missing from the source.
_MISSING_COLUMN_MARKER = "absent_from_feed"


def read_message_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    envelope: Envelope | None = None,
) -> DataFrame:
    """Read a message stream, passing `options` (paths, addresses, secrets) to the source as is."""
    reader = spark.readStream.format(source_format)
    if schema := _infer_file_schema(spark, source_format.lower(), options, envelope):
        reader = reader.schema(schema).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return conform_to_message_schema(reader.options(**options).load(), envelope)


def conform_to_message_schema(
    df: DataFrame, envelope: Envelope | None = None
) -> DataFrame:
    """Rename and cast columns to the message schema. All columns mapped by `envelope` must exist.

    If `envelope` is omitted, a built-in one is used only if the source has all of its columns.
    Otherwise columns are matched by name, with `value` as the fallback for the body. Unmapped
    message columns are filled with nulls, and `require_columns` treats them as missing.
    """
    source_columns = set(df.columns)
    if envelope is None:
        matching_envelopes = (
            mapping
            for mapping in (CAMEL_CASE_ENVELOPE, KAFKA_ENVELOPE)
            if source_columns >= {*mapping.values()}
        )
        identity_mapping = {
            name: name for name in schemas.MESSAGE.names if name in source_columns
        }
        envelope = next(matching_envelopes, {"body": "value"} | identity_mapping)
    if unknown_columns := envelope.keys() - schemas.MESSAGE.names:
        raise ValueError(
            f"a message has no column {min(unknown_columns)}, only {schemas.MESSAGE.names}"
        )
    if envelope.get("body") not in source_columns:
        raise ValueError(
            f"the payload {envelope.get('body', 'body')} is not in {df.columns}"
        )
    if missing_columns := {*envelope.values()} - source_columns:
        raise ValueError(
            f"the source has no column {min(missing_columns)}, only {df.columns}"
        )

    def conform_column(field: StructField) -> Column:
        if field.name in envelope:
            return (
                col(f"`{envelope[field.name]}`").cast(field.dataType).alias(field.name)
            )
        return (
            lit(None)
            .cast(field.dataType)
            .alias(field.name, metadata={_MISSING_COLUMN_MARKER: True})
        )

    return df.select(*map(conform_column, schemas.MESSAGE))


def require_columns(messages: DataFrame, *names: str) -> None:
    """Fail fast if the feed is missing a required column, rather than return an empty result later."""
    for name in names:
        if name not in messages.columns or messages.schema[name].metadata.get(
            _MISSING_COLUMN_MARKER
        ):
            raise ValueError(f"this job needs the column {name}, which its feed lacks")


def _infer_file_schema(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    envelope: Envelope | None,
) -> StructType | None:
    """Infer a file source's schema, falling back to the expected schema if no files exist yet."""
    if source_format == "text":
        return schemas.schema_of(value=schemas.STRING)
    if source_format not in ("parquet", "orc", "json"):
        return None
    column_mapping = envelope or {name: name for name in schemas.MESSAGE.names}
    expected_types = {
        column_mapping[f.name]: f.dataType
        for f in schemas.MESSAGE
        if f.name in column_mapping
    }
    if source_format == "json" and envelope is None:
        return schemas.MESSAGE
    try:
        inferred_schema = (
            spark.read.format(source_format).options(**options).load().schema
        )
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return schemas.schema_of(**expected_types)
    if source_format != "json":
        return inferred_schema
    # JSON schema inference reads timestamps and binary values as strings, so override the types.
    return schemas.schema_of(
        **{f.name: expected_types.get(f.name, f.dataType) for f in inferred_schema}
    )
