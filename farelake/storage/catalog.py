"""Idempotent creation of namespaces and managed Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farelake.storage.folders import Folder


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace at `location`. An existing namespace is left unchanged."""
    if not spark.catalog.databaseExists(validate_identifier(name, r"\w+")):
        location_literal = to_sql_literal(Folder(spark, location).absolute_uri())
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location_literal}")


def get_table_folder(spark: SparkSession, name: str, suffix: str = "") -> Folder:
    """Return the data folder for `namespace.table`, under the namespace's location."""
    namespace, table = validate_identifier(name, r"\w+\.\w+").split(".")
    location = unquote(spark.catalog.getDatabase(namespace).locationUri)
    return Folder(spark, location) / (table.lower() + suffix)


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_columns: Sequence[str],
    folder: Folder,
) -> None:
    """Ensure that a managed table exists at `folder` and recover any existing partitions.

    Spark cannot create a managed table in a non-empty location, which is the situation after a
    restart with a non-persistent catalog. The table is therefore created in its default location
    and then pointed at `folder`, which must be a different path.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({', '.join(partition_columns)})"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(folder.make().uri)}")
    if any(folder):
        spark.catalog.recoverPartitions(name)


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def validate_identifier(name: str, pattern: str) -> str:
    """Validate `name` against `pattern`, since identifiers are interpolated into SQL and paths."""
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"{name!r} is not a name of the form {pattern}")
    return name
