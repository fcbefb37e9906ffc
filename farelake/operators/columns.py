"""Projections that conform a batch or streaming DataFrame to a declared table schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def flatten_fields(
    df: DataFrame, struct_column: str, fields: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by the given struct fields as top-level columns."""
    return df.select(*keep, *(f"`{struct_column}`.`{field}`" for field in fields))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, ignoring case. Raise ValueError if any are missing."""
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [name for name in mapping if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(f"columns {missing_columns} are missing from {df.columns}")
    renames = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*(renames.get(column.lower(), column) for column in df.columns))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns, ignoring case. Missing columns are skipped."""
    columns_to_drop = {name.lower() for name in names}
    return df.drop(
        *(column for column in df.columns if column.lower() in columns_to_drop)
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(column.lower() for column in df.columns))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, rename and cast columns to `schema`, matching names case-insensitively.

    Extra columns are dropped. A missing column raises ValueError, whereas `DataFrame.to` alone
    would fill it with nulls.
    """
    return rename_columns(df, {name: name for name in schema.names}).to(schema)
