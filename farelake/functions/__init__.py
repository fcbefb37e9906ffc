"""Column expressions that run in the JVM, independent of the session time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
