"""Aggregation, rounding and casting helpers for monetary amounts, distances and counts.

There are two kinds of sum. Layer totals use `sum_measure`, which propagates NaN so that a faulty
producer is noticed. Reports use `finite_sum`, which excludes non-finite values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from farelake.functions import as_column

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input.

    Spark orders NaN above infinity, so the upper bound also excludes NaN.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_measure(value: Column | str) -> Column:
    """Sum the non-null values, propagating NaN. Returns null if there are none."""
    return F.sum(value)


def finite_sum(value: Column | str) -> Column:
    """Sum a column, skipping null, NaN and infinite values. Returns null if none remain."""
    return F.sum(finite_or_null(value))


def add_totals(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL SUM semantics: the result is null only if both are null."""
    return coalesce(left + right, left, right)


def round_total(total: Column | str, scale: int = 2) -> Column:
    """Round half up. Apply only to the final sum to avoid accumulating rounding error."""
    return F.round(total, scale)


def narrow_to_int(total: Column | str) -> Column:
    """Cast a bigint total to int. Overflow raises instead of wrapping, regardless of ANSI mode."""
    total = as_column(total)
    error_msg = concat(
        lit("CAST_OVERFLOW: a total exceeds 32 bits: "), total.cast("string")
    )
    overflows = ~total.between(INT_MIN, INT_MAX)
    return when(overflows, raise_error(error_msg)).otherwise(total).cast("int")


def latest_timestamp(timestamp: Column | str) -> Column:
    """Return the latest timestamp in a group."""
    return F.max(timestamp)
