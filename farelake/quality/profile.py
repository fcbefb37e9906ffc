"""Single-scan profiling of a table's string and numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructField

from farelake.functions.measures import finite_or_null, is_finite
from farelake.operators.frames import create_small_df
from farelake.operators.totals import group_totals
from farelake.schemas import BIGINT, INT, schema_of
from farelake.sources.datasets import read_dataset

# Each type category is counted in its own column, since large integers would collide as doubles.
_TYPE_CATEGORIES = {
    "string": StringType,
    "bigint": IntegralType,
    "double": FractionalType,
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null and non-finite counts and statistics for other values.

    The distinct count is exact. For strings, the min, max and mean refer to the length.
    """
    unpivoted_df = df.select(
        inline(
            array(
                *(
                    _to_typed_struct(*indexed_field)
                    for indexed_field in enumerate(df.schema)
                )
            )
        )
    )
    value_counts_df = group_totals(
        unpivoted_df, unpivoted_df.columns, {"copies": count("*")}
    )
    # Zero-count nulls do not affect the metrics, but give each column a row if the table is empty.
    padding_rows = [(index, 0) for index in range(len(df.columns))]
    padding_df = create_small_df(
        df.sparkSession, padding_rows, schema_of(place=INT, copies=BIGINT)
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    numeric_value = coalesce(
        "double", col("bigint").cast("double"), length("string").cast("double")
    )
    finite_value = finite_or_null(numeric_value)
    metrics = {
        "row_count": F.sum("copies"),
        "null_count": count_where(numeric_value.isNull()),
        "non_finite_count": count_where(~is_finite(numeric_value)),
        "distinct_count": count(finite_value),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
        "mean_value": try_divide(
            F.sum(finite_value * col("copies")), count_where(is_finite(numeric_value))
        ),
    }
    column_name = lit(df.columns)[col("place")].alias("column_name")
    return group_totals(
        value_counts_df.unionByName(padding_df, allowMissingColumns=True),
        [column_name],
        metrics,
    )


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column for nulls, non-finite values, distinct values and range."""
    return profile_columns(read_dataset(spark, data_dir, "bronze_taxi"))


def _to_typed_struct(index: int, field: StructField) -> Column:
    if not isinstance(field.dataType, tuple(_TYPE_CATEGORIES.values())):
        raise TypeError(
            f"only text and numbers can be profiled, not {field.simpleString()}"
        )
    values_by_type = {
        type_name: (
            col(field.name) if isinstance(field.dataType, type_class) else lit(None)
        )
        for type_name, type_class in _TYPE_CATEGORIES.items()
    }
    typed_cols = (
        value.cast(type_name).alias(type_name)
        for type_name, value in values_by_type.items()
    )
    return struct(lit(index).alias("place"), *typed_cols)
