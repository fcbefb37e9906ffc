"""Per-vendor quality checks: ingestion lag and inconsistent vendor ID spellings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from farelake.functions.instants import HOUR, SECOND, duration_micros, micros_between
from farelake.operators.quantiles import exact_quantiles
from farelake.sources.datasets import read_dataset

LAG_QUANTILES = {
    "p50_seconds": 0.5,
    "p95_seconds": 0.95,
    "p99_seconds": 0.99,
    "max_seconds": 1,
}


def ingestion_lag(silver: DataFrame) -> DataFrame:
    """Compute per-vendor quantiles of the lag from drop-off to silver ingestion, in seconds.

    Negative lags are counted but excluded from the quantiles.
    """
    lag = micros_between("dropoff_datetime", "ingestion_date") / duration_micros(SECOND)
    count_aggs = {
        "trips": count_if(lag >= 0),
        "future_trips": count_if(lag < 0),
        "over_one_hour": count_if(lag > HOUR / SECOND),
    }
    completed_df = silver.where(col("dropoff_datetime").isNotNull())
    return exact_quantiles(
        completed_df, ["vendor_id"], when(lag >= 0, lag), LAG_QUANTILES, count_aggs
    )


def normalize_vendor_id(vendor_id: Column) -> Column:
    """Normalize to lowercase Unicode NFKC, trim spaces and strip leading zeros from numeric IDs."""

    # Spark has no Unicode normalization. The UDF is nested so it is pickled by value for executors.
    @pandas_udf("string")
    def normalize_text(ids: pd.Series) -> pd.Series:
        return ids.str.normalize("NFKC").str.lower()

    return regexp_replace(trim(normalize_text(vendor_id)), r"\A0+(?=[0-9]+\z)", "")


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Return vendor IDs that have multiple spellings, with the most frequent one as `main_id`."""
    variants_df = (
        silver.where(col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(count("*").alias("trips"))
        .withColumn("normal_id", normalize_vendor_id(col("vendor_id")))
    )
    vendor_window = (
        Window.partitionBy("normal_id")
        .orderBy(desc("trips"), "vendor_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return variants_df.select(
        "vendor_id",
        "normal_id",
        first("vendor_id").over(vendor_window).alias("main_id"),
        "trips",
        F.sum("trips").over(vendor_window).alias("merged_trips"),
    ).where(col("merged_trips") > col("trips"))


def ingestion_lag_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each vendor's trips take to reach silver, with exact percentiles."""
    return ingestion_lag(read_dataset(spark, data_dir, "silver_taxi"))


def vendor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID variants that split one vendor's totals across multiple gold rows."""
    return find_spelling_variants(read_dataset(spark, data_dir, "silver_taxi"))
