"""Summary and reconciliation reports for the layer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_millis,
    when,
)

from farelake.functions.instants import epoch_millis_to_timestamp, utc_date
from farelake.functions.measures import finite_sum, round_total
from farelake.medallion.layers import Layers
from farelake.operators.joins import join_null_safe
from farelake.plans.layers import TOTAL_AMOUNT_COLUMN
from farelake.storage.daily import DatePartitionedTable


def union_layers(layers: Layers) -> DataFrame:
    """Union all rows of the three layers under a common schema."""
    bronze = layers.bronze.read().select(
        lit("bronze").alias("layer"),
        col("vendorID").alias("vendor_id"),
        col("tpepPickupDateTime").alias("pickup_millis"),
        col("tpepDropoffDateTime").alias("dropoff_millis"),
        col("passengerCount").alias("passengers"),
        col("tripDistance").alias("distance"),
        col("fareAmount").alias("fare"),
        col("totalAmount").alias("amount"),
    )
    silver = layers.silver.read().select(
        lit("silver").alias("layer"),
        "vendor_id",
        unix_millis("pickup_datetime").alias("pickup_millis"),
        unix_millis("dropoff_datetime").alias("dropoff_millis"),
        col("passenger_count").alias("passengers"),
        col("trip_distance").alias("distance"),
        col("fair_amount").alias("fare"),
        col(TOTAL_AMOUNT_COLUMN).alias("amount"),
        "ingestion_date",
    )
    gold = layers.gold.read().select(
        lit("gold").alias("layer"),
        "vendor_id",
        col("total_passengers").alias("passengers"),
        col("total_trip_distance").alias("distance"),
        col("total_amount_per_vendor").alias("amount"),
        "ingestion_date",
    )
    return bronze.unionByName(silver, allowMissingColumns=True).unionByName(
        gold, allowMissingColumns=True
    )


def count_rows_by_layer(layers: Layers) -> dict[str, int]:
    """Return the row count of each layer."""
    tables = layers.tables()
    tagged = (
        table.read().select(lit(layer).alias("layer"))
        for layer, table in tables.items()
    )
    counts = dict(reduce(DataFrame.union, tagged).groupBy("layer").count().collect())
    return {layer: counts.get(layer, 0) for layer in tables}


def count_rows_by_vendor(df: DataFrame, vendor_col: str, count_col: str) -> DataFrame:
    """Count rows grouped by `vendor_col`, returning `vendor_id` and the count in `count_col`."""
    return df.groupBy(col(vendor_col).alias("vendor_id")).agg(
        count("*").alias(count_col)
    )


def join_gold_with_counts(layers: Layers, *count_dfs: DataFrame) -> DataFrame:
    """Left-join the gold totals with per-vendor counts, as returned by `count_rows_by_vendor`.

    A vendor missing from one of `count_dfs` gets 0 for that count and null for any extra columns.
    """
    report = layers.gold.read().select(
        "vendor_id",
        "total_amount_per_vendor",
        "total_trip_distance",
        "total_passengers",
    )
    for df in count_dfs:
        report = join_null_safe(report, df, ["vendor_id"], "left").fillna(
            0, [df.columns[1]]
        )
    return report


def count_layer_rows_by_vendor(layers: Layers) -> tuple[DataFrame, DataFrame]:
    """Return the per-vendor `bronze_rows` and `silver_rows` counts as two DataFrames."""
    return (
        count_rows_by_vendor(layers.bronze.read(), "vendorID", "bronze_rows"),
        count_rows_by_vendor(layers.silver.read(), "vendor_id", "silver_rows"),
    )


def reconcile_by_day(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return bronze and silver row counts and total amounts per pickup day.

    The two layers match once silver has caught up.
    """
    bronze_amounts = bronze.select(
        utc_date(epoch_millis_to_timestamp("tpepPickupDateTime")).alias("pickup_day"),
        col("totalAmount").alias("amount"),
        lit(True).alias("in_bronze"),
    )
    silver_amounts = silver.select(
        utc_date("pickup_datetime"), TOTAL_AMOUNT_COLUMN, lit(False)
    )
    in_bronze = col("in_bronze")
    return (
        bronze_amounts.union(silver_amounts)
        .groupBy("pickup_day")
        .agg(
            count_if(in_bronze).alias("bronze_rows"),
            count_if(~in_bronze).alias("silver_rows"),
            round_total(finite_sum(when(in_bronze, col("amount")))).alias(
                "bronze_amount"
            ),
            round_total(finite_sum(when(~in_bronze, col("amount")))).alias(
                "silver_amount"
            ),
        )
    )


def summarize_daily_partitions(table: DatePartitionedTable) -> DataFrame:
    """Return row, source batch and file counts and the total amount per day of compacted silver."""
    file_batch_stats = (
        table.read_with_file()
        .groupBy(table.day_column, "file", "ingestion_date")
        .agg(count("*").alias("rows"), finite_sum(TOTAL_AMOUNT_COLUMN).alias("amount"))
    )
    return file_batch_stats.groupBy(table.day_column).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("ingestion_date").alias("source_batches"),
        round_total(F.sum("amount")).alias("amount"),
        count_distinct("file").alias("file_count"),
    )
