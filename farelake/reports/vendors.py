"""Vendor reports that break down the gold totals by period, trip and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    grouping,
    lit,
    row_number,
    trim,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from farelake.functions.instants import HOUR, period_index, utc_date
from farelake.functions.measures import finite_sum, is_finite, round_total
from farelake.functions.text import ascii_lower
from farelake.operators.joins import join_null_safe
from farelake.operators.ordered import scan_in_order
from farelake.operators.totals import group_totals
from farelake.plans.layers import TOTAL_AMOUNT_COLUMN, finalize_totals, gold_sums
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

# Raw values that cabs send for the two main payment types.
PAYMENT_CODES = {"card": ("1", "card"), "cash": ("2", "cash")}


def build_gold_history(silver: DataFrame) -> DataFrame:
    """Return each vendor's gold row as of every batch that changed it, with a `valid_until` time."""
    aggregations = gold_sums()
    history = scan_in_order(
        group_totals(silver, ["vendor_id", "ingestion_date"], aggregations),
        keys=["vendor_id"],
        order=["ingestion_date"],
        slice_by=period_index("ingestion_date", 6 * HOUR),
        running=dict.fromkeys(aggregations, F.sum),
        peek=[],
    )
    valid_until = col("next.ingestion_date").alias("valid_until")
    return finalize_totals(
        history.select("vendor_id", "ingestion_date", valid_until, *aggregations)
    )


def compute_period_rollup(silver: DataFrame) -> DataFrame:
    """Roll up daily, monthly and all-time vendor totals plus a grand total, labeled by `grain`.

    The coarser grains are built from the daily totals, so each trip is aggregated once.
    """
    measures = {
        "trips": count("*"),
        "amount": finite_sum(TOTAL_AMOUNT_COLUMN),
        "distance": finite_sum("trip_distance"),
        "passengers": F.sum("passenger_count"),
    }
    pickup_day = utc_date("pickup_datetime").alias("pickup_day")
    daily_totals = group_totals(silver, ["vendor_id", pickup_day], measures)
    aggregations = [
        zeroifnull(F.sum("trips")).alias("trips"),
        round_total(F.sum("amount")).alias("amount"),
        round_total(F.sum("distance")).alias("distance"),
        F.sum("passengers").alias("passengers"),
    ]
    keys = ["vendor_id", "pickup_month", "pickup_day"]
    grain = (
        when(grouping("pickup_day") == 0, "day")
        .when(grouping("pickup_month") == 0, "month")
        .otherwise("vendor")
    )
    vendor_totals = (
        daily_totals.withColumn("pickup_month", trunc("pickup_day", "month"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(grain.alias("grain"), *aggregations)
    )
    # Unlike a grouping set, a global aggregate returns one row even for empty input.
    grand_total = daily_totals.agg(lit("all").alias("grain"), *aggregations)
    report = vendor_totals.unionByName(grand_total, allowMissingColumns=True)
    return report.select("grain", *keys, *measures)


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return daily vendor market share and revenue, with 7-day trailing and 7-day lagged revenue."""
    dated_trips = silver.filter(col("pickup_datetime").isNotNull())
    pickup_day = utc_date("pickup_datetime").alias("pickup_day")
    measures = {"trips": count("*"), "revenue": finite_sum(TOTAL_AMOUNT_COLUMN)}
    daily_totals = materialize(
        group_totals(dated_trips, ["vendor_id", pickup_day], measures)
    )
    market_totals = group_totals(
        daily_totals, ["pickup_day"], {"all_trips": F.sum("trips")}
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy(unix_date("pickup_day"))
    trailing_week = vendor_window.rangeBetween(-6, 0)
    same_day_last_week = vendor_window.rangeBetween(-7, -7)
    return daily_totals.join(market_totals, "pickup_day").select(
        "vendor_id",
        "pickup_day",
        "trips",
        (col("trips") / col("all_trips")).alias("trip_share"),
        round_total("revenue").alias("amount"),
        round_total(F.sum("revenue").over(trailing_week)).alias("amount_7_days"),
        round_total(F.sum("revenue").over(same_day_last_week)).alias(
            "amount_week_before"
        ),
    )


def largest_trips(silver: DataFrame, places: int = 5) -> DataFrame:
    """Return each vendor's top `places` trips by total amount, with their share of its revenue.

    Spark applies the limit on `place` in every task before the shuffle, so a large vendor's trips
    never all end up in one partition.
    """
    amount = col("amount")
    paid_trips = silver.withColumnRenamed(TOTAL_AMOUNT_COLUMN, "amount").filter(
        is_finite(amount) & (amount > 0)
    )
    rank_window = Window.partitionBy("vendor_id").orderBy(
        amount.desc(), asc_nulls_last("pickup_datetime"), "ingestion_date"
    )
    top_trips = paid_trips.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    vendor_revenue = group_totals(paid_trips, ["vendor_id"], {"revenue": F.sum(amount)})
    return join_null_safe(top_trips, vendor_revenue, ["vendor_id"]).select(
        "vendor_id",
        "place",
        "amount",
        "pickup_datetime",
        "ingestion_date",
        (amount / col("revenue")).alias("revenue_share"),
    )


def compute_payment_mix(archive: DataFrame) -> DataFrame:
    """Aggregate paid trips, fares, tips and tolls by vendor and payment type (card, cash, other)."""
    normalized_code = ascii_lower(trim("paymenttype"))
    payment_cases = (
        when(normalized_code.isin(*codes), payment)
        for payment, codes in PAYMENT_CODES.items()
    )
    amount_columns = {
        "fares": "fareamount",
        "tips": "tipamount",
        "tolls": "tollsamount",
    }
    totals = group_totals(
        archive.filter(is_finite("fareamount") & (col("fareamount") > 0)),
        [
            col("vendorid").alias("vendor_id"),
            coalesce(*payment_cases, lit("other")).alias("payment"),
        ],
        {
            "trips": count("*"),
            **{name: finite_sum(column) for name, column in amount_columns.items()},
        },
    )
    vendor_trips = F.sum("trips").over(Window.partitionBy("vendor_id"))
    return totals.select(
        "vendor_id",
        "payment",
        "trips",
        (col("trips") / vendor_trips).alias("trip_share"),
        *(round_total(name).alias(name) for name in amount_columns),
        (totals["tips"] / totals["fares"]).alias("tip_rate"),
    )


def gold_history_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the gold totals after every silver batch; gold stores only the latest state."""
    return build_gold_history(read_dataset(spark, data_dir, "silver_taxi"))


def vendor_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gold totals at day, month, vendor and grand total grain."""
    return compute_period_rollup(read_dataset(spark, data_dir, "silver_taxi"))


def vendor_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's daily market share and week-over-week revenue trend."""
    return daily_trend(read_dataset(spark, data_dir, "silver_taxi"))


def top_trips_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's top five trips by total amount."""
    return largest_trips(read_dataset(spark, data_dir, "silver_taxi"))


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's fares, tips, tolls and tip rate by payment type."""
    return compute_payment_mix(read_dataset(spark, data_dir, "trip_archive"))
