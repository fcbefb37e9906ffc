"""Fare audits: reconciliation of trip totals and outlier detection."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from farelake.functions.measures import finite_or_null, is_finite, round_total
from farelake.operators.joins import LookupTable
from farelake.operators.quantiles import exact_quantiles
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

ROUTE_KEYS = ("pulocationid", "dolocationid")

AMOUNT_TOLERANCE = 0.005
FENCE_MARGIN = 0.001
IQR_MULTIPLIER = 1.5

_AMOUNT_PATTERN = r"\A *-?[0-9]{1,9}(\.[0-9]+)? *\z"


def charge_components() -> list[Column]:
    """Return the six components of an archived trip's total, each null if missing or invalid."""
    raw_surcharge = col("improvementsurcharge")
    surcharge = when(
        raw_surcharge.rlike(_AMOUNT_PATTERN), raw_surcharge.try_cast("double")
    )
    charges = ("fareamount", "extra", "mtatax", surcharge, "tipamount", "tollsamount")
    return [
        finite_or_null(charge) if isinstance(charge, str) else charge
        for charge in charges
    ]


def component_total() -> Column:
    """Sum an archived trip's charge components, treating nulls as 0."""
    return reduce(add, map(zeroifnull, charge_components()))


def find_mismatched_totals(archive: DataFrame) -> DataFrame:
    """Return trips whose total differs from the sum of their charges by more than half a cent."""
    expected_total = component_total()
    difference = col("totalamount") - expected_total
    missing_count = reduce(
        add, (charge.isNull().cast("int") for charge in charge_components())
    )
    return archive.filter(
        is_finite("totalamount") & (F.abs(difference) > AMOUNT_TOLERANCE)
    ).select(
        "trip_id",
        col("vendorid").alias("vendor_id"),
        col("totalamount").alias("total_amount"),
        round_total(expected_total).alias("expected_total"),
        round_total(difference).alias("difference"),
        missing_count.alias("missing_components"),
    )


def compute_route_fences(trips_df: DataFrame) -> DataFrame:
    """Compute each route's trip count, median fare and Tukey upper fence using exact quartiles."""
    quartiles = {"q1": 0.25, "median_fare": 0.5, "q3": 0.75}
    count_aggs = {"route_trips": count("*")}
    route_stats_df = exact_quantiles(
        trips_df, ROUTE_KEYS, col("fareamount"), quartiles, count_aggs
    )
    upper_fence = col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1"))
    return route_stats_df.withColumn("upper_fence", upper_fence).drop("q1", "q3")


def find_fare_outliers(archive: DataFrame) -> DataFrame:
    """Return trips whose fare exceeds the Tukey upper fence for their route."""
    fare = col("fareamount")
    paid_df = archive.filter(is_finite(fare) & (fare > 0))
    trips_df = paid_df.select("trip_id", *ROUTE_KEYS, fare).dropna(subset=ROUTE_KEYS)
    fence_lookup = LookupTable(
        materialize(compute_route_fences(trips_df)), ROUTE_KEYS, weight="route_trips"
    )
    joined_df = fence_lookup.join(trips_df, "inner", spread_by="trip_id")
    return joined_df.filter(fare - col("upper_fence") > FENCE_MARGIN)


def audit_fare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose total is not the sum of its components. The layers do not validate this."""
    return find_mismatched_totals(read_dataset(spark, data_dir, "trip_archive"))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fares that are unusually high for their pickup and drop-off zones."""
    return find_fare_outliers(read_dataset(spark, data_dir, "trip_archive"))
