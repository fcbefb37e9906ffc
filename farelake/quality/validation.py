"""Validation rules for silver trips, applied before aggregation."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, when

from farelake import schemas
from farelake.functions.instants import duration_micros, micros_between
from farelake.functions.measures import finite_or_null
from farelake.plans.layers import TOTAL_AMOUNT_COLUMN
from farelake.plans.trips import (
    MAX_DELIVERY_DELAY,
    MAX_PASSENGERS,
    is_plausible_distance,
    is_possible_duration,
    silver_duration_minutes,
)
from farelake.sources.datasets import read_dataset
from farelake.storage.results import SnapshotTable
from farelake.storage.workspace import Workspace

CLEAN = "streaming_silver.TaxiClean"
REJECTED = "streaming_silver.TaxiRejected"


def rule_violations() -> dict[str, Column]:
    """Return each rule's violation condition. Null, NaN and infinity violate only `missing_value`."""
    distance, fare, total = map(
        finite_or_null, ("trip_distance", "fair_amount", TOTAL_AMOUNT_COLUMN)
    )
    timestamp_cols = ("pickup_datetime", "dropoff_datetime", "ingestion_date")
    required_cols = (
        "vendor_id",
        *timestamp_cols,
        "passenger_count",
        distance,
        fare,
        total,
    )
    age_micros = micros_between("pickup_datetime", "ingestion_date")
    return {
        "missing_value": reduce(or_, map(isnull, required_cols)),
        "bad_duration": ~is_possible_duration(silver_duration_minutes()),
        "bad_clock": ~age_micros.between(0, duration_micros(MAX_DELIVERY_DELAY)),
        "bad_distance": ~is_plausible_distance(distance),
        "bad_passengers": ~col("passenger_count").between(1, MAX_PASSENGERS),
        "negative_amount": (fare < 0) | (total < 0),
    }


def with_rule_violations(silver: DataFrame) -> DataFrame:
    """Add `broken_rules`: comma-separated names of the violated rules, empty for a clean row."""
    violated_rules = (
        when(is_violated, name) for name, is_violated in rule_violations().items()
    )
    return silver.withColumn("broken_rules", concat_ws(",", *violated_rules))


def write_clean_and_rejected_trips(
    silver: DataFrame, workspace: Workspace
) -> tuple[SnapshotTable, SnapshotTable]:
    """Split `silver` into clean and rejected rows, overwrite both tables and return them.

    The rules are cheap enough that scanning silver twice costs less than caching it.
    """
    validated_df = with_rule_violations(silver)
    clean_table = workspace.snapshot_table(CLEAN, schemas.SILVER)
    rejected_table = workspace.snapshot_table(REJECTED, validated_df.schema)
    clean_table.replace(validated_df.filter(col("broken_rules") == ""))
    rejected_table.replace(validated_df.filter(col("broken_rules") != ""))
    return clean_table, rejected_table


def validate_silver_trips(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split silver into clean and rejected tables and return rejected trips with their violations."""
    silver = read_dataset(spark, data_dir, "silver_taxi")
    _, rejected_table = write_clean_and_rejected_trips(
        silver, workspace or Workspace.scratch(spark)
    )
    return rejected_table.read()
