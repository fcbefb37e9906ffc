"""Examples of the projections, functions and aggregations used to build the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from farelake.functions.instants import (
    epoch_millis_to_timestamp,
    utc_datetime,
    utc_date,
)
from farelake.functions.measures import (
    latest_timestamp,
    narrow_to_int,
    round_total,
    sum_measure,
)
from farelake.operators.columns import (
    conform_schema,
    drop_columns,
    flatten_fields,
    lowercase_columns,
    rename_columns,
)
from farelake.operators.decoding import decode_body, parse_json
from farelake.operators.totals import group_totals
from farelake.plans.layers import (
    SILVER_COLUMN_MAPPING,
    bronze_trips,
    gold_vendor_totals,
    bronze_to_silver,
    with_ingestion_timestamp,
)
from farelake.schemas import BRONZE, POSITION_COLUMNS, TRIP, select_fields
from farelake.sources.datasets import read_dataset


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """`decode_body`: decode each message payload to a string."""
    return decode_body(read_dataset(spark, data_dir, "trip_messages"))


def count_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """`parse_json`: count messages by parse success and by the fields with type mismatches."""
    decoded = decode_body(read_dataset(spark, data_dir, "trip_messages"))
    parsed = parse_json(decoded, "body", TRIP, into="trip", mistyped="mistyped")
    is_parsed = col("trip").isNotNull().alias("readable")
    return group_totals(parsed, [is_parsed, "mistyped"], {"messages": count("*")})


def extract_message_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """`flatten_fields`: extract each message's pickup and dropoff zones from the parsed struct."""
    zone_fields = ["puLocationId", "doLocationId"]
    decoded = decode_body(
        read_dataset(spark, data_dir, "trip_messages"), keep=POSITION_COLUMNS
    )
    parsed = parse_json(decoded, "body", select_fields(TRIP, zone_fields), into="trip")
    return lowercase_columns(
        flatten_fields(parsed, "trip", zone_fields, keep=POSITION_COLUMNS)
    )


def rename_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """`rename_columns`: rename the bronze pass-through columns to their silver names."""
    bronze = read_dataset(spark, data_dir, "bronze_taxi")
    return lowercase_columns(rename_columns(bronze, SILVER_COLUMN_MAPPING))


def drop_archive_cab_and_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """`drop_columns`: drop the cab identifier and exact coordinates from the archive."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return drop_columns(
        archive, ["publisher", "startLon", "startLat", "endLon", "endLat"]
    )


def conform_archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """`conform_schema`: conform the archive to the bronze schema, matching columns by name."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return lowercase_columns(conform_schema(archive, BRONZE))


def convert_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """`epoch_millis_to_timestamp`: convert archived trip times to whole-second timestamps."""
    return read_dataset(spark, data_dir, "trip_archive").select(
        "trip_id",
        epoch_millis_to_timestamp("tpeppickupdatetime").alias("pickup_datetime"),
        epoch_millis_to_timestamp("tpepdropoffdatetime").alias("dropoff_datetime"),
    )


def add_bronze_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """`with_ingestion_timestamp`: add a fixed ingestion time to bronze for a reproducible load."""
    bronze = read_dataset(spark, data_dir, "bronze_taxi")
    return lowercase_columns(
        with_ingestion_timestamp(bronze, clock=lit(utc_datetime(2024, 4, 1)))
    )


def sum_vendor_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """`round_total`: sum fares per vendor, rounding after aggregation."""
    silver = read_dataset(spark, data_dir, "silver_taxi")
    return group_totals(
        silver, ["vendor_id"], {"fares": round_total(sum_measure("fair_amount"))}
    )


def sum_daily_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """`narrow_to_int`: sum passengers per pickup date and cast the total to a 32-bit integer."""
    silver = read_dataset(spark, data_dir, "silver_taxi")
    pickup_day = utc_date("pickup_datetime").alias("pickup_day")
    passengers = narrow_to_int(sum_measure("passenger_count"))
    return group_totals(silver, [pickup_day], {"passengers": passengers})


def aggregate_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """`group_totals`: aggregate trips and passengers by vendor and rate code."""
    measures = {"trips": count("*"), "passengers": sum_measure("passengercount")}
    archive = read_dataset(spark, data_dir, "trip_archive")
    return group_totals(archive, ["vendorid", "ratecodeid"], measures)


def sum_cab_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """`sum_measure`: sum passengers per cab, returning null if all of a cab's counts are null."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return group_totals(
        archive, ["publisher"], {"passengers": sum_measure("passengercount")}
    )


def get_gateway_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """`latest_timestamp`: return the time of the latest message from each gateway."""
    messages = read_dataset(spark, data_dir, "trip_messages")
    last_seen = latest_timestamp("enqueued_time")
    return group_totals(messages, ["partition_key"], {"last_seen": last_seen})


def bronze_as_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """`bronze_trips`: build bronze rows directly from the messages."""
    return lowercase_columns(
        bronze_trips(read_dataset(spark, data_dir, "trip_messages"))
    )


def silver_as_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """`bronze_to_silver`: build silver from the messages, using enqueue time as ingestion time."""
    bronze = bronze_trips(
        read_dataset(spark, data_dir, "trip_messages"), keep=["enqueued_time"]
    )
    return lowercase_columns(bronze_to_silver(bronze, clock=col("enqueued_time")))


def gold_as_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """`gold_vendor_totals`: run all three layers as one plan, with one shuffle and no tables."""
    return lowercase_columns(gold_vendor_totals(silver_as_batch(spark, data_dir)))
