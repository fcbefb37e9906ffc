"""Fit per-mile and per-minute vendor tariffs, and score live fares against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p

from farelake.functions.measures import clamp
from farelake.operators.frames import create_small_df
from farelake.operators.joins import LookupTable
from farelake.operators.regression import fit_two_feature_ols
from farelake.plans.layers import bronze_trips
from farelake.plans.trips import (
    MAX_FARE,
    is_metered,
    reported_duration_minutes,
    silver_duration_minutes,
)
from farelake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    POSITION_COLUMNS,
    STRING,
    schema_of,
)
from farelake.sources.datasets import read_dataset, stream_dataset
from farelake.sources.feeds import require_columns
from farelake.storage.workspace import Workspace
from farelake.streaming.runner import LiveResult
from farelake.streaming.sinks import deduplicated_sink
from farelake.streaming.state import deduplicate_stream

FARE_MODEL = "streaming_models.FareTariffs"
FARE_SCORES = "streaming_gold.FareScores"

MIN_TRIPS = 30
PRICE_COLUMNS = ("base_fare", "per_mile", "per_minute")

# One row per vendor with a fitted tariff, plus a citywide fallback row for all other vendors.
MODEL_SCHEMA = schema_of(
    is_city=BOOLEAN,
    vendor_id=STRING,
    trips=BIGINT,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
)

# Fares more than this many standard errors from the citywide fit are excluded from training.
_OUTLIER_ERROR_MULTIPLIER = 2.5


def select_metered_trips(silver_df: DataFrame) -> DataFrame:
    """Select `vendor_id`, `fare`, `miles` and `minutes` where all three measures are plausible."""
    return (
        silver_df.select(
            "vendor_id", "fair_amount", "trip_distance", silver_duration_minutes()
        )
        .toDF("vendor_id", "fare", "miles", "minutes")
        .filter(is_metered("minutes", "miles", "fare"))
    )


def estimate_vendor_tariffs(trips_df: DataFrame) -> DataFrame:
    """Fit a least-squares tariff for each vendor with at least `MIN_TRIPS` trips.

    Expects the output of `select_metered_trips`. Prices are null if there is no unique solution.
    """
    fits_df = fit_two_feature_ols(
        trips_df, ["vendor_id"], col("fare"), col("miles"), col("minutes")
    )
    return (
        fits_df.filter(col("rows") >= MIN_TRIPS)
        .select("vendor_id", "rows", "intercept", "slope_a", "slope_b", "rmse")
        .toDF("vendor_id", "trips", *PRICE_COLUMNS, "rmse")
    )


def train_fare_model(silver_df: DataFrame) -> DataFrame:
    """Fit vendor and citywide tariffs, excluding outliers, and return them in `MODEL_SCHEMA`.

    Inflated fares and extreme distances would bias a plain fit towards the anomalies it should
    detect. An initial log-scale fit, which is much less sensitive to them, identifies the outliers.
    """
    trips_df = select_metered_trips(silver_df)
    fare, miles, minutes = map(col, ("fare", "miles", "minutes"))
    log_fit = fit_two_feature_ols(
        trips_df, [], log1p(fare), log1p(miles), log1p(minutes)
    ).first()
    if log_fit.rmse is not None:
        expected_log_fare = (
            log_fit.intercept
            + log_fit.slope_a * log1p(miles)
            + log_fit.slope_b * log1p(minutes)
        )
        trips_df = trips_df.filter(
            F.abs(log1p(fare) - expected_log_fare)
            <= max(_OUTLIER_ERROR_MULTIPLIER * log_fit.rmse, 0.01)
        )

    city_fit = fit_two_feature_ols(trips_df, [], fare, miles, minutes).first()
    flat_prices = (city_fit.mean_y or 0.0, 0.0, 0.0)
    prices = (
        flat_prices
        if city_fit.rmse is None
        else (city_fit.intercept, city_fit.slope_a, city_fit.slope_b)
    )
    vendors_df = (
        estimate_vendor_tariffs(trips_df)
        .dropna(subset=PRICE_COLUMNS)
        .withColumn("is_city", lit(False))
    )
    fallback_df = create_small_df(
        silver_df.sparkSession, [(True, None, city_fit.rows, *prices)], MODEL_SCHEMA
    )
    return fallback_df.unionByName(vendors_df.drop("rmse"))


def parse_metered_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages into `select_metered_trips` rows, preceded by the feed position columns."""
    fields = [
        "vendorID",
        "tpepPickupDateTime",
        "tpepDropoffDateTime",
        "tripDistance",
        "fareAmount",
    ]
    return (
        bronze_trips(messages_df, fields, keep=POSITION_COLUMNS)
        .select(
            *POSITION_COLUMNS,
            "vendorID",
            "fareAmount",
            "tripDistance",
            reported_duration_minutes(),
        )
        .toDF(*POSITION_COLUMNS, "vendor_id", "fare", "miles", "minutes")
        .filter(is_metered("minutes", "miles", "fare"))
    )


def score_fares(trips_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the feed position, `fare`, `expected_fare` and `excess` for each trip.

    Expects the output of `parse_metered_messages`, either batch or streaming.
    """
    city_tariff = model_df.filter("is_city").first()
    tariff_lookup = LookupTable(
        model_df.filter(~col("is_city")), ["vendor_id"], weight="trips"
    )
    base_fare, per_mile, per_minute = (
        coalesce(name, lit(city_tariff[name])) for name in PRICE_COLUMNS
    )
    expected_fare = base_fare + per_mile * col("miles") + per_minute * col("minutes")
    return (
        tariff_lookup.join(trips_df, spread_by="sequence_number")
        .select(
            *POSITION_COLUMNS,
            "fare",
            clamp(expected_fare, 0.0, MAX_FARE).alias("expected_fare"),
        )
        .withColumn("excess", col("fare") - col("expected_fare"))
    )


def start_fare_scoring_stream(
    messages_df: DataFrame,
    history_df: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> LiveResult:
    """Start a stream that deduplicates messages and scores their fares.

    The model is trained on `history_df` and saved on the first run, then reused.
    """
    require_columns(messages_df, *POSITION_COLUMNS)
    model_table = workspace.snapshot_table(FARE_MODEL, MODEL_SCHEMA)
    if model_table.read().isEmpty():
        model_table.replace(train_fare_model(history_df))
    trips_df = deduplicate_stream(parse_metered_messages(messages_df), POSITION_COLUMNS)
    scores_df = score_fares(trips_df, model_table.read())
    scores_table = workspace.append_table(FARE_SCORES, scores_df.schema)
    query = deduplicated_sink(
        scores_df, scores_table, workspace.checkpoint(scores_table), every
    )
    return LiveResult(query, scores_table.read)


def fit_vendor_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's effective base fare, price per mile and price per minute."""
    return estimate_vendor_tariffs(
        select_metered_trips(read_dataset(spark, data_dir, "silver_taxi"))
    )


def stream_fare_scoring(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train a fare model on silver trips and score the live feed to detect overcharging."""
    messages_df = stream_dataset(spark, data_dir, "trip_messages")
    history_df = read_dataset(spark, data_dir, "silver_taxi")
    return start_fare_scoring_stream(
        messages_df, history_df, workspace or Workspace.scratch(spark)
    ).finish()
