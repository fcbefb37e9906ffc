"""One-week forecast of hourly pickups per borough.

The forecast is the borough's weekly level times its share for that hour of the week. Shares based
on few pickups are noisy, so each is shrunk towards a coarser prior: the borough's towards the
city's, and the city's towards its weekday share times its time-of-day share. The prior has less
influence as the sample grows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    when,
)

from farelake.functions.instants import (
    HOUR,
    epoch_millis,
    floor_div,
    duration_millis,
    utc_datetime,
    weekday,
)
from farelake.operators.totals import group_totals
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

HOURS_PER_WEEK = 168

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.95

# Weight of the coarser prior when smoothing a share, as a pseudo-count of pickups.
PRIOR_PICKUPS = 200 * HOURS_PER_WEEK


def forecast_week(
    archive: DataFrame, zones: DataFrame, week_start: datetime, weeks: int
) -> DataFrame:
    """Forecast the 168 hours from `week_start` using the preceding `weeks`, alongside actuals."""
    hourly_counts = materialize(
        _aggregate_by_hour_of_week(archive, zones, week_start, weeks)
    )
    history = col("history")

    def sum_pickups_by(*keys: Column | str) -> Column:
        return F.sum(history).over(Window.partitionBy(*keys))

    # Add-one smoothing over days and hours of the day ensures that no share is zero.
    city_total = hourly_counts.agg(F.sum(history)).first()[0] or 0.0
    day = weekday("hour_start")
    hour_of_day = col("slot") % 24
    day_share = (sum_pickups_by(day) + 1) / (city_total + 7)
    hour_share = (sum_pickups_by(day > 5, hour_of_day) + 1) / (
        sum_pickups_by(day > 5) + 24
    )
    city_share = _smoothed_share(
        sum_pickups_by("slot"), lit(city_total), day_share * hour_share
    )
    borough_share = _smoothed_share(history, sum_pickups_by("borough"), city_share)
    weekly_level = sum_pickups_by("borough") / sum(
        WEEKLY_DECAY**age for age in range(weeks)
    )
    forecast = (weekly_level * borough_share).alias("forecast_pickups")
    return hourly_counts.select("borough", "hour_start", "actual_pickups", forecast)


def forecast_borough_demand(
    spark: SparkSession,
    data_dir: str,
    week_start: datetime = utc_datetime(2024, 1, 22),
    weeks: int = 11,
) -> DataFrame:
    """Forecast one week of hourly pickups per borough from the preceding weeks."""
    archive = read_dataset(spark, data_dir, "trip_archive")
    return forecast_week(
        archive, read_dataset(spark, data_dir, "taxi_zones"), week_start, weeks
    )


def _smoothed_share(pickups: Column, total: Column, prior_share: Column) -> Column:
    return (pickups + PRIOR_PICKUPS * prior_share) / (total + PRIOR_PICKUPS)


def _aggregate_by_hour_of_week(
    archive: DataFrame, zones: DataFrame, week_start: datetime, weeks: int
) -> DataFrame:
    """Return `actual_pickups` and decay-weighted `history` for every borough and hour of the week."""
    start_millis = epoch_millis(week_start)
    week_millis = duration_millis(timedelta(weeks=1))
    pickup_millis = col("tpeppickupdatetime")
    hour = col("hour")
    boroughs = zones.select(
        col("location_id").alias("pulocationid"), "borough"
    ).dropna()
    pickup_counts = group_totals(
        archive.filter(
            pickup_millis.between(
                start_millis - weeks * week_millis, start_millis + week_millis - 1
            )
        ),
        [
            "pulocationid",
            floor_div(pickup_millis - start_millis, duration_millis(HOUR)).alias(
                "hour"
            ),
        ],
        {"pickups": count("*")},
    ).join(boroughs, "pulocationid")
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    zero_counts = (
        boroughs.select("borough").distinct().select("borough", all_hours, lit(0))
    )

    age = -floor_div(hour, HOURS_PER_WEEK) - 1
    weight = when(hour < 0, F.pow(WEEKLY_DECAY, age)).otherwise(0)
    hourly_counts = group_totals(
        pickup_counts.select("borough", "hour", "pickups").union(zero_counts),
        ["borough", pmod(hour, lit(HOURS_PER_WEEK)).alias("slot")],
        {
            "history": F.sum(col("pickups") * weight),
            "actual_pickups": F.sum(when(hour >= 0, col("pickups"))),
        },
    )
    return hourly_counts.withColumn(
        "hour_start",
        timestamp_millis(start_millis + col("slot") * duration_millis(HOUR)),
    )
