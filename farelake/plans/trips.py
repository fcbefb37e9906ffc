"""Trip plausibility checks and thresholds shared by reports and models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farelake.functions import as_column
from farelake.functions.geometry import BoundingBox
from farelake.functions.instants import (
    MINUTE,
    duration_micros,
    micros_between,
    duration_millis,
    millis_between,
)

MIN_TYPICAL_DURATION = timedelta(minutes=1)
MAX_TRIP_DURATION = timedelta(hours=6)
MAX_DELIVERY_DELAY = timedelta(hours=720)
MAX_MILES = 200
MAX_FARE = 500
MAX_PASSENGERS = 8

# Rate codes for non-metered fares.
AIRPORT_RATE, AGREED_RATE = 2, 5

CITY_BOUNDS = BoundingBox(west=-41.12, south=36.0, east=-40.88, north=36.2)


def silver_duration_minutes() -> Column:
    """Return the duration of a silver trip in fractional minutes."""
    return micros_between("pickup_datetime", "dropoff_datetime") / duration_micros(
        MINUTE
    )


def reported_duration_minutes() -> Column:
    """Return the duration of a bronze or archived trip in minutes, from its epoch milliseconds."""
    return millis_between(
        "tpepPickupDateTime", "tpepDropoffDateTime"
    ) / duration_millis(MINUTE)


def is_possible_duration(minutes: Column | str) -> Column:
    """Check that the duration is positive and at most `MAX_TRIP_DURATION`."""
    return _is_positive_within_limit(minutes, MAX_TRIP_DURATION / MINUTE)


def is_typical_duration(minutes: Column | str) -> Column:
    """Check that the duration is both possible and long enough for speed and fare analysis."""
    return as_column(minutes).between(
        MIN_TYPICAL_DURATION / MINUTE, MAX_TRIP_DURATION / MINUTE
    )


def is_plausible_distance(miles: Column | str) -> Column:
    """Check that the distance is positive and at most `MAX_MILES`."""
    return _is_positive_within_limit(miles, MAX_MILES)


def is_metered(
    minutes: Column | str, miles: Column | str, fare: Column | str
) -> Column:
    """Check that duration, distance and fare are all plausible, so they can be analyzed together."""
    is_plausible_fare = _is_positive_within_limit(fare, MAX_FARE)
    return (
        is_typical_duration(minutes) & is_plausible_distance(miles) & is_plausible_fare
    )


def pickup_points(archive: DataFrame, bounds: BoundingBox = CITY_BOUNDS) -> DataFrame:
    """Return the longitude `x` and latitude `y` of each pickup within `bounds`."""
    in_bounds_df = archive.filter(bounds.holds("startlon", "startlat"))
    return in_bounds_df.select(col("startlon").alias("x"), col("startlat").alias("y"))


def _is_positive_within_limit(value: Column | str, limit: float) -> Column:
    return (as_column(value) > 0) & (as_column(value) <= limit)
