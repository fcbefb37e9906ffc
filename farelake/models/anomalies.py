"""Anomaly detection for trips and cabs, to find faulty meters and fraud.

A trip is suspicious when its values are inconsistent, not when it is merely long or expensive, so
each signal compares two values. Signals are scaled to robust z-scores using the median and IQR,
which are insensitive to the outliers themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    greatest,
    lit,
    percentile_approx,
    radians,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from farelake.functions.measures import finite_or_null
from farelake.operators.joins import LookupTable
from farelake.operators.ordered import with_global_row_number
from farelake.operators.regression import fit_two_feature_ols
from farelake.plans.trips import (
    AGREED_RATE,
    AIRPORT_RATE,
    CITY_BOUNDS,
    is_metered,
    reported_duration_minutes,
)
from farelake.quality.fares import component_total
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

# Trips scoring at or above this threshold are flagged.
ANOMALY_THRESHOLD = 5.0

# Lower bound on each signal's spread, for signals that are nearly constant across trips.
MIN_SPREAD = {"pace": 0.05, "fare": 0.03, "route": 0.1, "tip": 0.15, "total": 0.05}

# Prior weight: a cab's score stays near the overall rate until it has about this many trips.
PRIOR_TRIPS = 20

_MILES_PER_DEGREE = 69.09
_STANDARD_NORMAL_IQR = 1.349


def score_trips(archive: DataFrame) -> DataFrame:
    """Return each trip's `score` (L2 norm of its z-scores) and `main_signal` (the largest one).

    - `pace`: duration relative to distance
    - `fare`: fare relative to distance and duration, excluding fixed fares
    - `route`: distance relative to the straight line between pickup and drop-off
    - `tip`: tip relative to fare
    - `total`: total relative to the sum of the charges

    A signal with missing inputs counts as 0. `main_signal` is null if all signals are missing.
    """
    signals = materialize(
        archive.select("trip_id", "publisher", *_build_anomaly_signals(archive))
    )
    quartiles = signals.agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
            for name in MIN_SPREAD
        )
    ).first()
    z_scores = {}
    for name, min_spread in MIN_SPREAD.items():
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / _STANDARD_NORMAL_IQR, min_spread)
        z_scores[name] = F.abs(col(name) - median) / spread

    score = sqrt(reduce(add, (z * z for z in map(zeroifnull, z_scores))))
    top_signals = (when(col(name) == greatest(*z_scores), name) for name in z_scores)
    return signals.withColumns(z_scores).select(
        "trip_id",
        "publisher",
        score.alias("score"),
        coalesce(*top_signals).alias("main_signal"),
    )


def rank_cabs(scores: DataFrame) -> DataFrame:
    """Count total and flagged trips per cab, and rank by `cab_score`, the smoothed flag rate."""
    is_flagged = col("score") >= ANOMALY_THRESHOLD
    prior_rate = scores.agg(avg(is_flagged.cast("double"))).first()[0] or 0.0
    smoothed_count = col("cab_flagged_trips") + PRIOR_TRIPS * prior_rate
    smoothed_rate = smoothed_count / (col("cab_trips") + PRIOR_TRIPS)
    cabs = (
        scores.filter(col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(
            count("*").alias("cab_trips"),
            count_if(is_flagged).alias("cab_flagged_trips"),
        )
        .withColumn("cab_score", smoothed_rate)
    )
    return with_global_row_number(cabs, [desc("cab_score"), "publisher"], "cab_rank")


def rank_trips_by_anomaly_score(archive: DataFrame) -> DataFrame:
    """Return every trip with its score, its rank (1 is the most anomalous) and its cab's metrics."""
    scores = score_trips(archive)
    cab_lookup = LookupTable(rank_cabs(scores), ["publisher"], weight="cab_trips")
    ranked = with_global_row_number(scores, [desc("score"), "trip_id"], "trip_rank")
    return cab_lookup.join(ranked, spread_by="trip_id")


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank archived trips and cabs by anomalies in route, duration, distance and charges."""
    return rank_trips_by_anomaly_score(read_dataset(spark, data_dir, "trip_archive"))


def _build_anomaly_signals(archive: DataFrame) -> list[Column]:
    """Build ratio signals using asinh, a log-like transform defined for zero and negative values."""
    miles = finite_or_null("tripdistance")
    fare = finite_or_null("fareamount")
    tip = finite_or_null("tipamount")
    total = finite_or_null("totalamount")
    asinh_miles = asinh(miles)
    asinh_minutes = asinh(reported_duration_minutes())
    asinh_fare = asinh(F.abs(fare))
    metered = archive.filter(is_metered(reported_duration_minutes(), miles, fare))
    fit = fit_two_feature_ols(
        metered, [], asinh_fare, asinh_miles, asinh_minutes
    ).first()
    fare_baseline = (
        asinh_miles
        if fit.rmse is None
        else fit.slope_a * asinh_miles + fit.slope_b * asinh_minutes
    )

    dx = (col("endlon") - col("startlon")) * cos(radians("startlat"))
    dy = col("endlat") - col("startlat")
    straight_line_miles = _MILES_PER_DEGREE * sqrt(dx * dx + dy * dy)
    is_in_bounds = CITY_BOUNDS.holds("startlon", "startlat") & CITY_BOUNDS.holds(
        "endlon", "endlat"
    )
    is_metered_rate = ~coalesce(
        col("ratecodeid").isin(AIRPORT_RATE, AGREED_RATE), lit(False)
    )
    signals = {
        "pace": asinh_minutes - asinh_miles,
        "fare": when(is_metered_rate, asinh_fare - fare_baseline),
        "route": when(is_in_bounds, asinh_miles - asinh(straight_line_miles)),
        "tip": asinh(try_divide(tip, fare)),
        "total": asinh((total - component_total()) / (F.abs(fare) + 1)),
    }
    return [finite_or_null(signal).alias(name) for name, signal in signals.items()]
