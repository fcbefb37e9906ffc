"""Fleet reports: demand by hour, peak concurrency, idle time and active cab counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
    year,
)

from farelake.functions.instants import (
    HOUR,
    MINUTE,
    epoch_millis_to_exact_timestamp,
    floor_div,
    hour_of_day,
    duration_micros,
    duration_millis,
    millis_between,
    period_index,
    utc_date,
    weekday,
)
from farelake.operators.ordered import (
    SLICE_COLUMN,
    is_hot_key,
    scan_in_order,
    with_even_slices,
)
from farelake.operators.quantiles import exact_quantiles
from farelake.operators.totals import group_totals
from farelake.plans.trips import (
    is_plausible_distance,
    is_possible_duration,
    is_typical_duration,
    reported_duration_minutes,
    silver_duration_minutes,
)
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_weekly_profile(silver: DataFrame) -> DataFrame:
    """Aggregate trips, distance, speed and exact duration quantiles by UTC pickup weekday and hour."""
    trips = silver.select(
        weekday("pickup_datetime").alias("day_of_week"),
        hour_of_day("pickup_datetime").alias("hour_of_day"),
        silver_duration_minutes().alias("minutes"),
        "trip_distance",
    ).filter(is_typical_duration("minutes") & is_plausible_distance("trip_distance"))
    group_keys = ["day_of_week", "hour_of_day"]
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    aggregations = {
        "trips": count("*"),
        "miles": F.sum("trip_distance"),
        "hours": F.sum("minutes") / (HOUR / MINUTE),
    }
    return exact_quantiles(
        trips, group_keys, col("minutes"), quantiles, aggregations
    ).select(
        *group_keys,
        "trips",
        (col("miles") / col("trips")).alias("mean_distance"),
        (col("miles") / col("hours")).alias("speed_mph"),
        *quantiles,
    )


def compute_hourly_peaks(silver: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrent trips and the time it was first reached.

    Trips are split at hour boundaries and treated as starting again in each hour they span. This
    makes hours independent, so a sweep line over the net change per timestamp runs in parallel.
    """
    hour_micros = duration_micros(HOUR)
    pickup = unix_micros("pickup_datetime")
    dropoff = unix_micros("dropoff_datetime")
    hours = sequence(
        period_index("pickup_datetime", HOUR), floor_div(dropoff - 1, hour_micros)
    )
    hour_start = col("hour") * hour_micros
    start_event = struct(
        greatest(pickup, hour_start).alias("at"), lit(1).alias("change")
    )
    end_event = struct(dropoff.alias("at"), lit(-1).alias("change"))
    net_changes = (
        silver.filter(is_possible_duration(silver_duration_minutes()))
        .withColumn("hour", explode(hours))
        .select("hour", inline(array(start_event, end_event)))
        .filter(col("at") < hour_start + hour_micros)
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    concurrent_trips = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peak_sort_key = struct(
        concurrent_trips.alias("trips"), (-col("at")).alias("earliness")
    )
    running_counts = net_changes.withColumn("standing", peak_sort_key)
    peaks = group_totals(running_counts, ["hour"], {"peak": F.max("standing")})
    return peaks.select(
        timestamp_micros(hour_start).alias("hour_start"),
        col("peak.trips").alias("peak_trips"),
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
    )


def compute_cab_idle_times(
    archive: DataFrame, max_idle_time: timedelta = 2 * HOUR
) -> DataFrame:
    """Return one row per idle period between consecutive trips of a cab.

    Each row has the drop-off zone, the idle minutes and whether the next pickup was in that zone.
    Gaps longer than `max_idle_time` (breaks) and negative gaps (overlapping trips) are excluded.
    """
    cab_keys = ["publisher"]
    time_columns = ["tpeppickupdatetime", "tpepdropoffdatetime"]
    reports = archive.dropna(subset=["publisher"]).filter(
        is_possible_duration(reported_duration_minutes())
    )
    is_hot = is_hot_key(reports, cab_keys)
    hot_df = reports.filter(is_hot)
    regular_df = reports.filter(~is_hot)
    # Deduplication and trip ordering share a single shuffle and sort by cab.
    regular_trips = _deduplicate_reports(
        regular_df.repartition(*cab_keys), [*cab_keys, *time_columns]
    )
    # For hot keys, combine duplicates before the shuffle and split the trips into even slices.
    # Fixed time buckets would stay skewed: a clock that reports seconds instead of milliseconds
    # compresses a year into nine hours.
    sliced_trips = with_even_slices(
        _deduplicate_reports(hot_df, [*time_columns, *cab_keys]),
        "tpeppickupdatetime",
        like=hot_df,
    )
    trips_with_next = scan_in_order(
        regular_trips, cab_keys, time_columns, slice_by=None, peek=["pulocationid"]
    ).unionByName(
        scan_in_order(
            sliced_trips,
            cab_keys,
            time_columns,
            col(SLICE_COLUMN),
            peek=["pulocationid"],
        )
    )
    idle_millis = millis_between("tpepdropoffdatetime", "next.tpeppickupdatetime")
    return trips_with_next.filter(
        idle_millis.between(0, duration_millis(max_idle_time))
    ).select(
        col("dolocationid").alias("zone_id"),
        (idle_millis / duration_millis(MINUTE)).alias("minutes"),
        (col("next.pulocationid") == col("dolocationid")).alias("same_zone"),
    )


def idle_time_by_zone(archive: DataFrame) -> DataFrame:
    """Return the count, mean and exact median duration of idle periods per drop-off zone."""
    idle_times = materialize(compute_cab_idle_times(archive))
    aggregations = {
        "waits": count("*"),
        "waited": F.sum("minutes"),
        "same_zone_waits": count_if("same_zone"),
    }
    zone_stats = exact_quantiles(
        idle_times, ["zone_id"], col("minutes"), {"median_minutes": 0.5}, aggregations
    )
    mean_minutes = (col("waited") / col("waits")).alias("mean_minutes")
    return zone_stats.select(
        "zone_id", "waits", mean_minutes, "median_minutes", "same_zone_waits"
    )


def estimate_active_cabs(archive: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct cab counts per pickup day.

    Builds one HyperLogLog sketch per day and unions the daily sketches for the longer windows.
    """
    pickup_day = utc_date(epoch_millis_to_exact_timestamp("tpeppickupdatetime")).alias(
        "pickup_day"
    )
    trips = archive.select(pickup_day, "publisher").dropna()
    # Hash the publisher first, because the sketch ignores empty strings.
    cab_sketch = hll_sketch_agg(xxhash64("publisher"), HLL_LG_CONFIG_K)
    daily_sketches = materialize(
        group_totals(trips, ["pickup_day"], {"trips": count("*"), "cabs": cab_sketch})
    )

    window_end_day = date_add("pickup_day", col("days_later")).alias("pickup_day")
    trailing_counts = group_totals(
        daily_sketches.withColumn("days_later", explode(lit(list(range(7))))),
        [window_end_day],
        {"cabs_7_days": hll_sketch_estimate(hll_union_agg("cabs"))},
    )
    cumulative_counts = scan_in_order(
        daily_sketches.withColumn("cabs_day", hll_sketch_estimate("cabs")),
        keys=[],
        order=["pickup_day"],
        slice_by=year("pickup_day"),
        running={"cabs": hll_union_agg},
    ).withColumn("cabs_to_date", hll_sketch_estimate("cabs"))
    return cumulative_counts.join(trailing_counts, "pickup_day").select(
        "pickup_day", "trips", "cabs_day", "cabs_7_days", "cabs_to_date"
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile demand, trip length and traffic speed by weekday and hour."""
    return compute_weekly_profile(read_dataset(spark, data_dir, "silver_taxi"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent trips per hour, for fleet sizing."""
    return compute_hourly_peaks(read_dataset(spark, data_dir, "silver_taxi"))


def cab_idle_time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long cabs wait for their next fare after a drop-off in each zone."""
    return idle_time_by_zone(read_dataset(spark, data_dir, "trip_archive"))


def approx_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active cabs per day, over the trailing week and to date."""
    return estimate_active_cabs(read_dataset(spark, data_dir, "trip_archive"))


def _deduplicate_reports(reports: DataFrame, dedup_keys: list[str]) -> DataFrame:
    """Deduplicate on `dedup_keys`, keeping the zones of the report with the lowest `trip_id`."""
    first_zones = min_by(struct("pulocationid", "dolocationid"), "trip_id")
    return (
        reports.groupBy(*dedup_keys)
        .agg(first_zones.alias("first_report"))
        .select(*dedup_keys, "first_report.*")
    )
