"""Tests for model accuracy on held-out data, target leakage, and robustness to extreme input."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from farelake.crosscheck import expected_sql
from farelake.functions.instants import EPOCH, epoch_millis, utc_datetime
from farelake.medallion.jobs import parse_all_trip_fields
from farelake.models.anomalies import ANOMALY_THRESHOLD, score_unusual_trips
from farelake.models.demand import forecast_borough_demand
from farelake.models.tariffs import stream_fare_scoring
from farelake.models.trips import predict_card_tipping, predict_trip_duration
from tests.awkward_tables import write_tables
from tests.support import (
    NOON,
    append_input_file,
    assert_same_rows,
    message,
    read_rows,
    records,
    run_sql,
)

TEST_START_MILLIS = epoch_millis(utc_datetime(2024, 1, 15))
FORECAST_START_MILLIS = epoch_millis(utc_datetime(2024, 1, 22))

TRIP_DURATIONS_SQL = """
    SELECT trip_id, (tpepdropoffdatetime::HUGEINT - tpeppickupdatetime) / 60000 AS minutes
    FROM trip_archive
    WHERE minutes BETWEEN 1 AND 360 AND tripdistance > 0 AND tripdistance <= 200
"""


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_trip_duration_predictions(spark, folders, tables):
    result = as_pandas(predict_trip_duration(spark, folders[tables]))
    held_out = run_sql(
        f"{TRIP_DURATIONS_SQL} AND tpeppickupdatetime >= {TEST_START_MILLIS}",
        folders[tables],
    )
    assert_same_rows(zip(result.trip_id, result.actual_minutes), held_out)
    assert result.predicted_minutes.between(1, 361).all()
    if tables == "sample":
        training = run_sql(
            f"{TRIP_DURATIONS_SQL} AND tpeppickupdatetime < {TEST_START_MILLIS}",
            folders[tables],
        )
        baseline_mae = (
            (result.actual_minutes - np.median(training["minutes"])).abs().mean()
        )
        assert (
            result.actual_minutes - result.predicted_minutes
        ).abs().mean() <= 0.4 * baseline_mae


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_card_tipping_predictions(spark, folders, tables):
    result = as_pandas(predict_card_tipping(spark, folders[tables]))
    held_out_sql = f"""
        SELECT trip_id, tipamount > 0 FROM trip_archive
        WHERE paymenttype = '1' AND isfinite(tipamount) AND tipamount >= 0
            AND tpeppickupdatetime >= {TEST_START_MILLIS}
    """
    assert_same_rows(
        zip(result.trip_id, result.tipped), run_sql(held_out_sql, folders[tables])
    )
    assert result.tip_probability.between(0, 1).all()
    if tables == "sample":
        positives = result.tipped.sum()
        negatives = (~result.tipped).sum()
        roc_auc = (
            result.tip_probability.rank()[result.tipped].mean() - (positives + 1) / 2
        ) / negatives
        assert roc_auc >= 0.72
        assert abs(result.tip_probability.mean() - result.tipped.mean()) <= 0.07


@pytest.mark.parametrize("tables", ["small", "sample", "awkward"])
def test_borough_demand_forecast(spark, folders, tables):
    zones = read_rows(folders[tables], "taxi_zones")
    borough_by_zone = {zone["location_id"]: zone["borough"] for zone in zones}
    pickups = Counter(
        (
            borough_by_zone.get(trip["pulocationid"]),
            trip["tpeppickupdatetime"] // 3_600_000,
        )
        for trip in read_rows(folders[tables], "trip_archive")
        if trip["tpeppickupdatetime"] is not None
    )
    result = records(forecast_borough_demand(spark, folders[tables]))
    assert len(result) == 168 * len(set(borough_by_zone.values()) - {None})
    model_sse = baseline_sse = 0.0
    for row in result:
        hour = (row["hour_start"] - EPOCH) // timedelta(hours=1)
        assert row["actual_pickups"] == pickups[row["borough"], hour]
        assert 0 <= row["forecast_pickups"] < math.inf
        model_sse += (row["forecast_pickups"] - row["actual_pickups"]) ** 2
        baseline_sse += (
            pickups[row["borough"], hour - 168] - row["actual_pickups"]
        ) ** 2
    if tables != "awkward":
        assert model_sse <= 0.75 * baseline_sse


@pytest.mark.parametrize("tables", ["small", "sample", "awkward"])
def test_fare_scores(spark, folders, tables):
    result = as_pandas(stream_fare_scoring(spark, folders[tables]))
    valid_trip_filter = """
        minutes BETWEEN 1 AND 360 AND miles > 0 AND miles <= 200 AND fare > 0 AND fare <= 500
    """
    valid_trips_sql = f"""
        SELECT DISTINCT partition_id, sequence_number, fare FROM (
            SELECT *, fareamount AS fare, tripdistance AS miles,
                (tpepdropoffdatetime::HUGEINT - tpeppickupdatetime) / 60000 AS minutes
            FROM ({expected_sql(parse_all_trip_fields)})
        ) WHERE {valid_trip_filter}
    """
    scored_rows = zip(result.partition_id, result.sequence_number, result.fare)
    assert_same_rows(scored_rows, run_sql(valid_trips_sql, folders[tables]))
    assert np.allclose(result.excess, result.fare - result.expected_fare)
    if tables != "awkward":
        median_fare_sql = f"""
            SELECT median(fare) FROM (
                SELECT fair_amount AS fare, trip_distance AS miles,
                    (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60 AS minutes
                FROM silver_taxi
            ) WHERE {valid_trip_filter}
        """
        baseline_mae = (
            (result.fare - run_sql(median_fare_sql, folders[tables])[0][0].as_py())
            .abs()
            .mean()
        )
        assert result.excess.abs().mean() <= 0.3 * baseline_mae


def test_fare_model_is_reused_after_restart(spark, workspace, tmp_path):
    base_trip = dict(
        pickup_datetime=NOON,
        dropoff_datetime=NOON + timedelta(minutes=5),
        trip_distance=1,
    )
    body = {"tpepPickupDateTime": 0, "tpepDropoffDateTime": 300_000, "tripDistance": 1}
    for seq, fare in enumerate([10.0, 90.0]):
        append_input_file(tmp_path, "silver_taxi", [{**base_trip, "fair_amount": fare}])
        append_input_file(
            tmp_path, "trip_messages", [message({**body, "fareAmount": fare}, seq)]
        )
        scores = stream_fare_scoring(spark, str(tmp_path), workspace)
    assert_same_rows(
        scores.select("fare", "expected_fare"), [(10.0, 10.0), (90.0, 10.0)]
    )


@pytest.mark.parametrize(
    ("job", "held_out_from", "answers", "key"),
    [
        (predict_trip_duration, TEST_START_MILLIS, {"fareamount": 1.0}, "trip_id"),
        (
            predict_card_tipping,
            TEST_START_MILLIS,
            {"tipamount": 0.0, "totalamount": 0.0},
            "trip_id",
        ),
        (
            forecast_borough_demand,
            FORECAST_START_MILLIS,
            {"pulocationid": "1"},
            "hour_start",
        ),
    ],
)
def test_no_target_leakage(spark, folders, tmp_path, job, held_out_from, answers, key):
    archive = read_rows(folders["small"], "trip_archive")
    for trip in archive:
        if held_out_from <= (trip["tpeppickupdatetime"] or 0) < 2**62:
            trip.update(
                answers, tpepdropoffdatetime=trip["tpeppickupdatetime"] + 120_000
            )
    zones = read_rows(folders["small"], "taxi_zones")
    original_df = job(spark, folders["small"])
    altered_df = job(
        spark, write_tables(tmp_path, trip_archive=archive, taxi_zones=zones)
    )
    columns = [key, original_df.columns[-1]]
    assert_same_rows(
        altered_df.join(original_df, key, "semi").select(*columns),
        original_df.select(*columns),
    )


@pytest.mark.parametrize("training_trips", [0, 1, 40])
@pytest.mark.parametrize("job", [predict_trip_duration, predict_card_tipping])
def test_predictions_with_empty_or_constant_training_data(
    spark, tmp_path, job, training_trips
):
    base_trip = {"tripdistance": 2.0, "paymenttype": "1", "tipamount": 1.0}
    archive = [
        dict(
            base_trip,
            trip_id=trip_id,
            tpeppickupdatetime=pickup,
            tpepdropoffdatetime=pickup + 600_000,
        )
        for trip_id, pickup in enumerate([0] * training_trips + [TEST_START_MILLIS])
    ]
    ((_, _, prediction),) = job(
        spark, write_tables(tmp_path, trip_archive=archive)
    ).collect()
    assert 0 < prediction < math.inf


def test_cab_with_inflated_fares_ranks_most_anomalous(spark, folders, tmp_path):
    archive = read_rows(folders["sample"], "trip_archive")
    paid_trips = [
        trip
        for trip in archive
        if 5 < (trip["fareamount"] or 0) < (trip["totalamount"] or 0)
    ]
    for trip in paid_trips[::200]:
        trip["publisher"] = "rigged"
        trip["totalamount"] += 2 * trip["fareamount"]
        trip["fareamount"] *= 3
    result = as_pandas(
        score_unusual_trips(spark, write_tables(tmp_path, trip_archive=archive))
    )
    inflated_trips = result[result.publisher == "rigged"]
    assert set(inflated_trips.cab_rank) == {1}
    assert (
        (inflated_trips.score >= ANOMALY_THRESHOLD)
        & (inflated_trips.main_signal == "fare")
    ).mean() > 0.8
    assert (result.score >= ANOMALY_THRESHOLD).mean() < 0.08


def test_every_trip_has_finite_score_and_unique_rank(spark, folders):
    result = as_pandas(score_unusual_trips(spark, folders["awkward"])).sort_values(
        "trip_rank"
    )
    num_trips = len(read_rows(folders["awkward"], "trip_archive"))
    assert list(result.trip_rank) == list(range(1, num_trips + 1))
    assert np.isfinite(result.score).all() and result.score.is_monotonic_decreasing
