"""Check physical plans for scalability regressions in shuffles, joins and column pruning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from farelake.examples.transforms import bronze_as_batch, gold_as_batch, silver_as_batch
from farelake.geo.zones import fill_missing_pickup_zones
from farelake.jobs import discover_jobs
from farelake.operators import joins
from farelake.plans.layers import bronze_trips
from farelake.quality.feed import feed_sequence_gaps
from farelake.reports.vendors import top_trips_per_vendor
from farelake.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.split(".")[1] in ("quality", "reports", "geo")
}


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(bronze_as_batch, 0), (silver_as_batch, 0), (gold_as_batch, 1)],
)
def test_only_gold_shuffles(spark, folders, job, shuffles):
    plan = get_physical_plan(job(spark, folders["small"]))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_body_is_parsed_once_with_pruned_schema(spark, folders):
    trips = bronze_trips(read_dataset(spark, folders["small"], "trip_messages"))
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_physical_plan(trips.filter("vendorID = 'a' AND passengerCount > 1"))
    # Any other from_json call is a fallback that reparses only the few bodies flagged by the first.
    assert plan.count("from_json") - plan.count("from_json(StructField(arrived") == 1
    assert "startLon" not in plan
    assert "ReadSchema: struct<body:binary>" in plan


def test_envelope_checks_do_not_read_bodies(spark, folders):
    assert "body" not in get_physical_plan(feed_sequence_gaps(spark, folders["small"]))


def test_top_trips_limit_is_applied_before_shuffle(spark, folders):
    plan = get_physical_plan(top_trips_per_vendor(spark, folders["small"]))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_zone_lookup_uses_broadcast_joins(spark, folders):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(fill_missing_pickup_zones(spark, folders["small"]))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


@pytest.mark.parametrize(
    "name",
    [
        "fare_outliers_by_route",
        "fill_missing_pickup_zones",
        "stream_borough_totals",
        "stream_fare_scoring",
    ],
)
def test_shuffle_join_fallback_matches_broadcast_join(
    spark, folders, monkeypatch, name
):
    job = discover_jobs()[name]
    expected = to_sorted_tuples(job(spark, folders["awkward"]))
    monkeypatch.setattr(joins, "fits_broadcast", lambda rows, limit_bytes: False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(job(spark, folders["awkward"]), expected)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_keyless_joins_and_row_wise_python_udfs(
    spark, folders, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(REPORT_JOBS[name](spark, folders["small"])))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", "".join(plans))
