"""Tests that cab idle times are the same with and without splitting hot keys into slices."""

from __future__ import annotations

import random

from farelake.crosscheck import expected_sql
from farelake.operators.ordered import is_hot_key
from farelake.reports.fleet import (
    cab_idle_time_by_zone,
    compute_cab_idle_times,
    idle_time_by_zone,
)
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)

FLEET_TRIPS = [
    (f"cab{cab_index}", start, start + 10)
    for cab_index in range(300)
    for start in (0, 15)
]


def make_archive_rows(trips: list[tuple]) -> list[dict]:
    """Build archive rows from (cab, pickup minute, drop-off minute), with random IDs and zones."""
    rng = random.Random(5)
    zones = ["1", "2", "", None]
    return [
        {
            "trip_id": trip_id,
            "publisher": cab,
            "tpeppickupdatetime": start and start * 60_000,
            "tpepdropoffdatetime": end and end * 60_000,
            "pulocationid": rng.choice(zones),
            "dolocationid": rng.choice(zones),
        }
        for trip_id, (cab, start, end) in zip(
            rng.sample(range(len(trips)), len(trips)), trips
        )
    ]


def test_unskewed_trips_are_shuffled_and_sorted_once(spark):
    plan = get_physical_plan(
        compute_cab_idle_times(
            make_dataframe(spark, "trip_archive", make_archive_rows(FLEET_TRIPS))
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_edge_cases_match_sql_for_hot_and_regular_keys(spark, tmp_path):
    # Synthetic trips: duplicates, overlaps, invalid timestamps, and gaps of 0, 120 and 121 minutes.
    edge_cases = [(0, 10)] * 3 + [
        (10, 20),
        (10, 25),
        (145, 150),
        (145, 150),
        (271, 280),
        (275, 290),
    ]
    edge_cases += [
        (300, 300),
        (310, 305),
        (None, 320),
        (330, None),
        (340, 701),
        (350, 710),
        (715, 720),
    ]
    trips = FLEET_TRIPS + [
        (cab, *times)
        for cab in ("hot", "stuck", "plain", "", None)
        for times in edge_cases
    ]
    trips += [("hot", start, start + 4) for start in range(1000, 8000, 7)]
    trips += [("stuck", 145, 150)] * 1000
    rows = make_archive_rows(trips)
    rows += rows[::7]

    archive = make_dataframe(spark, "trip_archive", rows)
    hot_keys = to_sorted_tuples(
        archive.filter(is_hot_key(archive, ["publisher"]))
        .select("publisher")
        .distinct()
    )
    assert hot_keys == [("hot",), ("stuck",)]
    data_dir = write_tables(tmp_path, trip_archive=rows)
    # The reference SQL assumes unique trip IDs, so exclude the exact duplicates from its input.
    (tmp_path / "unique").mkdir()
    deduplicated_dir = write_tables(
        tmp_path / "unique", trip_archive=rows[: len(trips)]
    )
    expected = run_sql(expected_sql(cab_idle_time_by_zone), deduplicated_dir)
    assert_same_rows(cab_idle_time_by_zone(spark, data_dir), expected)


def test_idle_time_is_empty_without_valid_trips(spark):
    for trips in ([], [(None, 0, 10), (None, 15, 20)]):
        assert idle_time_by_zone(
            make_dataframe(spark, "trip_archive", make_archive_rows(trips))
        ).isEmpty()
