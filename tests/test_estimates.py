"""Tests that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from farelake.live.vendors import keep_amount_quantiles
from farelake.plans.layers import TOTAL_AMOUNT_COLUMN
from farelake.reports.fleet import approx_active_cabs
from farelake.sources.datasets import stream_dataset
from tests.awkward_tables import write_tables
from tests.support import append_input_file, read_rows, records

MILLIS_PER_DAY = 86_400_000


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_amount_quantiles_are_within_rank_error_bound(
    spark, workspace, folders, tmp_path, tables
):
    rng = random.Random(2)
    sorted_amounts = sorted(rng.lognormvariate(3, 1) for _ in range(60_000))
    rows = read_rows(folders[tables], "silver_taxi")
    rows += [
        {"vendor_id": "17", TOTAL_AMOUNT_COLUMN: amount} for amount in sorted_amounts
    ]
    for start in range(0, len(rows), 15_000):
        append_input_file(tmp_path, "silver_taxi", rows[start : start + 15_000])
    silver = stream_dataset(spark, str(tmp_path), "silver_taxi", maxFilesPerTrigger="1")
    result = records(keep_amount_quantiles(silver, workspace).finish())

    amounts_by_vendor = defaultdict(list)
    for row in rows:
        if row[TOTAL_AMOUNT_COLUMN] is not None and math.isfinite(
            row[TOTAL_AMOUNT_COLUMN]
        ):
            amounts_by_vendor[row["vendor_id"]].append(row[TOTAL_AMOUNT_COLUMN])
    assert len(result) == len(amounts_by_vendor)
    for vendor in result:
        amounts = sorted(amounts_by_vendor[vendor["vendor_id"]])
        count = len(amounts)
        assert vendor["trips"] == count
        assert vendor["p50"] <= vendor["p90"] <= vendor["p99"]
        for column, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((p - 0.005) * count), 1)
            max_rank = min(math.ceil((p + 0.005) * count) + 1, count)
            assert amounts[min_rank - 1] <= vendor[column] <= amounts[max_rank - 1]


@pytest.mark.parametrize("tables", ["sample", "awkward", "many cabs"])
def test_active_cab_estimates_are_within_five_percent(spark, folders, tmp_path, tables):
    if tables in folders:
        folder = folders[tables]
    else:
        trips = [
            {"publisher": f"cab-{cab}", "tpeppickupdatetime": day * MILLIS_PER_DAY}
            for day in (*range(360, 372), 378, 900)
            for cab in range(day * 3000, day * 3000 + 9000)
        ]
        folder = write_tables(tmp_path, trip_archive=trips)
    cabs_by_day = defaultdict(list)
    for trip in read_rows(folder, "trip_archive"):
        pickup_millis = trip["tpeppickupdatetime"]
        if (
            trip["publisher"] is not None
            and pickup_millis is not None
            and abs(pickup_millis) < 1e15
        ):
            cabs_by_day[
                date(1970, 1, 1) + timedelta(days=pickup_millis // MILLIS_PER_DAY)
            ].append(trip["publisher"])

    result = records(approx_active_cabs(spark, folder))
    assert sorted(row["pickup_day"] for row in result) == sorted(cabs_by_day)
    for row in result:
        assert row["trips"] == len(cabs_by_day[row["pickup_day"]])
        for column, window_days in (
            ("cabs_day", 1),
            ("cabs_7_days", 7),
            ("cabs_to_date", math.inf),
        ):
            days = (
                day
                for day in cabs_by_day
                if 0 <= (row["pickup_day"] - day).days < window_days
            )
            exact_count = len({cab for day in days for cab in cabs_by_day[day]})
            assert abs(row[column] - exact_count) <= max(0.05 * exact_count, 2)
