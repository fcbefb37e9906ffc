"""Tests that each job with reference SQL matches DuckDB's rows, column names and types."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from farelake.crosscheck import expected_sql
from farelake.jobs import discover_jobs
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if (Path(inspect.getfile(job)).parent / "sql" / f"{name}.sql").exists()
]

# These columns vary between runs and are covered by other tests.
NONDETERMINISTIC_COLUMNS = {
    "refine_bronze_to_silver": ["ingestion_date"],
    "medallion_end_to_end": ["ingestion_date"],
    "compact_silver_by_day": ["file_count"],
    "compact_live_layers": ["files_before", "files_after"],
}

# Expected row counts for jobs that return rows even when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "setup_layer_tables": 20,
    "profile_bronze_columns": 7,
    "vendor_period_rollup": 1,
}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folders, name, tables):
    job = JOBS[name]
    actual = (
        job(spark, folders[tables])
        .drop(*NONDETERMINISTIC_COLUMNS.get(name, []))
        .toArrow()
    )
    expected = run_sql(expected_sql(job), folders[tables])
    assert len(expected) > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if "examples" not in JOBS[name].__module__]
)
def test_job_handles_empty_tables(spark, folders, name):
    df = JOBS[name](spark, folders["empty"])
    if name == "stream_hop_progress":
        df = df.filter("input_rows > 0")
    assert len(df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
