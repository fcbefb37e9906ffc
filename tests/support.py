"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.functions.instants import utc_datetime
from farelake.sources.datasets import DATASET_SCHEMAS

NOON = utc_datetime(2024, 4, 1, 12)


def message(body: dict | str | bytes | None, number: int = 0, **envelope) -> dict:
    """Build a broker message with the given body, sequence number and envelope overrides."""
    if isinstance(body, dict):
        body = json.dumps(body)
    if isinstance(body, str):
        body = body.encode()
    defaults = dict(
        partition_id="0", enqueued_time=NOON, partition_key="gw", publisher="cab"
    )
    return {"sequence_number": number, **defaults, **envelope, "body": body}


def make_arrow_table(dataset: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the dataset's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(DATASET_SCHEMAS[dataset]))


def make_dataframe(
    spark: SparkSession, dataset: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(dataset, rows), DATASET_SCHEMAS[dataset]
    )


def append_input_file(
    folder: Path, dataset: str, rows: Iterable[dict] | pa.Table
) -> None:
    """Append rows to an input table by atomically adding a Parquet file to its directory."""
    table_dir = folder / f"{dataset}.parquet"
    table_dir.mkdir(exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    temp_path = target_path.with_name(f".{target_path.name}")
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(dataset, rows),
        temp_path,
    )
    temp_path.rename(target_path)


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def read_rows(folder: str, dataset: str) -> list[dict]:
    return pq.read_table(f"{folder}/{dataset}.parquet").to_pylist()


def records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = (record.values() for record in rows.to_pylist())
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets, treating NaNs as equal and allowing rounding error."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over a folder of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (2, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
