"""Examples of creating, reading and truncating tables, each in a temporary workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.operators.columns import lowercase_columns
from farelake.plans.layers import gold_vendor_totals
from farelake.sources.datasets import read_dataset
from farelake.storage.tables import scan_table
from farelake.storage.workspace import Workspace


def save_totals_in_new_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """`create_namespace`: create a namespace at its own location and use it with `saveAsTable`."""
    workspace = Workspace.scratch(spark)
    table_name = f"{workspace.namespace('reports')}.vendor_totals"
    totals = gold_vendor_totals(read_dataset(spark, data_dir, "silver_taxi"))
    totals.write.saveAsTable(table_name, "parquet")
    return lowercase_columns(spark.table(table_name))


def create_table_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """`Table.create`: show that table creation is idempotent and preserves existing rows."""
    table = Workspace.scratch(spark).append_table("examples.Bronze", schemas.BRONZE)
    table.insert(read_dataset(spark, data_dir, "bronze_taxi"))
    table.create()
    return lowercase_columns(table.read())


def scan_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """`scan_table`: load bronze and the archive, then read both back with the declared schema."""
    table = Workspace.scratch(spark).append_table("examples.Bronze", schemas.BRONZE)
    for dataset in ("bronze_taxi", "trip_archive"):
        table.insert(read_dataset(spark, data_dir, dataset))
    return lowercase_columns(scan_table(spark, table.name))


def purge_and_reload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """`Table.purge`: truncate a bronze table, keeping its definition, then load the archive."""
    table = Workspace.scratch(spark).append_table("examples.Bronze", schemas.BRONZE)
    table.insert(read_dataset(spark, data_dir, "bronze_taxi"))
    table.purge()
    table.insert(read_dataset(spark, data_dir, "trip_archive"))
    return lowercase_columns(table.read())
