"""Readers for the packaged jobs' input tables, stored in one folder as `<name>.parquet`.

Each table may be a single file or a folder of files, on any file system that Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.sources import NO_FILE_AGE_LIMIT_OPTIONS

DATASET_SCHEMAS = {
    "trip_messages": schemas.MESSAGE,
    "bronze_taxi": schemas.lowercase_schema(schemas.BRONZE),
    "silver_taxi": schemas.lowercase_schema(schemas.SILVER),
    "trip_archive": schemas.ARCHIVE,
    "taxi_zones": schemas.ZONES,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def dataset_glob(data_dir: str, name: str) -> str:
    """Return a glob for an input table, since file streams reject a plain path to a single file."""
    return f"{data_dir}/{{{name}.parquet}}"


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table, reading existing files first and then new files as they arrive.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the batch size.
    """
    # A batch read fails fast on an invalid path; the glob alone would look like an idle stream.
    schema = read_dataset(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).options(
        **NO_FILE_AGE_LIMIT_OPTIONS | options
    )
    return reader.parquet(dataset_glob(data_dir, name))
