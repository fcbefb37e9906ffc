"""Date-partitioned analytics table with a small number of well-sized files per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, spark_partition_id
from pyspark.sql.types import DateType, StructField, StructType

from farelake.functions.measures import clamp
from farelake.operators.columns import conform_schema
from farelake.operators.frames import get_shuffle_partitions
from farelake.operators.joins import LookupTable
from farelake.storage.catalog import register_table, get_table_folder
from farelake.storage.scratch import materialize


class DatePartitionedTable:
    """A managed table with the columns of `schema`, partitioned by the date `day_column`."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, day_column: str
    ):
        self.spark = spark
        self.name = name
        self.day_column = day_column
        self.schema = StructType(
            [*schema.toNullable(), StructField(day_column, DateType())]
        )
        self.folder = get_table_folder(spark, name, suffix="_days")
        self._own_entries = (f"{day_column}=", "_SUCCESS", "_temporary")

    def create(self) -> None:
        """Create the table if it does not exist, preserving any data already in its folder."""
        # An overwrite clears the folder, so it must not contain unrelated files.
        unknown = [
            name for name in self.folder if not name.startswith(self._own_entries)
        ]
        if unknown:
            raise ValueError(
                f"{self.folder.uri} holds {unknown[0]}, which is no part of the table"
            )
        register_table(
            self.spark, self.name, self.schema, [self.day_column], self.folder
        )

    def replace(
        self,
        df: DataFrame,
        min_file_rows: int = 500_000,
        max_file_rows: int = 5_000_000,
    ) -> None:
        """Overwrite the table with `df`. The table is empty while the write is in progress.

        Each day is written by one task to one file. Skewed days, which exceed `max_file_rows` or
        the average row count per core, are salted across multiple tasks.
        """
        df = conform_schema(df, self.schema)
        salt_lookup = LookupTable(
            self._salts(df, min_file_rows, max_file_rows), [self.day_column]
        )
        salted_df = salt_lookup.join(df.withColumn("salt", spark_partition_id()))
        output_df = salted_df.repartition(
            get_shuffle_partitions(self.spark),
            self.day_column,
            col("salt") % col("salts"),
        )
        writer = output_df.select(*self.schema.names).write.option(
            "maxRecordsPerFile", max_file_rows
        )
        writer.insertInto(self.name, overwrite=True)

    def read(self) -> DataFrame:
        """Return all rows. Filtering on the day column enables partition pruning."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_with_file(self) -> DataFrame:
        """Return all rows, with each row's source file name in a `file` column."""
        return self.read().withColumn("file", col("_metadata.file_name"))

    def _salts(self, df: DataFrame, min_rows: int, max_rows: int) -> DataFrame:
        """Return the salt count for each skewed day: at most one row per `min_rows` input rows."""
        counts = df.groupBy(self.day_column).count()
        rows_per_core = (
            counts.agg(F.sum("count")).scalar()
            / self.spark.sparkContext.defaultParallelism
        )
        num_salts = ceil(col("count") / clamp(rows_per_core, min_rows, max_rows)).alias(
            "salts"
        )
        return materialize(
            counts.select(self.day_column, num_salts).filter(col("salts") > 1)
        )
