"""Append-only tables that can also be used as streaming sources.

Spark's file source tracks files by path, so compacted or filtered files *reuse existing paths*.
Streams that have already processed those paths skip the rewritten files; new streams read them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    floor,
    isnull,
    lit,
    md5,
    some,
    spark_partition_id,
    str_to_map,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from farelake.functions.instants import utc_date
from farelake.operators.columns import conform_schema
from farelake.operators.frames import get_shuffle_partitions, create_small_df
from farelake.operators.joins import LookupTable
from farelake.sources import NO_FILE_AGE_LIMIT_OPTIONS
from farelake.storage.catalog import to_sql_literal
from farelake.storage.folders import Folder, unique_name
from farelake.storage.readers import (
    READERS_FOLDER,
    TableConsumer,
    relative_file_path,
    get_table_consumers,
)
from farelake.storage.rewrites import Rewrite
from farelake.storage.scratch import scratch_space
from farelake.storage.tables import (
    LOAD_ID_COLUMN,
    PartitionSpec,
    Table,
    parse_partition_path,
)

LOAD_DAY_COLUMN = "load_day"

TARGET_FILE_BYTES = 128 << 20

_SALTS_PER_DAY = 8


class UnreadRows(RuntimeError):
    """Raised when an operation would remove files that a streaming consumer has not yet read."""


def read_table_stream(
    spark: SparkSession, name: str, ignore_deletes: bool = True, **options: str
) -> DataFrame:
    """Stream an append-only table by its catalog name. See `AppendTable.stream`."""
    if LOAD_DAY_COLUMN not in spark.table(f"{name}_loads").columns:
        raise ValueError(
            f"{name} is not an append-only table, so it cannot be streamed"
        )
    return AppendTable(spark, name, spark.table(name).schema).stream(
        ignore_deletes, **options
    )


class AppendTable(Table):
    """An append-only table that is written in loads and can be read as a stream.

    Rows are partitioned by the UTC date of the timestamp column `dated_by`, or by write date if it
    is not set. Old partitions can be dropped without rewriting files, so streams never reprocess
    retained rows. With `awaits_reader`, all rows count as unread until the table has a consumer.

    Do not run `replace`, `compact` or `delete_where` concurrently. Queries fail briefly while they
    swap files. After a crash mid-swap, queries keep failing until one of them is called again.
    """

    partition_columns = (LOAD_ID_COLUMN, LOAD_DAY_COLUMN)

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        dated_by: str | None = None,
        awaits_reader: bool = False,
    ):
        super().__init__(spark, name, schema)
        self.dated_by = dated_by
        self.awaits_reader = awaits_reader
        self._additions = self.folder / "_added_columns"

    def create(self) -> None:
        """Create the table if it does not exist, including any columns added by `widen`."""
        table_existed = self.spark.catalog.tableExists(self.name)
        super().create()
        (self.folder / READERS_FOLDER).make()
        for name in self._additions.names():
            self._add_columns(
                self.spark.read.parquet((self._additions / name).uri).schema
            )
        if not table_existed and Rewrite(self.folder).is_unfinished():
            self._refuse_queries()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append a batch without shuffling. This is a no-op if `load_id` already exists."""
        self._publish(df, load_id)

    def insert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Bulk insert rows that may span many days. This is a no-op if `load_id` already exists."""
        self._publish(self._by_day(df), load_id or f"bulk-{unique_name()}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        This starts a new table generation. Streams that read the previous one cannot resume.
        """
        self.require_idle()
        self.require_unfollowed()
        self.finish_rewrite()
        with self.folder.staging() as staging_dir:
            has_rows = self._write(
                self._by_day(conform_schema(df, self.schema)), staging_dir / "rows"
            )
            moves = (
                {"rows": f"{LOAD_ID_COLUMN}=bulk-{unique_name()}"} if has_rows else {}
            )
            Rewrite(self.folder).begin_next(
                staging_dir, list(self._partitions()), moves, new_rows=True
            )
        self.finish_rewrite()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each day's small files that all consumers have read. Streams can keep running.

        A new file starts whenever the day's cumulative size crosses a multiple of `file_bytes`.
        """
        self.finish_rewrite()
        consumers = get_table_consumers(self.folder)
        files = self.files()
        unread_partitions = (
            self.unread_files(files).select(LOAD_ID_COLUMN, LOAD_DAY_COLUMN).distinct()
        )
        files = files.join(
            unread_partitions.withColumn("unread", lit(True)),
            [LOAD_ID_COLUMN, LOAD_DAY_COLUMN],
            "left",
        )
        # Large files and files in unread partitions get a null size, and so no bin or target.
        eligible_bytes = when(
            (col("bytes") < file_bytes / 2) & isnull("unread"), col("bytes")
        )
        preceding_bytes = (
            F.sum(eligible_bytes).over(
                Window.partitionBy(LOAD_DAY_COLUMN).orderBy("file")
            )
            - eligible_bytes
        )
        files = files.withColumn("number", floor(preceding_bytes / file_bytes))
        bin_window = Window.partitionBy(LOAD_DAY_COLUMN, "number")
        target = when(
            count("number").over(bin_window) > 1, F.min("file").over(bin_window)
        )
        self._rewrite(files.withColumn("target", target), lit(True), consumers)

    def delete_where(self, condition: Column) -> None:
        """Delete matching rows by rewriting the affected files. Streams do not reprocess any rows."""
        self.require_unfollowed()
        self.finish_rewrite()
        affected_files = (
            self._read_files(self.folder.uri)
            .filter(condition)
            .select("_file")
            .distinct()
        )
        targets = affected_files.selectExpr("_file AS file", "_file AS target")
        files = self.files().join(targets, "file", "left")
        self._rewrite(
            files, ~coalesce(condition, lit(False)), get_table_consumers(self.folder)
        )

    def finish_rewrite(self) -> None:
        """Complete the pending file swap, if there is one."""
        rewrite = Rewrite(self.folder)
        if rewrite.is_unfinished():
            self._refuse_queries()
            rewrite.finish(self._delete, self._announce)

    def expire(self, before: date, force: bool = False) -> None:
        """Delete partitions older than `before`. Streams keep running and do not retract rows.

        Unless `force` is set, raises `UnreadRows` if a consumer has not read all of them.
        """
        if isinstance(before, datetime):
            raise TypeError("rows expire by whole days: pass a date")
        self.finish_rewrite()
        unread = self.unread_files().filter(col(LOAD_DAY_COLUMN) < before.isoformat())
        if not force and (file := unread.first()):
            raise UnreadRows(
                f"{self.name} has unread rows of {file[LOAD_DAY_COLUMN]}; catch up, or force it"
            )
        self._delete(
            spec
            for spec in self._partitions()
            if spec[LOAD_DAY_COLUMN] < before.isoformat()
        )

    def purge(self) -> None:
        """Delete all rows, including unread ones, keeping the table definition and stream progress."""
        self.finish_rewrite()
        super().purge()

    def widen(self, schema: StructType) -> None:
        """Add the columns of `schema` that are missing from the table. They are null in existing rows."""
        self.require_idle()
        new_fields = _find_missing_fields(self.schema.names, schema)
        if new_fields:
            # Record the new columns in an empty Parquet file, in case the catalog is not persistent.
            with self.folder.staging() as staging_dir:
                create_small_df(self.spark, [], new_fields).write.parquet(
                    staging_dir.uri
                )
                staging_dir.move_to(
                    self._additions.make() / f"{len(self._additions.names()):04d}"
                )
            self._add_columns(new_fields)

    def read(self) -> DataFrame:
        """Return all committed rows with the declared columns."""
        if Rewrite(self.folder).is_unfinished():
            raise RuntimeError(
                f"{self.name} is being rewritten; if that broke off, run it again"
            )
        return super().read()

    def read_with_load(self) -> DataFrame:
        """Return all committed rows, including the `load_id` and `load_day` partition columns."""
        self.spark.catalog.refreshTable(self._storage)
        return self.spark.table(self._storage).select(
            *self.schema.names, LOAD_ID_COLUMN, LOAD_DAY_COLUMN
        )

    def stream(self, ignore_deletes: bool = True, **options: str) -> DataFrame:
        """Stream the existing rows and then each new load exactly once. Deletes are not propagated.

        If `ignore_deletes` is false, the stream fails when files in a planned batch are missing.
        `options` are passed to Spark's file source.
        """
        return (
            self.spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, ignoreMissingFiles=ignore_deletes)
            .options(**NO_FILE_AGE_LIMIT_OPTIONS | options)
            .parquet(self.folder.uri)
        )

    def files(self) -> DataFrame:
        """List data files with their table-relative path (`file`), `bytes` and partition values."""
        listing = self.spark.read.load(
            self.folder.uri, "binaryFile", recursiveFileLookup=True
        )
        files = listing.select(relative_file_path("path"), col("length").alias("bytes"))
        partition_values = str_to_map("file", lit("/"), lit("="))
        return files.withColumns(
            {name: partition_values[name] for name in self.partition_columns}
        )

    def unread_files(self, files: DataFrame | None = None) -> DataFrame:
        """Return the files that at least one consumer has not yet processed.

        Pass an existing listing as `files` to avoid listing the table again.
        """
        processed_files = [
            consumer.files_passed(self.spark)
            for consumer in get_table_consumers(self.folder)
        ]
        files = self.files() if files is None else files
        if not processed_files:
            return files.filter(lit(self.awaits_reader))
        return files.join(reduce(DataFrame.intersect, processed_files), "file", "anti")

    def require_unfollowed(self) -> None:
        """Raise if an active streaming query in this session is reading the table."""
        active_query_names = {query.name for query in self.spark.streams.active}
        for consumer in get_table_consumers(self.folder):
            if consumer.name in active_query_names:
                raise RuntimeError(f"stop the stream that writes {consumer.name} first")

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Repartition by day to avoid one small file per task and day. Salting splits large days."""
        if not self.dated_by:
            return df
        num_partitions = get_shuffle_partitions(self.spark)
        salt = spark_partition_id() % max(
            _SALTS_PER_DAY, num_partitions // _SALTS_PER_DAY
        )
        salted_df = df.withColumn("_salt", salt)
        return salted_df.repartition(
            num_partitions, utc_date(self.dated_by), "_salt"
        ).drop("_salt")

    def _read_files(self, *paths: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.withColumn("_file", relative_file_path("_metadata.file_path"))

    def _refuse_queries(self) -> None:
        message = f"{self.name} is being rewritten"
        self.spark.sql(
            f"ALTER VIEW {self.name} AS {_build_error_query(self.schema, message)}"
        )

    def _plan_rewrite(self, files: DataFrame) -> DataFrame:
        """List all files in the partitions being rewritten. Files with a null `target` are retained.

        `source` is the path to read: the partition folder, or the individual file if the partition
        contains retained files.
        """
        files = files.withColumn("folder", substring_index("file", "/", 2))
        folder_window = Window.partitionBy("folder")
        is_retained = col("target").isNull()
        source = when(some(is_retained).over(folder_window), col("file")).otherwise(
            col("folder")
        )
        all_retained = every(is_retained).over(folder_window)
        files = files.withColumns({"source": source, "untouched": all_retained}).filter(
            "NOT untouched"
        )
        return files.select(
            "file", "folder", "source", "target", md5("target").alias("_group")
        )

    def _rewrite(
        self,
        files: DataFrame,
        keep_condition: Column,
        known_consumers: set[TableConsumer],
    ) -> None:
        """Rewrite files into one file per `target` path, keeping rows that match `keep_condition`.

        `files` must list the whole table, with a null `target` for each file to leave unchanged.
        Aborts if a stream not in `known_consumers` has started reading the old files in the meantime.
        """
        with scratch_space(
            self.spark
        ) as materialize, self.folder.staging() as staging_dir:
            plan = materialize(self._plan_rewrite(files))
            # A fully rewritten partition deduplicates to one step per target.
            steps = plan.drop("file").distinct().collect()
            merge_steps = [step for step in steps if step["target"]]
            target_by_group = {step["_group"]: step["target"] for step in merge_steps}
            if not target_by_group:
                return
            source_paths = (
                f"{self.folder.uri}/{source}"
                for source in _distinct_values(merge_steps, "source")
            )
            files_to_rewrite = plan.filter(col("target").isNotNull())
            group_lookup = LookupTable(
                files_to_rewrite.selectExpr("file AS _file", "_group"), ["_file"]
            )
            df = group_lookup.join(
                self._read_files(*source_paths).filter(keep_condition)
            ).drop("_file")
            df = df.repartition(len(target_by_group), "_group")
            df.write.option("maxRecordsPerFile", 0).partitionBy("_group").parquet(
                staging_dir.uri
            )
            moves = {
                f"_group={group}/{name}": target
                for group, target in target_by_group.items()
                for name in staging_dir / f"_group={group}"
                if name.endswith(".parquet")
            }
            old_partitions = [
                parse_partition_path(folder)
                for folder in _distinct_values(steps, "folder")
            ]
            retained_files = _distinct_values(
                (step for step in steps if not step["target"]), "source"
            )
            if new_consumers := get_table_consumers(self.folder) - known_consumers:
                raise UnreadRows(
                    f"{new_consumers.pop().name} has begun to read {self.name}; try again"
                )
            Rewrite(self.folder).begin_next(
                staging_dir, old_partitions, moves, retained_files
            )
        self.finish_rewrite()

    def _drop(self, partitions: Iterable[PartitionSpec]) -> None:
        """Drop partitions and move the leftover empty load folders to a path that streams ignore."""
        super()._drop(partitions)
        trash_dir = self.folder / "_emptied" / unique_name()
        for name in self.folder:
            if name.startswith(f"{LOAD_ID_COLUMN}=") and not _list_day_partitions(
                self.folder / name
            ):
                (self.folder / name).rename(trash_dir.make() / name)

    def _announce(self, load_paths: set[str]) -> None:
        self._register(
            parse_partition_path(path)[LOAD_ID_COLUMN] for path in load_paths
        )
        self._update_view()
        self.spark.catalog.refreshTable(self._storage)

    def _add_columns(self, columns: StructType) -> None:
        missing_fields = _find_missing_fields(
            self.spark.table(self._storage).columns, columns
        )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self._storage} ADD COLUMNS ({missing_fields.toDDL()})"
            )
        self.schema = (
            self.spark.table(self._storage).drop(*self.partition_columns).schema
        )
        if self.spark.table(self.name).columns != self.schema.names:
            self._update_view()

    def _write(self, df: DataFrame, staging_dir: Folder) -> bool:
        """Write `df` to `staging_dir` and return whether it has any rows.

        Empty loads are not published, so they do not trigger downstream micro-batches.
        """
        if self.dated_by:
            df.withColumn(LOAD_DAY_COLUMN, utc_date(self.dated_by)).write.partitionBy(
                LOAD_DAY_COLUMN
            ).parquet(staging_dir.uri)
            return bool(_list_day_partitions(staging_dir))
        partition_dir = (
            staging_dir / f"{LOAD_DAY_COLUMN}={datetime.now(timezone.utc).date()}"
        )
        df.write.parquet(partition_dir.uri)
        # Only the first task writes a file when it has no rows, so two files imply a non-empty load.
        files = (name for name in partition_dir if name.endswith(".parquet"))
        if len(list(islice(files, 2))) == 2:
            return True
        return (
            not self.spark.read.schema(df.schema).parquet(partition_dir.uri).isEmpty()
        )

    def _partitions_of(self, load_id: str, folder: Folder) -> list[PartitionSpec]:
        return [
            {LOAD_ID_COLUMN: load_id, LOAD_DAY_COLUMN: day}
            for day in _list_day_partitions(folder)
        ]


def _build_error_query(schema: StructType, message: str) -> str:
    error_expr = f"raise_error({to_sql_literal(message)})"
    columns = (
        f"CAST({error_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {', '.join(columns)} WHERE {error_expr} IS NULL"


def _distinct_values(rows: Iterable[Row], column: str) -> list[str]:
    return sorted({row[column] for row in rows})


def _find_missing_fields(column_names: Iterable[str], schema: StructType) -> StructType:
    existing_names = {name.lower() for name in column_names}
    return StructType(
        [field for field in schema if field.name.lower() not in existing_names]
    ).toNullable()


def _list_day_partitions(load_dir: Folder) -> list[str]:
    return [
        name.split("=")[1]
        for name in load_dir.names()
        if name.startswith(f"{LOAD_DAY_COLUMN}=")
    ]
