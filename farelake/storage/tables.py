"""Catalog tables on plain Parquet that support exactly-once streaming writes.

A table is written in *loads*: one per micro-batch or bulk insert. A load is staged in a hidden
folder, renamed into place and registered as a partition of the managed table `<name>_loads`, so it
becomes visible atomically. The load id is derived from the batch, which makes replays idempotent.

The table name refers to a view with only the declared columns, so `SELECT * FROM <name>` works from
any session. Rows are only ever deleted by SQL statements on the managed table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from farelake.operators.columns import conform_schema
from farelake.storage.catalog import (
    register_table,
    validate_identifier,
    get_table_folder,
    to_sql_literal,
)
from farelake.storage.folders import Folder

LOAD_ID_COLUMN = "load_id"

PartitionSpec = dict[str, str]

_WRITERS_FOLDER = "_writers"
_NO_WRITER = "none"
_PARTITIONS_PER_STATEMENT = 500


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Return all committed rows of a table, with its declared columns."""
    spark.catalog.refreshTable(f"{name}_loads")
    return spark.table(name)


def batch_label(writer_id: str, batch_id: int) -> str:
    """Return the label used as the idempotency key for a stream's micro-batch."""
    return f"{writer_id}-{batch_id:010d}"


def get_writer_id(table_dir: Folder) -> str | None:
    """Return the id of the stream that writes the table in `table_dir`, if any."""
    writer_id = max(table_dir / _WRITERS_FOLDER, default=f"0-{_NO_WRITER}").split("-")[
        1
    ]
    return None if writer_id == _NO_WRITER else writer_id


def parse_partition_path(path: str) -> PartitionSpec:
    """Parse a Hive-style path, relative to the table folder, into a partition spec."""
    return dict(segment.split("=") for segment in path.split("/"))


class Table:
    """Base class for load-based tables. `name` is `namespace.table`; the namespace must exist."""

    partition_columns: tuple[str, ...] = (LOAD_ID_COLUMN,)

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.schema = schema.toNullable()
        self.folder = get_table_folder(spark, name)
        self._storage = f"{name}_loads"
        self._attempts = self.folder / "_staging"

    def create(self) -> None:
        """Create the table if it does not exist, preserving any data already in its folder.

        If the table exists, its catalog schema overrides `schema`.
        """
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            partition_fields = [
                StructField(name, StringType()) for name in self.partition_columns
            ]
            schema = StructType([*self._stored_schema(), *partition_fields])
            register_table(
                self.spark, self._storage, schema, self.partition_columns, self.folder
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._view_query()}"
            )
        elif catalog.tableExists(self._storage):
            self.schema = self.spark.table(self.name).schema
            # An interrupted write may have moved its load into place without registering it.
            self._register(name.rpartition("-")[0] for name in self._attempts)
        else:
            raise ValueError(
                f"{self.name} is taken by a table that is not written in loads"
            )

    def read(self) -> DataFrame:
        """Return all committed rows, with the declared columns."""
        return scan_table(self.spark, self.name)

    def purge(self) -> None:
        """Delete all rows, preserving the table definition and the progress of all streams."""
        self._delete(self._partitions())

    def writer(self) -> str | None:
        """Return the id of the stream that writes the table, which is also its checkpoint name."""
        return get_writer_id(self.folder)

    def assign_writer(self, writer_id: str) -> None:
        """Record `writer_id` as the table's current writer."""
        writers_dir = self.folder / _WRITERS_FOLDER
        (writers_dir / f"{len(writers_dir.names()):06d}-{writer_id}").make()

    def release_writer(self) -> None:
        """Unassign the current writer, so that the next stream starts from a new checkpoint."""
        self.require_idle()
        if self.writer():
            self.assign_writer(_NO_WRITER)

    def require_idle(self) -> None:
        """Raise if an active stream in this session is writing to the table."""
        if any(query.name == self.name for query in self.spark.streams.active):
            raise RuntimeError(f"stop the stream that writes {self.name} first")

    def last_batch(self) -> int | None:
        """Return the id of the latest batch that the current writer has started writing."""
        return max(map(int, self._claim()), default=None)

    def note_batch(self, batch_id: int) -> None:
        """Record `last_batch` as the name of the single marker in the current writer's folder."""
        writer_dir = self._claim()
        last_batch_id = max(map(int, writer_dir), default=None)
        if last_batch_id is None:
            (writer_dir / str(batch_id)).make()
        elif last_batch_id < batch_id:
            (writer_dir / str(last_batch_id)).rename(writer_dir / str(batch_id))

    def _claim(self) -> Folder:
        writers_dir = self.folder / _WRITERS_FOLDER
        return writers_dir / max(writers_dir, default=_NO_WRITER)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _column_list(self) -> str:
        return ", ".join(f"`{name}`" for name in self.schema.names)

    def _view_query(self) -> str:
        return f"SELECT {self._column_list()} FROM {self._storage}"

    def _update_view(self) -> None:
        self.spark.sql(f"ALTER VIEW {self.name} AS {self._view_query()}")

    def _partitions(self) -> Iterator[PartitionSpec]:
        """Lazily yield all partitions, listing one load at a time."""
        for name in self.folder:
            if name.startswith(f"{LOAD_ID_COLUMN}="):
                yield from self._partitions_of(
                    parse_partition_path(name)[LOAD_ID_COLUMN], self.folder / name
                )

    def _publish(self, df: DataFrame, load_id: str) -> None:
        """Commit `df` as one load, unless a previous attempt already did.

        `df` is evaluated either way, because a stateful stream commits its state during evaluation.
        """
        target = (
            self.folder
            / f"{LOAD_ID_COLUMN}={validate_identifier(load_id, '[a-z0-9_-]+')}"
        )
        with self._attempts.staging(load_id, keep_if=target.exists) as attempt_dir:
            staging_dir = attempt_dir / "rows"
            should_publish = self._write(
                conform_schema(df, self._stored_schema()), staging_dir
            )
            if should_publish and not target.exists():
                staging_dir.move_to(target)
            self._register([load_id])

    def _register(self, load_ids: Iterable[str]) -> None:
        """Add the partitions of the given loads to the catalog, skipping missing loads."""
        folders = {
            load_id: self.folder / f"{LOAD_ID_COLUMN}={load_id}" for load_id in load_ids
        }
        partitions = (
            self._partitions_of(*load) for load in folders.items() if load[1].exists()
        )
        for specs in _batch_partition_specs(chain.from_iterable(partitions)):
            self.spark.sql(
                f"ALTER TABLE {self._storage} ADD IF NOT EXISTS {' '.join(specs)}"
            )

    def _write(self, df: DataFrame, staging_dir: Folder) -> bool:
        """Write a load's files and return whether they should be published."""
        df.write.parquet(staging_dir.uri)
        return True

    def _partitions_of(self, load_id: str, folder: Folder) -> list[PartitionSpec]:
        return [{LOAD_ID_COLUMN: load_id}]

    def _delete(self, partitions: Iterable[PartitionSpec]) -> None:
        """Delete all rows in the given partitions.

        A stream's latest batch may still be replayed. Its partition is truncated rather than
        dropped, so that a replay sees it as committed and does not reinsert the rows.
        """
        last_batch_id = self.last_batch()
        replayable_label = (
            None if last_batch_id is None else batch_label(self.writer(), last_batch_id)
        )

        def iter_partitions_to_drop() -> Iterator[PartitionSpec]:
            for partition in partitions:
                if replayable_label and partition[LOAD_ID_COLUMN].endswith(
                    replayable_label
                ):
                    self._register([partition[LOAD_ID_COLUMN]])
                    self.spark.sql(
                        f"TRUNCATE TABLE {self._storage} {_partition_sql(partition)}"
                    )
                else:
                    yield partition

        self._drop(iter_partitions_to_drop())

    def _drop(self, partitions: Iterable[PartitionSpec]) -> None:
        for specs in _batch_partition_specs(partitions):
            # Register first: another process may have written some, and DROP ignores unknown ones.
            self.spark.sql(
                f"ALTER TABLE {self._storage} ADD IF NOT EXISTS {' '.join(specs)}"
            )
            self.spark.sql(
                f"ALTER TABLE {self._storage} DROP IF EXISTS {', '.join(specs)}"
            )


def _batch_partition_specs(partitions: Iterable[PartitionSpec]) -> Iterator[list[str]]:
    specs = map(_partition_sql, partitions)
    while batch := list(islice(specs, _PARTITIONS_PER_STATEMENT)):
        yield batch


def _partition_sql(partition: PartitionSpec) -> str:
    values = ", ".join(
        f"{column} = {to_sql_literal(value)}" for column, value in partition.items()
    )
    return f"PARTITION ({values})"
