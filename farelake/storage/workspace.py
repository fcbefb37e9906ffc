"""Central configuration of table and checkpoint locations for a set of jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farelake.storage.appends import AppendTable
from farelake.storage.catalog import create_namespace, get_table_folder
from farelake.storage.daily import DatePartitionedTable
from farelake.storage.folders import unique_name
from farelake.storage.results import KeyedTable, SnapshotTable
from farelake.storage.scratch import new_scratch_path
from farelake.storage.tables import Table

AnyTable = TypeVar("AnyTable", bound=Table | DatePartitionedTable)

# Uniquely identifies the namespaces of scratch workspaces created by this process.
_SCRATCH_MARKER = f"_scratch_{unique_name()}_"


@dataclass(frozen=True)
class Workspace:
    """Table and checkpoint locations. Jobs rerun in the same workspace resume where they stopped.

    Each namespace is stored in `<root>/<namespace>` unless overridden by `locations`, and
    checkpoints in `<root>/checkpoints` unless overridden by `checkpoints`. `suffix` is appended to
    every namespace, so that multiple workspaces can share a catalog.
    """

    spark: SparkSession
    root: str
    checkpoints: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    suffix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create a temporary workspace whose names cannot collide with permanent tables."""
        return cls(
            spark, new_scratch_path(spark), suffix=_SCRATCH_MARKER + unique_name()
        )

    def append_table(
        self,
        name: str,
        schema: StructType,
        dated_by: str | None = None,
        awaits_reader: bool = False,
    ) -> AppendTable:
        """Get or create the append-only table `namespace.table`."""
        options = {"dated_by": dated_by, "awaits_reader": awaits_reader}
        return self._table(AppendTable, name, schema, **options)

    def snapshot_table(self, name: str, schema: StructType) -> SnapshotTable:
        """Get or create the snapshot table `namespace.table`, which every write overwrites."""
        return self._table(SnapshotTable, name, schema)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Get or create the keyed table `namespace.table`, which has one row per key."""
        return self._table(KeyedTable, name, schema, keys=keys)

    def daily_table(
        self, name: str, schema: StructType, day_column: str
    ) -> DatePartitionedTable:
        """Get or create the date-partitioned table `namespace.table`."""
        return self._table(DatePartitionedTable, name, schema, day_column=day_column)

    def has_table(self, name: str) -> bool:
        """Return whether any session has created `namespace.table` in this workspace."""
        return get_table_folder(self.spark, self.catalog_name(name)).exists()

    def namespace(self, name: str) -> str:
        """Create a namespace if it does not exist, and return its name in the catalog."""
        location = self.locations.get(name, f"{self.root}/{name}")
        create_namespace(self.spark, name + self.suffix, location)
        return name + self.suffix

    def catalog_name(self, name: str) -> str:
        """Resolve `namespace.table` to its name in the catalog, creating the namespace if needed."""
        namespace, _, table = name.partition(".")
        return f"{self.namespace(namespace)}.{table}"

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint location for the stream that writes `table`."""
        checkpoint_root = self.checkpoints or f"{self.root}/checkpoints"
        return f"{checkpoint_root}/{table.name.lower()}"

    def _table(
        self, kind: type[AnyTable], name: str, schema: StructType, **options
    ) -> AnyTable:
        table = kind(self.spark, self.catalog_name(name), schema, **options)
        table.create()
        return table


def drop_scratch_workspaces(spark: SparkSession) -> None:
    """Drop the scratch workspaces created by this process. Read their results first."""
    for row in spark.sql(f"SHOW SCHEMAS LIKE '*{_SCRATCH_MARKER}*'").collect():
        spark.sql(f"DROP SCHEMA IF EXISTS {row[0]} CASCADE")
