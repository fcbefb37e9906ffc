"""Mutable result tables, updated by full overwrite or by upsert.

Loads are versioned, and the table's view selects the active ones. Readers switch between versions
atomically and never see a partially written or temporarily empty table. Superseded loads are
dropped on the following write, giving in-flight queries time to finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from farelake.functions.measures import add_totals
from farelake.operators.joins import join_null_safe
from farelake.storage.folders import unique_name
from farelake.storage.scratch import scratch_space
from farelake.storage.tables import LOAD_ID_COLUMN, Table

_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since"
_TOMBSTONE_COLUMN = "row_removed"


class SnapshotTable(Table):
    """A table that is fully overwritten on every write."""

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`. Idempotent for a given `label`."""
        self._store(df, _WHOLE, label)

    def drop_outdated(self) -> None:
        """Drop superseded loads immediately instead of waiting for the next write."""
        loads = self._loads()
        active_loads = _get_active_loads(loads)
        self._drop({LOAD_ID_COLUMN: load} for load in loads if load not in active_loads)

    def _loads(self) -> list[str]:
        """Return load ids, oldest first, in the format `<version>-<load_type>-<label>`."""
        prefix = f"{LOAD_ID_COLUMN}="
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def _store(self, df: DataFrame, load_type: str, label: str | None) -> None:
        loads = self._loads()
        load_id = next((load for load in loads if load.split("-", 2)[2] == label), None)
        if load_id is None:
            self.drop_outdated()
            version = int(loads[-1].split("-")[0]) + 1 if loads else 0
            load_id = f"{version:010d}-{load_type}-{label or unique_name()}"
        self._publish(df, load_id)
        self._update_view()

    def _current_rows_sql(self, loads: list[str]) -> str:
        in_list = ", ".join(f"'{load}'" for load in loads)
        return f"{self._storage} WHERE " + (
            f"{LOAD_ID_COLUMN} IN ({in_list})" if loads else "false"
        )

    def _view_query(self) -> str:
        source_sql = self._current_rows_sql(_get_active_loads(self._loads()))
        return f"SELECT {self._column_list()} FROM {source_sql}"


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key, including null keys.

    A write stores only the changed rows, so its cost scales with batch size rather than table size.
    The view selects the latest row per key. Above `max_loads`, the newest loads are compacted into
    one. An older load is included only once they reach a similar size, to limit write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        max_loads: int = 24,
    ):
        super().__init__(spark, name, schema)
        self.keys = list(keys)
        self.max_loads = max_loads

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        super().replace(df.withColumn(_TOMBSTONE_COLUMN, lit(False)), label)

    def upsert(
        self, df: DataFrame, label: str | None = None, delete_if: str | None = None
    ) -> None:
        """Update existing keys and insert new ones. `df` must have one row per key.

        Where the boolean column `delete_if` is true, the key is deleted instead. Idempotent for a
        given `label`.
        """
        is_deleted = col(delete_if) if delete_if else lit(False)
        self._store(df.withColumn(_TOMBSTONE_COLUMN, is_deleted), _CHANGES, label)
        # Compact last, because the plan of `df` may reference loads that compaction supersedes.
        if len(loads := _get_active_loads(self._loads())) > self.max_loads:
            self._fold(loads)

    def accumulate(self, deltas: DataFrame, label: str | None = None) -> None:
        """Add `deltas`, one row per key, to the stored totals. Idempotent for a given `label`."""
        if not (loads := _get_active_loads(self._loads())):
            self.upsert(deltas, label)
            return
        measures = [name for name in self.schema.names if name not in self.keys]
        with scratch_space(self.spark) as materialize_temp:
            # Materialize for size statistics, so a small batch filters history without a shuffle.
            deltas = materialize_temp(deltas)
            existing = join_null_safe(
                self._rows_of(loads), deltas.select(self.keys), self.keys, "semi"
            )
            existing = self._newest(existing).filter(~col(_TOMBSTONE_COLUMN))
            existing = existing.select(*self.keys, struct(*measures).alias("stored"))
            totals = join_null_safe(deltas, existing, self.keys, "left").withColumns(
                {
                    name: add_totals(col(f"stored.{name}"), col(name))
                    for name in measures
                }
            )
            self.upsert(totals, label)

    def read_where(self, condition: str) -> DataFrame:
        """Return rows matching a SQL predicate, which is pushed down to the file scan.

        An update must never make a row stop matching, or its stale version would be returned.
        """
        return self.spark.sql(self._view_query(condition))

    def _rows_of(self, loads: list[str]) -> DataFrame:
        return self.spark.sql(f"SELECT * FROM {self._current_rows_sql(loads)}")

    def _newest(self, df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(LOAD_ID_COLUMN))
        )
        return df.withColumn("row_age", rank).filter("row_age = 1")

    def _fold(self, loads: list[str]) -> None:
        sizes = [(self.folder / f"{LOAD_ID_COLUMN}={load}").size() for load in loads]
        start_index = max(len(loads) - 2, 0)
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        if start_index == 0:
            self.replace(self.read())
        else:
            # Retain tombstones, since older loads may still contain the deleted keys.
            load_type = _SINCE + loads[start_index].split("-")[0]
            self._store(
                self._newest(self._rows_of(loads[start_index:])), load_type, None
            )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())])

    def _view_query(self, condition: str = "true") -> str:
        loads = _get_active_loads(self._loads())
        source_sql = f"{self._current_rows_sql(loads)} AND ({condition})"
        if len(loads) > 1:
            keys = ", ".join(f"`{key}`" for key in self.keys)
            rank_sql = f"row_number() OVER (PARTITION BY {keys} ORDER BY {LOAD_ID_COLUMN} DESC)"
            source_sql = (
                f"(SELECT *, {rank_sql} AS row_age FROM {source_sql}) WHERE row_age = 1"
            )
        return f"SELECT {self._column_list()} FROM {source_sql} AND NOT {_TOMBSTONE_COLUMN}"


def _get_active_loads(loads: list[str]) -> list[str]:
    """Return the loads not superseded by a later full snapshot or compacted load."""
    active_loads: list[str] = []
    for load in loads:
        load_type = load.split("-")[1]
        if load_type != _CHANGES:
            first_superseded = (
                "" if load_type == _WHOLE else load_type.removeprefix(_SINCE)
            )
            active_loads = [
                earlier for earlier in active_loads if earlier < first_superseded
            ]
        active_loads.append(load)
    return active_loads
