"""Sessionization for streams with arbitrarily late events.

Spark's `session_window` sends all rows for a key to one task and, unless it emits every session in
every batch, requires a watermark that drops late rows. This module stores sessions in a table
instead, and each batch upserts only the affected sessions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from farelake.functions.instants import duration_micros, micros_between, period_index
from farelake.functions.measures import clamp
from farelake.operators.joins import join_null_safe
from farelake.operators.totals import group_totals
from farelake.storage.results import KeyedTable
from farelake.storage.workspace import Workspace
from farelake.streaming.sinks import cached

# Width and count of the time buckets (eras) since the epoch; the first and last are unbounded.
_ERA, _ERAS = timedelta(days=1000), 50


@dataclass(frozen=True)
class Sessionizer:
    """Group events by `key` into sessions whose consecutive `time` values are at most `gap` apart.

    Each session row contains the key, `first_at`, `last_at` and the additive aggregates in `sums`.
    """

    key: str
    time: str
    gap: timedelta
    sums: Mapping[str, Column] = field(default_factory=dict)

    def table(self, events: DataFrame, workspace: Workspace, name: str) -> KeyedTable:
        """Get or create the session table, deriving its schema from `events`."""
        return workspace.keyed_table(
            name, self._pieces(events).schema, [self.key, "first_at"]
        )

    def update(
        self, table: KeyedTable, events: DataFrame, label: str | None = None
    ) -> None:
        """Upsert the sessions for a batch of events, extending or merging existing sessions."""
        with cached(self._pieces(events)) as partial_sessions:
            new_df = partial_sessions.withColumn("stored", lit(False))
            stored_df = self._within_reach(table, partial_sessions).withColumn(
                "stored", lit(True)
            )
            table.upsert(
                self._merged(new_df.unionByName(stored_df)), label, delete_if="absorbed"
            )

    def _pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial sessions using tumbling windows of length `gap`.

        A key's events in one window always share a session, so they reduce to a single row.
        """
        period = period_index(self.time, self.gap).alias("period")
        measures = {
            "first_at": F.min(self.time),
            "last_at": F.max(self.time),
            **self.sums,
        }
        return group_totals(events, [self.key, period], measures).drop("period")

    def _within_reach(
        self, table: KeyedTable, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return the stored sessions that may merge with `partial_sessions`."""
        bounds = {
            "reach_from": unix_micros(F.min("first_at")) - duration_micros(self.gap),
            "reach_to": unix_micros(F.max("last_at")) + duration_micros(self.gap),
        }
        overlap_filter = "last_at >= timestamp_micros({}) AND first_at <= timestamp_micros({})".format
        # Prune the scan to history near the batch. Bounds are computed per time bucket so that
        # a few outliers from 1970 do not force a full scan.
        time_bucket = clamp(period_index("first_at", _ERA), 0, _ERAS)
        bucket_bounds = (
            group_totals(partial_sessions, [time_bucket], bounds)
            .select(*bounds)
            .collect()
        )
        candidates_df = table.read_where(
            " OR ".join(overlap_filter(*row) for row in bucket_bounds) or "false"
        )

        key_bounds_df = group_totals(partial_sessions, [self.key], bounds)
        return (
            join_null_safe(candidates_df, key_bounds_df, [self.key])
            .filter(overlap_filter(*bounds))
            .drop(*bounds)
        )

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions and emit a tombstone for each stored session whose start changed."""
        window = Window.partitionBy(self.key).orderBy("first_at")
        first_at = col("first_at")
        session_start = col("session_start")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = micros_between(previous_end, first_at) <= duration_micros(self.gap)
        start_changed = col("stored") & (first_at != session_start)
        # If a stored row's start changed, emit it twice: in the merged session and as a tombstone.
        is_tombstone = explode(
            when(start_changed, lit([False, True])).otherwise(lit([False]))
        )
        flagged_df = (
            partial_sessions.withColumn(
                "opens_at", when(within_gap, None).otherwise(first_at)
            )
            .withColumn("session_start", F.max("opens_at").over(window))
            .withColumn("absorbed", is_tombstone)
            .withColumn(
                "first_at", when(col("absorbed"), first_at).otherwise(session_start)
            )
        )
        measures = {
            "last_at": F.max("last_at"),
            **{name: F.sum(name) for name in self.sums},
        }
        return group_totals(flagged_df, [self.key, "first_at", "absorbed"], measures)
