"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Any key outside the MAX_HOT_KEYS most frequent has less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether `rows` is small enough to broadcast.

    Serialized JSON size is used as a proxy for in-memory size, which file sizes underestimate.
    """
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


class LookupTable:
    """A lookup table with one or a few rows per key, for skew-resistant joins to large DataFrames.

    Its size is measured once, and it is broadcast if small enough. Otherwise the join shuffles and
    hot keys are salted: their rows are distributed over several tasks, and the lookup rows are
    replicated for each salt. `weight` names a column with the expected number of matching rows per
    key. Without it, skew in a shuffle join is left to adaptive query execution. The table is read
    more than once, so it should be materialized or cheap to recompute.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ):
        self.table = table
        self.keys = list(keys)
        self.weight = weight
        self.is_small = fits_broadcast(table, limit_bytes)

    def join(
        self, rows: DataFrame, how: str = "left", spread_by: str | None = None
    ) -> DataFrame:
        """Add the table's non-key columns to a batch or streaming DataFrame with the join keys.

        `how` is `left` or `inner`, and the join is null-safe. `spread_by` names a column of `rows`
        with high cardinality within each key. Salts are derived from its hash instead of a random
        number, so a retried task sends every row to the same partition.
        """
        if self.is_small:
            return join_null_safe(rows, broadcast(self.table), self.keys, how)
        if self.weight is None or spread_by is None:
            return join_null_safe(rows, self.table, self.keys, how)
        hot_keys_df = broadcast(self._hot_keys())
        salt_count = coalesce("_salts", lit(1))
        salted_df = self._salted(rows, hot_keys_df, pmod(F.hash(spread_by), salt_count))
        replicated_df = self._salted(
            self.table, hot_keys_df, explode(sequence(lit(0), salt_count - 1))
        )
        return join_null_safe(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self) -> DataFrame:
        """Return up to `MAX_HOT_KEYS` key hashes, with salt counts proportional to their weight."""
        total_weight = self.table.agg(F.sum(self.weight)).first()[0] or 1
        salt_count = ceil(F.sum(self.weight) / total_weight * MAX_HOT_KEYS).cast("int")
        return (
            self.table.filter(col(self.weight) > total_weight / MAX_HOT_KEYS)
            .groupBy(xxhash64(*self.keys).alias("_key_hash"))
            .agg(salt_count.alias("_salts"))
        )

    def _salted(self, rows: DataFrame, hot: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.withColumn("_key_hash", xxhash64(*self.keys))
            .join(hot, "_key_hash", "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )
