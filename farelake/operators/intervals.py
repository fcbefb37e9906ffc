"""Interval self-join that scales with the number of overlaps, not quadratically in rows per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farelake.operators.joins import LookupTable
from farelake.storage.scratch import Materializer, materialize

# Each grid's cells are 2**bits wide: for milliseconds, about 0.06 s, 2 s, 1 minute and 35 minutes.
GRID_BITS = (6, 11, 16, 21)

# Target number of indexed intervals per salt. Cells with more are salted across multiple tasks.
CELL_ROWS = 256


def find_overlapping_pairs(
    intervals_df: DataFrame,
    key: str,
    start: str,
    end: str,
    is_new: str | None = None,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return `key`, `first` and `second` for each pair of distinct overlapping intervals per key.

    Intervals must be non-empty, half-open bigint ranges spanning at most a few dozen of the widest
    cells. The input is read more than once. `first` and `second` are structs of `start` and `end`,
    with `first` < `second`. If `is_new` names a flag column, two old intervals are never compared.

    Each interval is indexed on the finest grid whose cell width covers its length (as `resident`),
    and probes the cells it intersects on that grid and all coarser ones (as `seeker`). Candidates
    found there are about as long as the cell, so they are likely to overlap it. With a single
    grid, many short intervals in one cell would all be compared pairwise.
    """
    length = col(end) - col(start)
    candidate_bits = (when(length <= 2**bits, bits) for bits in GRID_BITS[:-1])
    index_bits = coalesce(*candidate_bits, lit(GRID_BITS[-1]))
    new_flag = col(is_new) if is_new else lit(True)
    spans_df = intervals_df.select(key, struct(start, end), index_bits, new_flag).toDF(
        key, "span", "home", "new"
    )

    def explode_to_cells(bits: Column) -> DataFrame:
        cell_range_sql = f"sequence(shiftright(span.{start}, bits), shiftright(span.{end} - 1, bits))"
        grid_spans_df = spans_df.withColumn("bits", bits).filter(
            col("bits") >= col("home")
        )
        return grid_spans_df.withColumn("cell", explode(expr(cell_range_sql)))

    indexed_df = (
        explode_to_cells(col("home")).drop("home").withColumnRenamed("span", "resident")
    )
    probe_df = explode_to_cells(explode(lit(list(GRID_BITS)))).withColumnRenamed(
        "span", "seeker"
    )
    flags_to_match = when(col("new"), lit([True, False])).otherwise(lit([True]))
    probe_df = probe_df.withColumn("new", explode(flags_to_match))

    join_keys = [key, "bits", "cell", "new"]
    salt_counts_df = indexed_df.groupBy(join_keys).agg(
        ceil(count("*") / CELL_ROWS).alias("salts")
    )
    hot_cells = LookupTable(materializer(salt_counts_df.filter("salts > 1")), join_keys)
    salt_count = coalesce("salts", lit(1))
    indexed_df = hot_cells.join(indexed_df).withColumn(
        "salt", pmod(xxhash64("resident"), salt_count)
    )
    probe_df = hot_cells.join(probe_df).withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    candidates_df = indexed_df.drop("salts").join(
        probe_df.drop("salts"), [*join_keys, "salt"]
    )

    indexed = col("resident")
    probe = col("seeker")
    overlaps = (indexed[start] < probe[end]) & (probe[start] < indexed[end])
    # Deduplicate: a pair can match in several cells, and in both directions if on the same grid.
    is_first_overlap_cell = expr(
        f"shiftright(greatest(resident.{start}, seeker.{start}), bits) = cell"
    )
    is_canonical_order = (col("home") < col("bits")) | (indexed < probe)
    return candidates_df.filter(
        overlaps & is_first_overlap_cell & is_canonical_order
    ).select(
        key,
        least(indexed, probe).alias("first"),
        greatest(indexed, probe).alias("second"),
    )
