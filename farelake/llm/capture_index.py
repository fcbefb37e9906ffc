"""Build a globally sorted capture index with an external merge sort.

Each task sorts its captures into runs. Splitters partition every run into the same key ranges, and
one task per range merges that range's segments with a loser tree. The sort key includes the
timestamp and record as well as the URL, so a single hot URL can span many ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    lag,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from farelake.llm.arrays import Batches, as_numpy, lengths_to_offsets, run_start_mask
from farelake.llm.tables import or_empty
from farelake.storage.scratch import materialize, scratch_space

# Target number of captures per merge task. Ranges grow larger once MAX_RANGES is reached.
RANGE_ROWS = 100_000
MAX_RANGES = 1 << 15

_OVERSAMPLING = 16
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: str | Column) -> Column:
    """The address in a form that sorts by site, as in `org,example)/path?a=1&b=2`.

    Case, scheme, user, `www.`, default ports, a final slash, the order of parameters and the
    fragment make no difference.
    """
    lower_url = lower(or_empty(url))
    host, port, path, query = (
        regexp_extract(lower_url, _URL_PATTERN, i) for i in (1, 2, 3, 4)
    )
    host_labels = reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\."))
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(host_labels, ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def build_capture_index(records: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add `url_key`, `position` and `capture_number` to the records from `read_archives`.

    `position` is the 1-based global row number, ordered by URL key and capture time. Ties are
    broken by page id (nulls first), then by archive and offset. `capture_number` is the 1-based row
    number within each URL key.
    """
    records = records.drop("url_key", "position", "capture_number")
    page_key = lpad(F.hex(col("page_id").bitwiseXOR(lit(-(2**63)))), 16, "0")
    sort_cols = (
        "url_key",
        "captured_at",
        page_key,
        "archive",
        lpad(F.hex("offset"), 16, "0"),
    )
    entries = records.withColumn("url_key", url_key("url"))
    entries = entries.withColumn("_key", concat_ws("\0", *map(or_empty, sort_cols)))
    with scratch_space(records.sparkSession) as store:
        entries = store(entries)
        segments = entries.mapInArrow(
            partial(
                _partition_sorted_runs, splitters=_sample_splitters(entries, range_rows)
            ),
            StructType().add("range", "long").add("segment", ArrayType(entries.schema)),
        )
        schema = StructType([*entries.drop("_key").schema])
        for name in ("_range", "position", "capture_number"):
            schema.add(name, "long")
        merged = materialize(
            segments.groupBy("range").applyInArrow(_merge_range, schema)
        )
    # Safe to broadcast: at most MAX_RANGES rows of three numbers each.
    joined = merged.join(broadcast(_compute_range_offsets(merged)), "_range")
    is_first_key = col("capture_number") == col("position")
    capture_offset = when(is_first_key, col("_earlier")).otherwise(0)
    global_numbers = {
        "capture_number": col("capture_number") + capture_offset,
        "position": col("position") + col("_before"),
    }
    return joined.withColumns(global_numbers).drop("_range", "_before", "_earlier")


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Yield (run index, position) for all keys in ascending order. Ties go to the earlier run.

    This is a k-way merge with a loser tree: each internal node stores the loser of its comparison.
    When the winner is replaced by its run's next key, that key is compared only with the losers on
    its path to the root.
    """

    def make_entry(run_idx: int, pos: int) -> tuple:
        exhausted = pos == len(runs[run_idx])
        return exhausted, None if exhausted else runs[run_idx][pos], run_idx, pos

    n_runs = len(runs)
    winners = [None] * n_runs + [make_entry(i, 0) for i in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True,)
    while not winner[0]:
        *_, run_idx, pos = winner
        yield run_idx, pos
        winner = make_entry(run_idx, pos + 1)
        node = n_runs + run_idx
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def _sample_splitters(entries: DataFrame, range_rows: int) -> np.ndarray:
    n_rows = entries.count()
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    n_samples = min(max(n_rows // range_rows, parallelism), MAX_RANGES) * _OVERSAMPLING
    sample = entries.filter(
        pmod(xxhash64("_key"), lit(max(n_rows // n_samples, 1))) == 0
    )
    keys = np.sort(as_numpy(sample.select("_key").toArrow()["_key"]))
    return keys[_OVERSAMPLING::_OVERSAMPLING]


def _partition_sorted_runs(batches: Batches, splitters: np.ndarray) -> Batches:
    for batch in batches:
        run = batch.sort_by("_key")
        range_ids = np.searchsorted(splitters, as_numpy(run["_key"]))
        starts = np.flatnonzero(run_start_mask(range_ids))
        offsets = np.append(starts, len(run)).astype(np.int32)
        segments = pa.ListArray.from_arrays(offsets, run.to_struct_array())
        yield pa.record_batch({"range": range_ids[starts], "segment": segments})


def _merge_range(group: pa.Table) -> pa.Table:
    segments = group["segment"].combine_chunks()
    entries = pa.Table.from_struct_array(segments.flatten())
    offsets = lengths_to_offsets(as_numpy(segments.value_lengths())).tolist()
    runs = np.split(as_numpy(entries["_key"]), offsets[1:-1])
    merged = entries.take([offsets[run_idx] + pos for run_idx, pos in merge_runs(runs)])
    positions = np.arange(len(merged))
    key_starts = np.maximum.accumulate(
        positions * run_start_mask(as_numpy(merged["url_key"]))
    )
    return (
        merged.drop_columns("_key")
        .append_column("_range", pa.repeat(group["range"][0], len(merged)))
        .append_column("position", pa.array(positions + 1))
        .append_column("capture_number", pa.array(positions + 1 - key_starts))
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count the captures before each range: overall (`_before`) and for its first key (`_earlier`)."""
    ranges = merged.groupBy("_range").agg(
        F.min("url_key").alias("first"),
        F.max(struct("position", "url_key", "capture_number")).alias("last"),
    )
    window = Window.orderBy("_range")
    running_key_count = F.sum("last.capture_number").over(
        window.partitionBy("last.url_key")
    )
    continues_key = lag("last.url_key").over(window) == col("first")
    return ranges.withColumn("history", running_key_count).select(
        "_range",
        (F.sum("last.position").over(window) - col("last.position")).alias("_before"),
        when(continues_key, lag("history").over(window)).otherwise(0).alias("_earlier"),
    )
