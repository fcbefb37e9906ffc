"""Exact substring deduplication of a corpus using a suffix array.

A *window* is a substring of `min_bytes` bytes. A byte is removed if it lies in a window that also
occurs at another position. Sorting one suffix per byte would shuffle about 100x the corpus size, so
the suffix array is built over phrases instead:

1. A position's *minimizer* (column `mark`) is the minimum n-gram hash in the half window starting
   there, and a *phrase* is a run of positions with the same minimizer. Boundaries are
   content-defined, so identical text is split into identical phrases.
2. A phrase with a unique minimizer cannot be part of a duplicate. Such phrases only delimit the
   strings formed by the remaining phrases, whose suffixes are sorted by `rank_suffixes`.
3. Adjacent suffixes are compared over the phrases that their windows overlap. If these prefixes
   match, every window that starts in the first phrase is a duplicate.
4. That leaves the phrases at the boundaries of duplicates. Their windows are checked individually
   against those of all phrases with the same minimizer, which makes the result byte-exact.

Texts, phrases and windows are keyed by a 64-bit hash together with their length or minimizer.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from farelake.llm.arrays import Batches, concat_ranges, run_start_mask
from farelake.llm.suffix_array import PARTITION_ROWS, rank_suffixes
from farelake.llm.tables import select_keyed_texts, map_text_batches
from farelake.operators.joins import LookupTable
from farelake.operators.ordered import scan_in_order
from farelake.storage.scratch import Materializer, materialize, scratch_space

MIN_BYTES = 400

_TEXT_KEY = ["text_hash", "n_bytes"]
_PHRASE_COLUMNS = [*_TEXT_KEY, "start", "length", "mark", "symbol"]
_WINDOW_COLUMNS = [*_TEXT_KEY, "start", "mark", "digest", "count"]

# Odd multiplier for the rolling hash, which is only used to choose phrase boundaries.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, part_rows: int = PARTITION_ROWS
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs`.

    Texts are UTF-8, and null is treated as empty. `spans` lists the maximal removed byte ranges in
    order, each with a `start` and an exclusive `end`. All occurrences are removed, including
    overlapping ones, and no match crosses a row boundary. A duplicate row counts as another
    occurrence of its text. `kept` is binary because a span may end inside a multi-byte character.
    """
    if min_bytes < 2:
        raise ValueError("a repeat has at least two bytes")
    texts = select_keyed_texts(docs).withColumns(
        {
            "text": col("text").cast("binary"),
            "n_bytes": octet_length("text").cast("long"),
        }
    )
    long_texts = texts.filter(col("n_bytes") >= min_bytes).drop("doc_id")
    with scratch_space(docs.sparkSession) as store:
        phrases = _find_candidate_phrases(long_texts, min_bytes, store)
        depth = phrases.agg(F.max(size("prefix"))).first()[0] or 1
        ranks = rank_suffixes(
            phrases.select("string", "at", "symbol"), depth, store, part_rows
        )
        distinct_phrases = store(_deduplicate_prefixes(phrases, ranks, store))
        unique_windows = _find_unique_windows(
            long_texts, distinct_phrases, min_bytes, store
        )
        spans = materialize(_compute_removed_spans(phrases, unique_windows, min_bytes))
    with_spans = (
        LookupTable(spans, _TEXT_KEY)
        .join(texts)
        .withColumn("spans", coalesce("spans", array()))
    )
    return with_spans.select(
        "doc_id", "n_bytes", "spans", _bytes_outside_spans().alias("kept")
    )


def _minimizer_span(min_bytes: int) -> int:
    """Return how many positions after a window's first have their minimizer determined by it."""
    return min_bytes - min_bytes // 2


def _find_candidate_phrases(
    texts: DataFrame, min_bytes: int, store: Materializer
) -> DataFrame:
    """Return the phrases that may be part of a duplicate, in the input format of `rank_suffixes`.

    Only the first `windows` positions of a phrase can start a duplicate, and `prefix` holds the
    symbols that these windows overlap. Identical texts are deduplicated and counted in `copies`.
    """
    lookahead = _minimizer_span(min_bytes)
    ordered_text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    string_window = Window.partitionBy(*_TEXT_KEY, "opened")
    ordered_string_window = string_window.orderBy("end")
    is_string_start = ~lag("end").over(ordered_text_window).eqNullSafe(col("start"))
    window_count = least(
        "length", F.max("end").over(string_window) - lookahead - col("start")
    )
    next_symbols = collect_list("following").over(
        ordered_string_window.rangeBetween(0, lookahead - 1)
    )
    with scratch_space(texts.sparkSession) as store_temp:
        split_phrases = partial(_split_into_phrases, context=min_bytes // 2)
        phrases = store_temp(
            map_text_batches(texts, split_phrases, _long_columns_ddl(_PHRASE_COLUMNS))
        )
        # Only periodic text yields a phrase longer than the lookahead, and it may repeat internally.
        occurrences = F.sum(when(col("length") > lookahead, 2).otherwise(1)).alias(
            "occurrences"
        )
        shared_minimizers = (
            phrases.groupBy("mark").agg(occurrences).filter("occurrences > 1")
        )
        return store(
            phrases.join(store_temp(shared_minimizers.select("mark")), "mark", "semi")
            .groupBy(*_PHRASE_COLUMNS)
            .agg(count("*").alias("copies"))
            .withColumn("end", col("start") + col("length"))
            .withColumn(
                "opened",
                F.max(when(is_string_start, col("start"))).over(ordered_text_window),
            )
            .withColumns(
                {
                    "windows": window_count,
                    "following": lead("symbol").over(ordered_string_window),
                }
            )
            .withColumn("prefix", concat(array("symbol"), next_symbols))
            .withColumn("prefix", when(col("windows") > 0, col("prefix")))
            .withColumn("useful", F.max("windows").over(string_window) > 0)
            .filter("useful")
            .sortWithinPartitions(*_TEXT_KEY, "opened", "end")
            .withColumn("at", monotonically_increasing_id())
            .withColumn("string", F.min("at").over(string_window))
            .drop("length", "end", "opened", "following", "useful")
        )


def _deduplicate_prefixes(
    phrases: DataFrame, ranks: DataFrame, store: Materializer
) -> DataFrame:
    """Compare adjacent suffixes and keep the last phrase of each run of equal prefixes.

    A phrase is `settled`, meaning all its windows are known duplicates, if its run contains other
    phrases or its text occurs more than once.
    """
    suffixes = phrases.filter(col("windows") > 0).join(ranks.drop("string"), "at")
    suffixes = store(suffixes.select("part", "rank", "at", "prefix"))
    with_next = scan_in_order(
        suffixes, [], ["part", "rank", "at"], col("part"), peek=["prefix"]
    )
    matching_pairs = with_next.filter(col("prefix") == col("next.prefix"))
    match_flags = matching_pairs.select(
        posexplode(array("at", "next.at")).alias("is_later", "at")
    )
    match_flags = match_flags.groupBy("at").agg(F.min("is_later").alias("is_last"))
    is_duplicate = col("is_last").isNotNull() | (col("copies") > 1)
    return (
        phrases.filter(col("windows") > 0)
        .join(match_flags, "at", "left")
        .filter(~col("is_last").eqNullSafe(0))
        .select(*_TEXT_KEY, "start", "windows", "mark", is_duplicate.alias("settled"))
    )


def _find_unique_windows(
    texts: DataFrame, distinct_phrases: DataFrame, min_bytes: int, store: Materializer
) -> DataFrame:
    """Return the text key and `start` of each unique window in phrases that are not `settled`."""
    unresolved_minimizers = store(
        distinct_phrases.filter("not settled").select("mark").distinct()
    )
    candidates = distinct_phrases.join(unresolved_minimizers, "mark", "semi")
    phrase_lists = collect_list(struct("start", "windows", "mark", "settled")).alias(
        "phrases"
    )
    phrase_lists = store(candidates.groupBy(*_TEXT_KEY).agg(phrase_lists))
    hash_windows = partial(_hash_windows, min_bytes=min_bytes)
    windows = map_text_batches(
        LookupTable(phrase_lists, _TEXT_KEY).join(texts, "inner"),
        hash_windows,
        _long_columns_ddl(_WINDOW_COLUMNS),
    )
    location_aggs = (F.min(name).alias(name) for name in (*_TEXT_KEY, "start"))
    window_counts = windows.groupBy("mark", "digest").agg(
        F.sum("count").alias("count"), *location_aggs
    )
    return window_counts.filter(col("count") == 1).select(*_TEXT_KEY, "start")


def _compute_removed_spans(
    phrases: DataFrame, unique_windows: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the byte spans covered by each text's candidate windows, excluding unique windows."""
    window_ranges = phrases.filter(col("windows") > 0).select(
        *_TEXT_KEY, "start", "windows"
    )
    is_unique = col("windows").isNull()
    return (
        window_ranges.unionByName(unique_windows, allowMissingColumns=True)
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(
            collect_list(when(~is_unique, struct("start", "windows"))).alias(
                "stretches"
            ),
            collect_list(when(is_unique, col("start"))).alias("lone"),
        )
        .mapInArrow(
            partial(_merge_windows_into_spans, min_bytes=min_bytes),
            f"{_long_columns_ddl(_TEXT_KEY)}, spans array<struct<start: long, end: long>>",
        )
    )


def _bytes_outside_spans() -> Column:
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array("n_bytes"))
    segments = zip_with(
        starts, ends, lambda start, end: substring("text", start + 1, end - start)
    )
    return concat_ws("", segments.cast("array<string>")).cast("binary")


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _build_record_batch(
    chunk: pa.RecordBatch, results: list[tuple], names: list[str]
) -> pa.RecordBatch:
    """Build a record batch from one tuple of equal-length arrays per text in `chunk`."""
    text_indices = np.repeat(
        np.arange(len(results)), [len(arrays[0]) for arrays in results]
    )
    key_columns = [chunk[name].take(text_indices) for name in _TEXT_KEY]
    return pa.record_batch([*key_columns, *map(np.concatenate, zip(*results))], names)


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    segments = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts)
    )
    return (digests >> np.uint64(1)).view(np.int64)


def _split_into_phrases(chunks: Batches, context: int) -> Batches:
    for chunk in chunks:
        texts, results = chunk["text"].to_pylist(), []
        factors = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
        powers = np.cumprod(np.repeat(factors, max(map(len, texts)), axis=1), axis=1)
        for text in texts:
            minimizers = _compute_minimizers(text, context, powers)
            starts = np.flatnonzero(run_start_mask(minimizers))
            lengths = np.diff(starts, append=len(minimizers))
            symbols = _hash_spans(text, starts, starts + lengths - 1 + context)
            results.append((starts, lengths, minimizers[starts], symbols))
        yield _build_record_batch(chunk, results, _PHRASE_COLUMNS)


def _compute_minimizers(text: bytes, context: int, powers: np.ndarray) -> np.ndarray:
    """Return the minimum n-gram hash in each `context`-byte substring, with n a third of `context`."""
    ngram_size = max(context // 3, 1)
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(text, np.uint8) * powers[0, : len(text)], out=prefix_sums[1:]
    )
    hashes = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * powers[
        1, : len(prefix_sums) - ngram_size
    ]
    min_hashes = (hashes * np.uint64(_HASH_BASE)).view(np.int64)
    covered_bytes = ngram_size
    while covered_bytes < context:
        step = min(covered_bytes - ngram_size + 1, context - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes


def _hash_windows(chunks: Batches, min_bytes: int) -> Batches:
    for chunk in chunks:
        results = []
        for text, phrases in zip(
            chunk["text"].to_pylist(), chunk["phrases"].to_pylist()
        ):
            phrase_starts, window_counts, minimizers, is_duplicate = np.array(
                [[*row.values()] for row in phrases]
            ).T
            starts = concat_ranges(phrase_starts, window_counts)
            digests = _hash_spans(text, starts, starts + min_bytes)
            digests, first_indices, counts = np.unique(
                digests, return_index=True, return_counts=True
            )
            counts += np.repeat(is_duplicate, window_counts)[first_indices]
            results.append(
                (
                    starts[first_indices],
                    np.repeat(minimizers, window_counts)[first_indices],
                    digests,
                    counts,
                )
            )
        yield _build_record_batch(chunk, results, _WINDOW_COLUMNS)


def _merge_windows_into_spans(batches: Batches, min_bytes: int) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        spans = []
        for window_ranges, unique_starts in zip(batch["stretches"], batch["lone"]):
            starts = np.sort(
                concat_ranges(
                    *(field.to_numpy() for field in window_ranges.values.flatten())
                )
            )
            starts = np.delete(
                starts, np.searchsorted(starts, unique_starts.values.to_numpy())
            )
            is_span_start = np.diff(starts, prepend=-2 * min_bytes) > min_bytes
            ends = starts[np.roll(is_span_start, -1)] + min_bytes
            spans.append(list(zip(starts[is_span_start].tolist(), ends.tolist())))
        yield batch.select(_TEXT_KEY).append_column(
            "spans", pa.array(spans, spans_type)
        )
