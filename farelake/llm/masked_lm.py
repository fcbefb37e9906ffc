"""Score documents by masked pseudo-likelihood, predicting each word from its bidirectional context.

    P(word | context) = P(word class | context classes) * count(word) / count(word class)

A `WindowNetwork` models the first factor, and the counts are corpus-wide. Frequent words are stored
in the model and assigned to word classes (`cells`) by shape and frequency. Rare words share one
class per shape and have their counts looked up with a join, so the vocabulary size is unbounded.

Training runs for one epoch. Each task trains a replica of the network on its partition, and Spark
averages the replicas after each of a few rounds over increasingly large splits of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from farelake.llm.arrays import (
    Batches,
    RaggedArray,
    as_numpy,
    lengths_to_offsets,
    run_start_mask,
    split_flat_words,
    replace_text_with_columns,
)
from farelake.llm.tables import select_keyed_texts, map_text_batches
from farelake.llm.window_network import (
    NUM_CLASSES,
    PADDING_CLASS,
    CONTEXT_RADIUS,
    WindowNetwork,
)
from farelake.storage.scratch import materialize

FREQUENT_WORDS = 65_536

# Word shape bits: initial capital, sentence-ending punctuation, other trailing symbol, non-ASCII.
_WORD_SHAPE_PATTERNS = (r"^\p{Lu}", r"[.!?]$", r"[^\pL.]$", r"[^\x00-\x7f]")
_NUM_WORD_SHAPES = 2 ** len(_WORD_SHAPE_PATTERNS)
_NON_ASCII_BIT = _NUM_WORD_SHAPES // 2

# A narrow dtype keeps a chunk's contexts in the CPU cache while they are shuffled.
_CELL_TYPE = np.min_scalar_type(PADDING_CLASS)

# Training round boundaries, in sixteenths of the corpus. Replicas are averaged after each round.
_SHARES = (0, 1, 4, 16)
_TRAINING_BATCH_SIZE = 512
_SCORING_BATCH_SIZE = 1000

# Parameter deltas are summed in fixed point so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**16

# Bytes of words a task buffers before counting, and target lookup rows per join partition.
_COUNTED_BYTES = 48 << 20
_PART_WORDS = 250_000


@dataclass(frozen=True)
class WordClasses:
    """Word-to-class mapping. `of_entry` is indexed by `frequent` words, then rare word shapes."""

    frequent: pa.Array
    counts: np.ndarray
    of_entry: np.ndarray
    totals: np.ndarray

    def entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's index into `of_entry`."""
        vocab_indices = pc.index_in(words, self.frequent.cast(words.type))
        entries = as_numpy(vocab_indices.fill_null(0)).astype(np.int64)
        is_rare = vocab_indices.is_null()
        entries[as_numpy(is_rare)] = len(self.frequent) + _get_word_shapes(
            words.filter(is_rare)
        )
        return entries


@dataclass(frozen=True)
class MaskedModel:
    """Network parameters (`values`), word classes (`cells`) and a materialized word count table."""

    values: np.ndarray
    cells: WordClasses
    counts: DataFrame


def train_model(
    docs: DataFrame, frequent_words: int = FREQUENT_WORDS, seed: int = 0
) -> MaskedModel:
    """Count words and train on `text`. Nulls are treated as empty, and duplicate rows are kept.

    Each word is masked once and predicted from its context. The result is deterministic for a
    given partitioning of the input.
    """
    texts = select_keyed_texts(docs)
    counts = map_text_batches(
        texts.select("text"), _count_words, "word string, form long, count long"
    )
    # Counts are pre-aggregated per task, so repartition first to skip map-side aggregation.
    by_word = counts.repartition("word").groupBy("word", "form")
    counts = materialize(by_word.agg(F.sum("count").alias("count")))
    word_classes = _assign_word_classes(counts, frequent_words)
    params = WindowNetwork.untrained(word_classes.totals, seed).values
    bucket = pmod(xxhash64("doc_id", "text_hash", lit(seed)), lit(_SHARES[-1]))
    for start, end in pairwise(_SHARES):
        round_texts = texts.filter(bucket.between(start, end - 1)).select("text")
        train_fn = partial(_train_replica, values=params, cells=word_classes, seed=seed)
        deltas = map_text_batches(
            round_texts, train_fn, "examples long, changes array<long>"
        )
        weighted_mean = F.sum(col("col").cast("decimal(18)") * col("examples")) / F.sum(
            "examples"
        )
        mean_deltas = deltas.select("examples", posexplode("changes")).groupBy("pos")
        mean_deltas = mean_deltas.agg(
            weighted_mean.cast("double").alias("change")
        ).toArrow()
        params = params.copy()
        params[as_numpy(mean_deltas["pos"])] += (
            as_numpy(mean_deltas["change"]) / _FIXED_POINT_SCALE
        )
    return MaskedModel(params, word_classes, counts.drop("form"))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` (nats) and `pseudo_perplexity` per row.

    Tokens are words, and all of them are scored. Out-of-vocabulary words get a count of 1. A null
    or empty text has a log-likelihood of 0 and a null perplexity.
    """
    score_fn = partial(_score_texts, values=model.values, cells=model.cells)
    schema = "doc_id long, n_tokens long, log_likelihood double, rare array<string>"
    scored_df = map_text_batches(
        select_keyed_texts(docs).drop("text_hash"), score_fn, schema
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    rare_log_counts = _sum_log_counts(
        scored_df.select("row", explode("rare").alias("word")), model.counts
    )
    log_likelihood = col("log_likelihood") + zeroifnull("log_counts")
    return scored_df.join(rare_log_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _sum_log_counts(rare: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the log counts of rare words per `row`, using decimals so the sum is order-independent.

    A shuffle hash join avoids sorting every occurrence, and its partition count scales with the
    vocabulary. Rare words are not hot keys, since every frequent word is at least as common.
    """
    repeated_words = counts.filter(col("count") > 1)
    shuffle_partitions = int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, repeated_words.count() // _PART_WORDS + 1)
    log_counts = repeated_words.select(
        "word", log("count").cast("decimal(8, 6)").alias("log_count")
    )
    log_counts = log_counts.repartition(num_partitions, "word").hint("shuffle_hash")
    joined_df = rare.repartition(num_partitions, "word").join(log_counts, "word")
    return joined_df.groupBy("row").agg(
        F.sum("log_count").cast("double").alias("log_counts")
    )


def _assign_word_classes(counts: DataFrame, frequent_words: int) -> WordClasses:
    """Bucket words into single-shape classes with roughly equal sums of sqrt(count)."""
    top_words = counts.orderBy(desc("count"), "word").limit(frequent_words).toArrow()
    shapes = as_numpy(top_words["form"])
    frequent_counts = as_numpy(top_words["count"])
    # Add one to each shape's count to reserve probability mass for an unseen word.
    rare_counts = 1 - np.bincount(shapes, frequent_counts, _NUM_WORD_SHAPES)
    for shape, count in counts.groupBy("form").sum("count").collect():
        rare_counts[shape] += count
    shapes = np.append(shapes, np.arange(_NUM_WORD_SHAPES))
    entry_counts = np.append(frequent_counts, rare_counts)
    order = np.lexsort((-entry_counts, shapes))
    cum_weights = np.cumsum(np.sqrt(entry_counts[order]))
    buckets = (cum_weights / cum_weights[-1] * (NUM_CLASSES - _NUM_WORD_SHAPES)).astype(
        int
    )
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = np.cumsum(run_start_mask(shapes[order], buckets)) - 1
    return WordClasses(
        top_words["word"].combine_chunks(),
        frequent_counts,
        class_ids,
        np.bincount(class_ids, entry_counts, NUM_CLASSES),
    )


def _get_word_shapes(words: pa.Array) -> np.ndarray:
    """Like `_matched_forms`, but use a lookup table for words that start and end in ASCII."""
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, words.offset + len(words) + 1)[
        words.offset :
    ]
    data = np.frombuffer(data, np.uint8)
    first_bytes = data[offsets[:-1]]
    last_bytes = data[offsets[1:] - 1]
    shapes = _build_ascii_shape_table()[first_bytes % 128, last_bytes % 128]
    shapes += _NON_ASCII_BIT * ~as_numpy(pc.string_is_ascii(words))
    fallback_indices = np.flatnonzero((first_bytes | last_bytes) >= 128)
    shapes[fallback_indices] = _matched_forms(words.take(fallback_indices))
    return shapes


@cache
def _build_ascii_shape_table() -> np.ndarray:
    char_pairs = [chr(first) + chr(last) for first in range(128) for last in range(128)]
    return _matched_forms(pa.array(char_pairs)).reshape(128, 128)


def _matched_forms(words: pa.Array) -> np.ndarray:
    bits = (
        as_numpy(pc.match_substring_regex(words, pattern))
        for pattern in _WORD_SHAPE_PATTERNS
    )
    return sum(is_set.astype(np.int64) << bit for bit, is_set in enumerate(bits))


def _count_words(chunks: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        words, _ = split_flat_words(chunk["text"])
        buffer.append(words)
        buffered_bytes += words.nbytes
        if buffered_bytes >= _COUNTED_BYTES:
            yield from _aggregate_word_counts(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _aggregate_word_counts(buffer)


def _aggregate_word_counts(words: list[pa.Array]) -> Batches:
    by_word = pa.table({"word": pa.chunked_array(words)}).group_by(
        "word", use_threads=False
    )
    for batch in by_word.aggregate([([], "count_all")]).to_batches():
        distinct_words = batch["word"]
        counts = batch["count_all"]
        yield pa.record_batch(
            {
                "word": distinct_words,
                "form": _get_word_shapes(distinct_words),
                "count": counts,
            }
        )


def _build_contexts(cells: RaggedArray) -> np.ndarray:
    """Return the class IDs in each word's context window, padded at text boundaries."""
    positions = np.arange(len(cells.values)) + CONTEXT_RADIUS * (cells.owners + 1)
    padded = np.full(
        len(positions) + CONTEXT_RADIUS * (len(cells.lengths) + 1),
        PADDING_CLASS,
        _CELL_TYPE,
    )
    padded[positions] = cells.values
    return np.stack(
        [
            padded[positions + offset]
            for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if offset
        ],
        axis=1,
    )


def _train_replica(
    chunks: Batches, values: np.ndarray, cells: WordClasses, seed: int
) -> Batches:
    network = WindowNetwork(values)
    squared_grads = np.full_like(values, 1e-4)
    rng, num_examples = np.random.default_rng(seed), 0
    for chunk in chunks:
        words, lengths = split_flat_words(chunk["text"])
        class_ids = cells.of_entry[cells.entries(words)]
        order = rng.permutation(len(class_ids))
        contexts = _build_contexts(RaggedArray(class_ids, lengths)).take(order, 0)
        targets = class_ids[order]
        for start in range(0, len(order), _TRAINING_BATCH_SIZE):
            batch = slice(start, start + _TRAINING_BATCH_SIZE)
            network.learn(contexts[batch], targets[batch], squared_grads)
        num_examples += len(order)
    if num_examples:
        deltas = np.rint((network.values - values) * _FIXED_POINT_SCALE).astype(
            np.int64
        )
        yield pa.record_batch({"examples": [num_examples], "changes": [deltas]})


def _score_texts(chunks: Batches, values: np.ndarray, cells: WordClasses) -> Batches:
    network = WindowNetwork(values)
    # Rare words use a count of 1 here; their log counts are joined in later.
    in_class_log_probs = np.log(
        np.append(cells.counts, np.ones(_NUM_WORD_SHAPES))
        / cells.totals[cells.of_entry]
    )
    for chunk in chunks:
        words, lengths = split_flat_words(chunk["text"])
        entries = cells.entries(words)
        class_ids = RaggedArray(cells.of_entry[entries], lengths)
        log_probs = in_class_log_probs[entries]
        contexts = _build_contexts(class_ids)
        for start in range(0, len(log_probs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[batch] += network.log_probabilities(
                contexts[batch], class_ids.values[batch]
            )
        is_rare = entries >= len(cells.frequent)
        rare_offsets = lengths_to_offsets(class_ids.total(is_rare)).astype(np.int32)
        yield replace_text_with_columns(
            chunk,
            n_tokens=lengths,
            log_likelihood=np.bincount(class_ids.owners, log_probs, len(chunk)).astype(
                float
            ),
            rare=pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare)),
        )
