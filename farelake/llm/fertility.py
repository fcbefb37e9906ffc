"""Document quality filters based on fertility metrics from public tokenizers.

Prose in a given language has a stable number of characters per token, rarely needs byte fallback,
and has high token entropy. Symbol noise, broken encodings and repetitive text do not. Each metric
is averaged over the vocabularies and must fall within a tolerance of the corpus-wide median for the
document's language and script.

Baselines are computed in two passes so that low-quality text does not skew them. An initial median,
which reflects prose as long as prose is the majority, selects the inliers, and only those determine
the final centre and spread. Both are shrunk towards the script-level baseline, more strongly for
languages with fewer texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from farelake.llm.arrays import (
    Batches,
    RaggedArray,
    as_numpy,
    concat_ranges,
    run_start_mask,
    dictionary_encode_words,
    replace_text_with_columns,
)
from farelake.llm.tables import select_keyed_texts, map_text_batches, row_struct
from farelake.llm.text_counts import (
    LETTERLESS,
    compute_base_counts,
    detect_dominant_scripts,
)
from farelake.llm.vocabularies import (
    ByteVocabulary,
    load_byte_vocabulary,
    resolve_vocabulary_path,
)
from farelake.operators.joins import LookupTable, join_null_safe
from farelake.storage.scratch import materialize, scratch_space

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")

# Plausible (min, max) centre for each metric, since a small group may be entirely low quality.
SCRIPT_BOUNDS = {
    "Latin": ((1.5, 8.0), (0.0, 0.25), (0.5, 1.0)),
    "Cyrillic": ((1.2, 7.0), (0.0, 0.25), (0.5, 1.0)),
}
DEFAULT_SCRIPT_BOUNDS = ((0.25, 7.0), (0.0, 1.0), (0.35, 1.0))

# Prior weight of the nearest plausible centre, as a pseudo-count of texts.
_MIN_PLAUSIBLE_TEXTS = 10

# Prior weights of the script baseline, also as pseudo-counts. Languages that share a script have
# similar entropy, but characters per token varies far more between languages than within one.
_SCRIPT_PRIOR_WEIGHTS = {
    "chars_per_token": 0.1,
    "fallback_share": 0.5,
    "token_entropy": 2.0,
}

# Entropy is computed over windows of this many tokens so that it does not grow with text length.
_ENTROPY_WINDOW_TOKENS = 128

# Longer words are split before tokenising, because BPE merging takes superlinear time.
_MAX_WORD_CHARS = 256

_GROUP_KEY = ("lang", "script")
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A metric's tolerance is `deviations` robust standard deviations from the median, clamped between
    the metric's leeway and `max_leeways` times that leeway. The leeway for characters per token is
    a fraction of the median. The tolerance is then widened for texts shorter than `steady_words`,
    whose metrics are noisy.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    deviations: float = 6.0
    chars_per_token_leeway: float = 0.15
    fallback_leeway: float = 0.05
    entropy_leeway: float = 0.06
    steady_words: int = 150
    max_leeways: float = 1.5


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    vocabularies: Sequence[str] = VOCABULARIES,
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns `doc_id`, `text_hash`, `lang`, `script`, `COUNT_COLUMNS`, `METRIC_COLUMNS`,
    `base_failed`, `reason` and `kept` for each row.

    `base_failed` flags too few words, or too many in repeated five-word windows; a null or empty
    text has no words and its metrics are zero. Otherwise `reason` is the first out-of-bounds
    metric, or null. A null `lang` is treated as a separate language. Duplicates get the same result
    and count once towards the baselines. Texts without letters are excluded from the baselines and
    use those of their language's main script, falling back to the corpus's largest group. If
    neither exists, their `reason` is `script`. All-caps texts are lowercased before tokenising.
    """
    paths = [resolve_vocabulary_path(name) for name in vocabularies]
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in METRIC_COLUMNS
    ]
    doc_metrics = map_text_batches(
        select_keyed_texts(docs, "lang"),
        partial(_compute_text_metrics, paths=paths),
        ", ".join(["doc_id long, text_hash long, lang string, script string", *fields]),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    doc_metrics = materialize(doc_metrics.withColumn("base_failed", base_failed))

    baselines = LookupTable(
        _compute_language_baselines(doc_metrics, rules), _GROUP_KEY, weight="texts"
    )
    reason = when(col("base_failed"), "base")
    reason = reason.when(col("usual").isNull(), "script")
    for metric in METRIC_COLUMNS:
        reason = reason.when(~_is_within_bounds(metric, rules), metric)
    evaluated = baselines.join(doc_metrics, spread_by="doc_id").withColumn(
        "reason", reason
    )
    return evaluated.select(
        *doc_metrics.columns, "reason", col("reason").isNull().alias("kept")
    )


def drop_rejected(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    vocabularies: Sequence[str] = VOCABULARIES,
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all their original columns."""
    join_keys = ("doc_id", "text_hash", "lang")
    rejected = (
        evaluate_documents(docs, rules, vocabularies)
        .filter("not kept")
        .select(*join_keys, "kept")
    )
    keyed_docs = select_keyed_texts(docs, "lang", row_struct()).drop("text")
    flagged = LookupTable(materialize(rejected.distinct()), join_keys).join(keyed_docs)
    return flagged.filter(col("kept").isNull()).select("row.*")


def _compute_language_baselines(
    doc_metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    """Materialize each group's text count (`texts`) and per-metric centre and spread (`usual`)."""
    texts = doc_metrics.filter("not base_failed").select(
        "text_hash", "n_words", *_GROUP_KEY, *METRIC_COLUMNS
    )
    with scratch_space(doc_metrics.sparkSession) as store:
        texts = store(texts.distinct())
        with_letters = texts.filter(col("script") != LETTERLESS)
        initial = store(
            _shrink_to_script_baselines(
                _compute_group_baselines(with_letters, lit(True))
            )
        )
        with_letters = LookupTable(initial, _GROUP_KEY, weight="texts").join(
            with_letters, spread_by="text_hash"
        )
        strict_rules = replace(rules, deviations=0.0)
        is_inlier = reduce(
            and_, (_is_within_bounds(metric, strict_rules) for metric in METRIC_COLUMNS)
        )
        baselines = store(
            _shrink_to_script_baselines(
                _compute_group_baselines(with_letters, is_inlier)
            )
        )
        fallbacks = _get_fallback_baselines(
            texts.filter(col("script") == LETTERLESS), baselines
        )
        return materialize(baselines.unionByName(fallbacks))


def _compute_group_baselines(texts: DataFrame, is_inlier: Column) -> DataFrame:
    """Compute each group's baselines from its inliers, or use its overall median if it has none.

    Rounding limits the number of distinct values that a task must count for exact percentiles.
    """
    texts = texts.withColumn("typical", is_inlier)
    texts = texts.withColumns({metric: F.round(metric, 3) for metric in METRIC_COLUMNS})
    stats = []
    for metric in METRIC_COLUMNS:
        # When there are two middle values, pick the one more typical of prose.
        order = "ASC" if metric == "fallback_share" else "DESC"
        median = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {metric} {order})"
        centre = expr(f"coalesce({median} FILTER (WHERE typical), {median})")
        quartiles = percentile(when(col("typical"), col(metric)), [0.25, 0.75])
        spread = zeroifnull(quartiles[1] - quartiles[0]) / _IQR_PER_STDDEV
        stats.append(
            struct(centre.alias("centre"), spread.alias("spread")).alias(metric)
        )
    return texts.groupBy(*_GROUP_KEY).agg(
        count("*").alias("texts"), struct(*stats).alias("usual")
    )


def _shrink_to_script_baselines(baselines: DataFrame) -> DataFrame:
    """Shrink each baseline towards the median of its script's groups, weighted by text count."""

    def shrink(estimate: Column, prior: Column, weight: float) -> Column:
        return estimate + (prior - estimate) * weight / (col("texts") + weight)

    script_aggs, stats = [], []
    for i, metric in enumerate(METRIC_COLUMNS):
        shrunk = []
        for stat in ("centre", "spread"):
            estimate, name = col("usual")[metric][stat], f"{metric}_{stat}"
            script_aggs.append(
                percentile(F.round(estimate, 3), 0.5, col("texts")).alias(name)
            )
            shrunk.append(shrink(estimate, col(name), _SCRIPT_PRIOR_WEIGHTS[metric]))
        centre, spread = shrunk
        limits = lit(list(DEFAULT_SCRIPT_BOUNDS[i]))
        for script, bounds in SCRIPT_BOUNDS.items():
            limits = when(col("script") == script, lit(list(bounds[i]))).otherwise(
                limits
            )
        centre = shrink(
            centre, _clamp(centre, limits[0], limits[1]), _MIN_PLAUSIBLE_TEXTS
        )
        stats.append(
            struct(centre.alias("centre"), spread.alias("spread")).alias(metric)
        )
    baselines = baselines.join(
        broadcast(baselines.groupBy("script").agg(*script_aggs)), "script"
    )
    return baselines.select(*_GROUP_KEY, "texts", struct(*stats).alias("usual"))


def _get_fallback_baselines(letterless: DataFrame, baselines: DataFrame) -> DataFrame:
    """Assign letterless texts the baselines of their language's largest group, else the corpus's."""
    largest = max_by("usual", struct("texts", *_GROUP_KEY))
    groups = letterless.groupBy(*_GROUP_KEY).agg(count("*").alias("texts"))
    lang_baselines = baselines.groupBy("lang").agg(largest.alias("of_language"))
    groups = join_null_safe(groups, lang_baselines, ["lang"], "left")
    groups = groups.crossJoin(broadcast(baselines.agg(largest.alias("of_corpus"))))
    return groups.select(
        *_GROUP_KEY, "texts", coalesce("of_language", "of_corpus").alias("usual")
    )


def _is_within_bounds(metric: str, rules: QualityRules) -> Column:
    value = col(metric)
    baseline = col("usual")[metric]
    centre = baseline["centre"]
    # Two checks are one-sided: low byte fallback and high entropy are both acceptable.
    deviation, leeway = {
        "chars_per_token": (
            F.abs(value - centre),
            rules.chars_per_token_leeway * centre,
        ),
        "fallback_share": (value - centre, lit(rules.fallback_leeway)),
        "token_entropy": (centre - value, lit(rules.entropy_leeway)),
    }[metric]
    tolerance = _clamp(
        rules.deviations * baseline["spread"], leeway, rules.max_leeways * leeway
    )
    length_factor = greatest(try_divide(lit(rules.steady_words), "n_words"), lit(1.0))
    return deviation <= tolerance * sqrt(length_factor)


def _clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _compute_text_metrics(chunks: Batches, paths: list[str]) -> Batches:
    vocabularies = [load_byte_vocabulary(path) for path in paths]
    for chunk in chunks:
        unique_words, word_ids = dictionary_encode_words(chunk["text"])
        counts = compute_base_counts(chunk["text"], unique_words, word_ids)
        unique_words, word_ids = _lowercase_all_caps_texts(
            chunk["text"], unique_words, word_ids
        )
        parts, word_to_parts = _split_long_words(unique_words)
        metric_sums = np.zeros((len(METRIC_COLUMNS), len(chunk)))
        for vocabulary in vocabularies:
            tokens = word_ids.expand(
                word_to_parts.expand(vocabulary.words.ids_of(parts))
            )
            metric_sums += _compute_fertility_metrics(
                tokens, counts["word_chars"], vocabulary
            )
        yield replace_text_with_columns(
            chunk,
            script=detect_dominant_scripts(unique_words, word_ids),
            **counts,
            **dict(zip(METRIC_COLUMNS, metric_sums / len(vocabularies))),
        )


def _lowercase_all_caps_texts(
    texts: pa.Array, unique_words: pa.Array, word_ids: RaggedArray
) -> tuple[pa.Array, RaggedArray]:
    """Lowercase the words of all-caps texts, since uppercase prose tokenises as poorly as noise."""
    all_caps_mask = np.repeat(as_numpy(pc.utf8_is_upper(texts)), word_ids.lengths)
    all_caps_ids, inverse = np.unique(
        word_ids.values[all_caps_mask], return_inverse=True
    )
    new_ids = word_ids.values.copy()
    new_ids[all_caps_mask] = len(unique_words) + inverse
    lowercased = pc.utf8_lower(unique_words.take(all_caps_ids))
    return pa.concat_arrays([unique_words, lowercased]), RaggedArray(
        new_ids, word_ids.lengths
    )


def _split_long_words(words: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return word parts of at most `_MAX_WORD_CHARS` characters and each word's part indexes."""
    part_counts = -(-as_numpy(pc.utf8_length(words)) // _MAX_WORD_CHARS)
    if (part_counts > 1).any():
        words = pa.array(
            word[start : start + _MAX_WORD_CHARS]
            for word in as_numpy(words)
            for start in range(0, len(word), _MAX_WORD_CHARS)
        )
    return words, RaggedArray(np.arange(len(words)), part_counts)


def _compute_fertility_metrics(
    tokens: RaggedArray, n_chars: np.ndarray, vocabulary: ByteVocabulary
) -> list[np.ndarray]:
    n_tokens = np.maximum(tokens.lengths, 1)
    n_fallbacks = tokens.total(vocabulary.is_fallback[tokens.values])
    return [n_chars / n_tokens, n_fallbacks / n_tokens, _normalized_entropy(tokens)]


def _normalized_entropy(tokens: RaggedArray) -> np.ndarray:
    """Return each row's windowed token entropy as a fraction of the maximum (no repeated tokens)."""
    n_rows = len(tokens.lengths)
    n_windows = -(-tokens.lengths // _ENTROPY_WINDOW_TOKENS)
    row_ids = np.repeat(np.arange(n_rows), n_windows)
    window_sizes = (tokens.lengths[row_ids] + concat_ranges(0, n_windows)) // n_windows[
        row_ids
    ]
    sorted_ids = np.sort(
        np.repeat(np.arange(len(window_sizes)) << 32, window_sizes) | tokens.values
    )
    run_starts = np.flatnonzero(run_start_mask(sorted_ids))
    counts = np.diff(run_starts, append=len(sorted_ids))
    n_log_n = np.arange(_ENTROPY_WINDOW_TOKENS + 1) * np.log2(
        np.arange(_ENTROPY_WINDOW_TOKENS + 1).clip(1)
    )
    max_bits = np.bincount(row_ids, n_log_n[window_sizes], n_rows)
    redundant_bits = np.bincount(
        row_ids[sorted_ids[run_starts] >> 32], n_log_n[counts], n_rows
    )
    return (max_bits - redundant_bits) / np.maximum(max_bits, 1)
