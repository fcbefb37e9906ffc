"""Counts for text quality filtering: words, symbols, duplicate lines and repeated word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import (
    RaggedArray,
    as_numpy,
    dense_ranks,
    concat_ranges,
    run_start_mask,
    split_lines,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
OTHER_SCRIPT = "Other"
LETTERLESS = "Letterless"


def compute_base_counts(
    texts: pa.Array, distinct_words: pa.Array, words: RaggedArray
) -> dict[str, np.ndarray]:
    """Return per-text counts keyed by metric name, given the output of `dictionary_encode_words`."""
    symbol_counts = as_numpy(pc.count_substring_regex(distinct_words, SYMBOL_PATTERN))
    return {
        "n_words": words.lengths,
        "word_chars": words.total(
            as_numpy(pc.utf8_length(distinct_words))[words.values]
        ),
        "n_symbols": words.total(symbol_counts[words.values]),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def detect_dominant_scripts(distinct_words: pa.Array, words: RaggedArray) -> list[str]:
    """Return each text's most common script, or `LETTERLESS` unless most words contain a letter.

    Each word counts toward the first of `SCRIPTS` that it uses, or toward `OTHER_SCRIPT` if all its
    letters are from other scripts.
    """
    labels = [*SCRIPTS, OTHER_SCRIPT, LETTERLESS]
    script_ids = np.full(len(distinct_words), len(labels) - 1)
    unmatched = np.arange(len(distinct_words))
    for script_id, name in enumerate([*SCRIPTS, "L"]):
        is_match = as_numpy(
            pc.match_substring_regex(distinct_words.take(unmatched), rf"\p{{{name}}}")
        )
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    flat_indices = words.owners * len(labels) + script_ids[words.values]
    script_counts = np.bincount(
        flat_indices, minlength=len(words.lengths) * len(labels)
    ).reshape(-1, len(labels))
    return [
        labels[row[:-1].argmax()] if row[:-1].sum() > row[-1] else LETTERLESS
        for row in script_counts
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, line_counts = split_lines(texts)
    has_word = as_numpy(pc.binary_length(pc.ascii_ltrim_whitespace(lines))) > 0
    text_indices = np.repeat(np.arange(len(texts)), line_counts)
    line_keys = np.sort(
        (text_indices << 32 | as_numpy(lines.dictionary_encode().indices))[has_word]
    )
    return np.bincount(
        line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    text_indices = words.owners
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - REPEAT_NGRAM_SIZE + 1, 0)
    )
    # Prefilter by hash so that only a few candidate n-grams need a word-by-word comparison.
    hashes = text_indices[starts]
    for offset in range(REPEAT_NGRAM_SIZE):
        hashes = hashes * 0x2545F4914F6CDD1D + words.values[starts + offset]
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]

    ngram_ids = dense_ranks(
        text_indices[starts],
        *(words.values[starts + n] for n in range(REPEAT_NGRAM_SIZE)),
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return words.total(is_repeated)
