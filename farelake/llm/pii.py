"""Detect and mask personally identifiable information (PII).

Regexes with validation checks detect email addresses, IP addresses, card numbers and international
phone numbers. A conditional random field (CRF) over word shapes tags every line to add what regexes
cannot express: other formats of those four, names, street addresses, identity numbers and secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.llm.arrays import (
    Batches,
    RaggedArray,
    as_numpy,
    lengths_to_offsets,
    split_lines,
    dictionary_encode_words,
    replace_text_with_columns,
)
from farelake.llm.crf import Crf, Features, train_crf
from farelake.llm.tables import map_text_batches, or_empty, row_struct
from farelake.llm.word_shapes import SURROUNDING_PUNCTUATION, index_word_features

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "address", "identity", "secret")

MAX_EXAMPLES = 20_000

Span = tuple[str, int, int]

# The email and IP patterns also match a prefix without `rest`; those matches are discarded. This
# gives the same results without rescanning a long alphanumeric run from every position.
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
    "ip": r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?",
    "card": r"[0-9](?P<rest>(?:[ -]?[0-9])++)",
    "phone": r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])",
}
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Crf:
    """Train the CRF on rows of `text` and `spans` (`kind`, `start`, `end`), such as short passages.

    At most `max_examples` rows are sampled by hash and collected to the driver. A word gets the
    label of a span it overlaps. Spans with nulls or with a kind not in `KINDS` are ignored.
    """
    examples = examples.select(or_empty("text").alias("text"), "spans")
    sample = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    texts = sample["text"].combine_chunks()
    labelled_texts = zip(texts.to_pylist(), sample["spans"].to_pylist())
    labels = [
        label
        for text, spans in labelled_texts
        for label in _spans_to_labels(text, spans or [])
    ]
    # BIO tagging: kind k has B label 2k + 1 and I label 2k + 2. I may only follow its own B or I.
    prev_label, next_label = np.indices((2 * len(KINDS) + 1,) * 2)
    allowed_transitions = (
        (next_label % 2 == 1)
        | (next_label == 0)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    return train_crf(
        *_featurize_lines(split_lines(texts)[0]),
        np.array(labels, int),
        allowed_transitions,
    )


def detect_pii(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return `doc_id`, `base_spans` (regex only) and `spans` (regex and CRF) for each row.

    Spans have `kind`, `start` and an exclusive `end` in code points, sorted in `KINDS` order, then
    by start. Base spans of different kinds may overlap, but CRF spans never overlap a base span.
    Null text is treated as empty. Rows are processed independently, so duplicates get equal results.
    """
    texts = docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    schema = f"doc_id long, base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
    return map_text_batches(
        texts, partial(_detect_pii_in_batches, tagger=tagger), schema
    )


def mask_pii(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one mask, and null text stays null. If an `n_chars` column
    exists, it is recomputed for rows whose text changed.
    """
    input_df = docs.select(row_struct().withField("text", lit("")).alias("row"), "text")
    schema = StructType([*input_df.schema]).add("changed", "boolean")
    masked_df = map_text_batches(
        input_df, partial(_mask_pii_in_batches, tagger=tagger), schema
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("changed"), length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return masked_df.select(row.alias("row")).select("row.*")


def format_spans(spans_col: str) -> Column:
    """Format a column of spans as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, dropping any that fail validation."""
    return [
        (kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if match["rest"] and _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _spans_to_labels(text: str, spans: list[dict]) -> list[int]:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    labels = [0] * len(word_spans)
    for span in spans:
        if span and None not in span.values() and span["kind"] in KINDS:
            begin_label = 2 * KINDS.index(span["kind"]) + 1
            prev_end = None
            for i, (start, end) in enumerate(word_spans):
                if start < span["end"] and span["start"] < end:
                    is_continuation = (
                        prev_end is not None and "\n" not in text[prev_end:start]
                    )
                    labels[i], prev_end = begin_label + is_continuation, end
    return labels


def _featurize_lines(lines: pa.Array) -> tuple[Features, RaggedArray]:
    distinct_words, word_ids = dictionary_encode_words(lines)
    features, feature_indices = index_word_features(distinct_words)
    return features, RaggedArray(feature_indices[word_ids.values], word_ids.lengths)


def _labels_to_spans(line: str, labels: np.ndarray) -> Iterator[Span]:
    words = list(_WORD_PATTERN.finditer(line))
    labels = np.append(labels, 0)
    for first in np.flatnonzero(labels % 2):
        last = first
        while labels[last + 1] == labels[first] + 1:
            last += 1
        value = line[words[first].start() : words[last].end()].lstrip(
            SURROUNDING_PUNCTUATION
        )
        start = words[last].end() - len(value)
        if value:
            yield KINDS[labels[first] // 2], start, start + len(
                value.rstrip(SURROUNDING_PUNCTUATION)
            )


def _drop_overlapping_spans(
    base_spans: list[Span], spans: Iterator[Span]
) -> list[Span]:
    """Return the spans that do not overlap any of `base_spans`."""
    intervals = sorted(span[1:] for span in base_spans)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span
        for span in spans
        if max_ends[bisect_left(intervals, (span[2],))] <= span[1]
    ]


def _detect_spans(
    texts: pa.Array, tagger: Crf
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the base (regex) spans and all spans for each text. Spans never cross lines."""
    lines, line_counts = split_lines(texts)
    features, words = _featurize_lines(lines)
    labels = tagger.decode(features, words)
    word_offsets = words.offsets
    text_indices = np.repeat(np.arange(len(texts)), line_counts)
    line_starts = lengths_to_offsets(as_numpy(pc.utf8_length(lines)) + 1)
    offsets_in_text = (
        line_starts[:-1] - line_starts[lengths_to_offsets(line_counts)[text_indices]]
    ).tolist()
    may_match = as_numpy(pc.match_substring_regex(lines, "[0-9@]"))

    base_spans = [[] for _ in line_counts]
    all_spans = [[] for _ in line_counts]
    for i in np.flatnonzero(may_match | (words.total(labels) > 0)):
        line, offset = lines[i].as_py(), offsets_in_text[i]
        regex_spans = find_pattern_spans(line)
        crf_spans = _drop_overlapping_spans(
            regex_spans,
            _labels_to_spans(line, labels[word_offsets[i] : word_offsets[i + 1]]),
        )
        for output, spans in (
            (base_spans, regex_spans),
            (all_spans, regex_spans + crf_spans),
        ):
            output[text_indices[i]] += [
                (kind, start + offset, end + offset) for kind, start, end in spans
            ]
    for spans in (*base_spans, *all_spans):
        spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return base_spans, all_spans


def _detect_pii_in_batches(chunks: Batches, tagger: Crf) -> Batches:
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    for chunk in chunks:
        base_spans, all_spans = _detect_spans(chunk["text"], tagger)
        yield replace_text_with_columns(
            chunk,
            base_spans=pa.array(base_spans, spans_type),
            spans=pa.array(all_spans, spans_type),
        )


def _mask_pii_in_batches(chunks: Batches, tagger: Crf) -> Batches:
    for chunk in chunks:
        texts = chunk["text"]
        _, all_spans = _detect_spans(texts.fill_null(""), tagger)
        masked = [
            text and _mask_spans(text, spans)
            for text, spans in zip(texts.to_pylist(), all_spans)
        ]
        yield replace_text_with_columns(
            chunk, text=pa.array(masked, texts.type), changed=[*map(bool, all_spans)]
        )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
