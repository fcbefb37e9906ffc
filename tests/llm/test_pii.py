"""Tests for PII patterns against reference regexes and for the CRF tagger on held-out lines."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from farelake.llm.arrays import RaggedArray
from farelake.llm.crf import OFFSETS, Crf
from farelake.llm.pii import detect_pii, mask_pii, find_pattern_spans, train_tagger
from farelake.llm.pii_examples import generate_labelled_examples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, records

# All names, numbers and secrets here are synthetic test data.
MASKING_CASES = {
    "😀 Write to jo.99@mail.example.com, today.": "😀 Write to [EMAIL], today.",
    "First line\r\n\nhost 10.0.0.7 is up": "First line\r\n\nhost [IP] is up",
    "Paid with 4111 1111 1111 1111 at noon": "Paid with [CARD] at noon",
    "Ring +1 (555) 010-0199 or (555) 010-0123 soon": "Ring [PHONE] or [PHONE] soon",
    "We met Dr. Quill Marrow in the garden.": "We met Dr. [NAME] in the garden.",
    "They moved to 412 Larkspur Avenue last winter": "They moved to [ADDRESS] last winter",
    "Her SSN is not 078-05-1120 at all": "Her SSN is not [IDENTITY] at all",
    'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" first': 'set token = "[SECRET]" first',
    "ask quill [at] example [dot] org again": "ask [EMAIL] again",
    "from 10.0.0.7@relay.example.com only": "from [EMAIL] only",
}
TEXTS_WITHOUT_PII = [
    "In 1998, some 12,500 people paid $4.50 each. New Harbour opened on 2001-05-17.",
    "Copyright (c) 2021 The Example Authors. SPDX-License-Identifier: Apache-2.0",
    "See " + "notes.txt setup.cfg index.html " * 20,
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


def reference_pii_spans(text: str) -> list[tuple]:
    def reverse_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def passes_luhn(digits: list[int]) -> bool:
        return sum(sum(divmod(d << n % 2, 10)) for n, d in enumerate(digits)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(reverse_digits(m)) <= 19
            and passes_luhn(reverse_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(reverse_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng, pii_types = random.Random(1), set()
    fragments = [*"0127..- +(@_aé٣", "255", "256", "0001", "4111", ".1", "a.b", "+4"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=40))
        assert find_pattern_spans(text) == reference_pii_spans(text)
        pii_types |= {span[0] for span in reference_pii_spans(text)}
    assert len(pii_types) == 4
    assert find_pattern_spans("a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1") == []


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    shapes = (4, len(OFFSETS), 3), (len(OFFSETS), 3), (3, 3)
    crf = Crf({"a": 0, "b": 1, "c": 2}, *(rng.normal(size=shape) for shape in shapes))

    def score_path(words: list[int], path: tuple) -> float:
        total = sum(crf.transitions[transition] for transition in pairwise((0, *path)))
        for (pos, label), (slot, offset) in product(
            enumerate(path), enumerate(OFFSETS)
        ):
            in_bounds = 0 <= pos + offset < len(words)
            total += (crf.weights[words[pos + offset]] if in_bounds else crf.edge)[
                slot, label
            ]
        return total

    lines = [rng.integers(0, 3, rng.integers(6)).tolist() for _ in range(30)]
    best_paths = (
        max((score_path(w, p), p) for p in product(range(3), repeat=len(w)))[1]
        for w in lines
    )
    assert crf.decode("abc", RaggedArray.of(lines)).tolist() == [
        label for p in best_paths for label in p
    ]


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = records(generate_labelled_examples(spark, lines=1500, seed=7))
    docs = documents(spark, enumerate(row["text"] for row in examples))
    predicted = records(detect_pii(docs, tagger))
    predicted = {
        (row["doc_id"], *span.values()) for row in predicted for span in row["spans"]
    }
    expected = {
        (doc_id, *span.values())
        for doc_id, row in enumerate(examples)
        for span in row["spans"]
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_masks_pii_and_leaves_other_data_unchanged(spark, tagger):
    clean = [*EDGE_CASE_DOCUMENTS, *enumerate(TEXTS_WITHOUT_PII)]
    before = [(1, text, "en", "s", len(text)) for text in MASKING_CASES]
    after = [(1, text, "en", "s", len(text)) for text in MASKING_CASES.values()]
    masked = mask_pii(documents(spark, clean + before), tagger)
    assert_same_rows(masked, documents(spark, clean + after))


def test_untrained_tagger_preserves_base_spans(spark):
    untrained = train_tagger(generate_labelled_examples(spark, lines=0))
    detections = records(
        detect_pii(documents(spark, enumerate(MASKING_CASES)), untrained)
    )
    for row, text in zip(detections, MASKING_CASES, strict=True):
        assert [(*span.values(),) for span in row["spans"]] == reference_pii_spans(text)
        assert row["spans"] == row["base_spans"]
