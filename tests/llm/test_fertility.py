"""Tests for tokenizer metrics, checked against the tokenizer itself, and the filters that use them."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import sentencepiece

from farelake.llm.fertility import METRIC_COLUMNS, drop_rejected, evaluate_documents
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def test_metrics_match_full_text_tokenization(spark, vocabularies):
    model = sentencepiece.SentencePieceProcessor(f"{vocabularies}/piece_bpe_32k.model")
    texts = [generate_text(1, 60), "ᚠᚢᚦ runes ᚨᚱᚲ", "so so so so"]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = model.encode(text)
        entropy_bits = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        num_chars = len(text.replace(" ", ""))
        num_fallbacks = sum(model.is_byte(ids))
        normalized_entropy = entropy_bits / math.log2(len(ids))
        expected.append(
            (doc_id, num_chars / len(ids), num_fallbacks / len(ids), normalized_entropy)
        )
    docs = documents(spark, enumerate([*texts, None]))
    evaluated_df = evaluate_documents(docs, vocabularies=["piece_bpe_32k.model"])
    assert_same_rows(
        evaluated_df.select("doc_id", *METRIC_COLUMNS), [*expected, (3, 0.0, 0.0, 0.0)]
    )


def test_rejects_low_quality_text_and_keeps_prose_in_any_script(spark):
    rng = random.Random(1)
    small_vocabulary = "water stone river from with that".split()
    clean = [(i, generate_text(i, 20 + i * 10), "en") for i in range(60)]
    clean += [
        (
            60,
            "Река медленно течёт между старыми домами, и утром над водой стоит туман.",
            "ru",
        ),
        (61, "Το ποτάμι κυλά αργά ανάμεσα στα παλιά σπίτια κάθε ήσυχο πρωί.", None),
        (None, generate_text(62), "en"),
        clean[0],
    ]
    # Synthetic low-quality documents, each with its expected rejection reason.
    low_quality = [
        (0, generate_text(70).replace(" ", "#$% "), "en", "chars_per_token"),
        (71, " ".join(rng.choices(small_vocabulary, k=150)), "en", "token_entropy"),
        (
            72,
            " ".join(f"remembers{chr(0xA500 + n)}" for n in range(50)),
            "xx",
            "fallback_share",
        ),
        (73, generate_text(73, 50) * 2, "en", "base"),
        (74, "Too short.", "en", "base"),
        (75, None, None, "base"),
    ]
    docs = documents(spark, clean + [row[:3] for row in low_quality])
    rejected_df = evaluate_documents(docs).filter("not kept").select("doc_id", "reason")
    assert_same_rows(rejected_df, [(row[0], row[3]) for row in low_quality])
    assert_same_rows(drop_rejected(docs), documents(spark, clean))


def _make_corrupted_text(seed: int) -> str:
    """Generate synthetic prose with pipes or symbols inserted between words."""
    return generate_text(seed).replace(" ", (" | ", "### ", "$$$ ")[seed % 3])


def _make_non_alphabetic_text(seed: int) -> str:
    """Letterless noise made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("#*$%&|<>0123456789", k=5)) for _ in range(200))


def _kept_ids(spark, rows: list[tuple]) -> set[int]:
    return {
        row.doc_id
        for row in evaluate_documents(documents(spark, rows)).filter("kept").collect()
    }


def test_rejects_corrupted_source_making_up_a_third_of_rows(spark):
    clean = [(i, generate_text(i), "en", "books") for i in range(120)]
    corrupted = [(i, _make_corrupted_text(i), "en", "poor") for i in range(120, 180)]
    assert _kept_ids(spark, clean + corrupted) == set(range(120))


def test_non_alphabetic_noise_does_not_set_its_own_baseline(spark):
    clean = [(i, generate_text(i), "en") for i in range(40)]
    # Synthetic prose in Georgian letters, a script with no dedicated category in script detection.
    latin_to_georgian = {ord("a") + i: 0x10D0 + i for i in range(26)}
    clean += [
        (i, generate_text(i).lower().translate(latin_to_georgian), "en")
        for i in range(40, 70)
    ]
    noise = [
        (i, _make_non_alphabetic_text(i), ("en", None)[i % 2]) for i in range(100, 220)
    ]
    noise += [(i, _make_non_alphabetic_text(i) + " λ", "en") for i in range(220, 260)]
    assert _kept_ids(spark, clean + noise) == set(range(70))
    assert _kept_ids(spark, noise) == set()


@pytest.mark.parametrize("size", [15, 29, 300])
def test_rejects_corrupted_text_regardless_of_group_size(spark, size):
    corrupted = [(i, _make_corrupted_text(i), "en") for i in range(5)]
    clean = [(i, generate_text(i), "en") for i in range(6, size)]
    clean.append((5, generate_text(5).upper(), "en"))
    assert _kept_ids(spark, corrupted + clean) == set(range(5, size))


def test_keeps_high_fertility_rare_languages_but_rejects_corrupted_text(spark):
    clean = [(i, generate_text(i), "en") for i in range(40)]
    # Simulate rare languages with reversed text, which splits into far more tokens per word.
    clean += [
        (40 + n, generate_text(n)[::-1], lang)
        for n, lang in enumerate(["aa", "bb", "bb", "cc"])
    ]
    corrupted = [
        (51, _make_corrupted_text(51)[::-1], "cc"),
        (54, _make_corrupted_text(54), "dd"),
    ]
    assert _kept_ids(spark, clean + corrupted) == set(range(44))
