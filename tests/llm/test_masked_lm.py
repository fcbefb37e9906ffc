"""Tests for the window network's numerics and masked language model scoring on held-out text."""

from __future__ import annotations

import math
import pickle
import random
import re
import time
import timeit
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import masked_lm
from farelake.llm.masked_lm import _train_replica, score_documents, train_model
from farelake.llm.window_network import NUM_CLASSES, PADDING_CLASS, WindowNetwork
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, WORDS, sort_by_id, documents
from tests.support import get_physical_plan, records, to_sorted_tuples


@pytest.fixture
def network():
    num_weights = len(WindowNetwork().values)
    return WindowNetwork(np.random.default_rng(1).normal(0, 0.3, num_weights))


def test_class_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([5, PADDING_CLASS, 77, 5], (NUM_CLASSES, 1)), np.arange(NUM_CLASSES)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 9, (50, 4))
    targets = rng.integers(0, NUM_CLASSES, 50)
    for _ in range(5):
        step = 1e-5 * rng.normal(size=len(network.values))
        log_prob_minus, log_prob_plus = (
            WindowNetwork(weights).log_probabilities(contexts, targets).mean()
            for weights in (network.values - step, network.values + step)
        )
        assert network.gradient(contexts, targets) @ step == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, 1e-3
        )


def test_pickled_weights_train_identically_without_slowdown():
    rng = np.random.default_rng(4)
    contexts = rng.integers(0, NUM_CLASSES, (512, 4))
    targets = rng.integers(0, NUM_CLASSES, 512)
    weights = WindowNetwork.untrained(np.ones(NUM_CLASSES), 0).values
    local = WindowNetwork(weights)
    unpickled = WindowNetwork(pickle.loads(pickle.dumps(weights)))

    def time_training(network: WindowNetwork) -> float:
        step = partial(network.learn, contexts, targets, np.ones_like(network.values))
        return timeit.timeit(step, timer=time.thread_time, number=5)

    ratios = [time_training(unpickled) / time_training(local) for _ in range(21)]
    assert np.array_equal(unpickled.values, local.values) and not np.array_equal(
        local.values, weights
    )
    assert np.median(ratios) < 1.4
    assert unpickled.values.dtype is np.dtype(np.float32)


def test_every_position_is_a_training_target_once(spark, monkeypatch):
    texts = [" ".join(WORDS[:23] * 30), "", "river", " ".join(WORDS[23:])]
    model = train_model(documents(spark, enumerate(texts)))
    targets = []
    monkeypatch.setattr(
        WindowNetwork, "learn", lambda self, _, class_ids, __: targets.extend(class_ids)
    )
    (trained,) = _train_replica(
        [pa.record_batch({"text": texts})], model.values, model.cells, 0
    )
    words = pa.array(" ".join(texts).split())
    assert sorted(targets) == sorted(model.cells.of_entry[model.cells.entries(words)])
    assert trained["examples"].to_pylist() == [len(words)]


def test_word_shapes_match_regex_and_fall_back_only_for_non_ascii_ends(monkeypatch):
    boundary_chars = [*map(chr, range(128)), *"Éé漢Ж😀…"]
    words = [
        "skipped",
        *boundary_chars,
        *map("".join, product(boundary_chars, ["", "a.", "ü"], boundary_chars)),
    ]
    words = pa.array(words).slice(1)
    match_shapes = masked_lm._matched_forms
    assert np.array_equal(masked_lm._get_word_shapes(words), match_shapes(words))
    assert len(masked_lm._get_word_shapes(words.slice(0, 0))) == 0
    fallback_words = []
    monkeypatch.setattr(
        masked_lm,
        "_matched_forms",
        lambda subset: fallback_words.extend(subset) or match_shapes(subset),
    )
    masked_lm._get_word_shapes(pa.array(["River", "grün.", "Über", "café"]))
    assert [word.as_py() for word in fallback_words] == ["Über", "café"]


def test_task_emits_one_count_per_word_unless_byte_limit_is_exceeded(monkeypatch):
    texts = [" ".join(WORDS[start:]) for start in range(10)] + ["", " "]
    batches = [pa.record_batch({"text": [text]}) for text in texts]
    expected = Counter(" ".join(texts).split())

    def collect_counts() -> list[tuple]:
        rows = pa.Table.from_batches(masked_lm._count_words(batches)).to_pylist()
        return [(row["word"], row["count"]) for row in rows]

    assert sorted(collect_counts()) == sorted(expected.items())
    monkeypatch.setattr(masked_lm, "_COUNTED_BYTES", 1000)
    assert len(collect_counts()) > len(expected)
    assert (
        Counter(word for word, count in collect_counts() for _ in range(count))
        == expected
    )


def test_rare_word_lookup_uses_hash_join_with_partitions_scaled_to_vocabulary(
    spark, monkeypatch
):
    docs = documents(
        spark, [(n, " ".join(f"w{i}" for i in range(n, 100))) for n in range(3)]
    )
    model = train_model(docs, frequent_words=5)
    scores = score_documents(docs, model)
    assert "ShuffledHashJoin [word" in get_physical_plan(scores)
    monkeypatch.setattr(masked_lm, "_PART_WORDS", 10)
    partitioned_scores = score_documents(docs, model)
    assert re.findall(
        r"hashpartitioning\(word#\d+, (\d+)", get_physical_plan(partitioned_scores)
    ) == ["10", "10"]
    assert sort_by_id(to_sorted_tuples(partitioned_scores)) == sort_by_id(
        to_sorted_tuples(scores)
    )


def test_model_uses_bidirectional_context_on_held_out_text(spark):
    rng = random.Random(3)

    def generate_word_pairs(count: int) -> str:
        return " ".join(f"{word} {word}{word}" for word in rng.choices(WORDS, k=count))

    model = train_model(
        documents(spark, [(n, generate_word_pairs(2000)) for n in range(150)]).coalesce(
            2
        )
    )
    held_out = generate_word_pairs(500)
    shuffled = " ".join(rng.sample(held_out.split(), 1000))
    scores = records(
        score_documents(documents(spark, enumerate([held_out, shuffled])), model)
    )
    held_out_perplexity, shuffled_perplexity = (
        row["pseudo_perplexity"] for row in sorted(scores, key=repr)
    )
    # With one-sided context, every second word is unpredictable, giving perplexity sqrt(len(WORDS)).
    assert held_out_perplexity < math.sqrt(
        len(WORDS)
    ) / 2 and shuffled_perplexity > len(WORDS)


def test_edge_case_scores_sum_per_word_log_probabilities(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = train_model(docs, frequent_words=20)
    counts = dict(to_sorted_tuples(model.counts))
    classes = model.cells
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        words = [word.decode() for word in (text or "").encode().split()]
        class_ids = classes.of_entry[classes.entries(pa.array(words, pa.string()))]
        padded = [PADDING_CLASS] * 2 + class_ids.tolist() + [PADDING_CLASS] * 2
        contexts = np.array(
            [padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(class_ids))]
        )
        log_prob = sum(
            math.log(counts[word] / classes.totals[class_id])
            for word, class_id in zip(words, class_ids)
        )
        log_prob += (
            WindowNetwork(model.values).log_probabilities(contexts, class_ids).sum()
            if words
            else 0
        )
        perplexity = math.exp(-log_prob / len(words)) if words else None
        expected.append((doc_id, len(words), float(log_prob), perplexity))
    assert sum(counts.values()) == sum(row[1] for row in expected)
    scores = sort_by_id(to_sorted_tuples(score_documents(docs, model)))
    for actual_row, expected_row in zip(scores, sort_by_id(expected), strict=True):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == (
            pytest.approx(expected_row[2:], rel=1e-4) if expected_row[1] else (0, None)
        )
