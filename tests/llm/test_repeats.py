"""Tests for the suffix array and substring deduplication against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from farelake.llm.repeats import remove_duplicate_substrings
from farelake.llm.suffix_array import rank_suffixes
from farelake.operators.frames import create_small_df
from farelake.schemas import BIGINT, schema_of
from farelake.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_by_id, documents, generate_text
from tests.support import records


def reference_remove_repeats(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    result = []
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if window_counts[text[i : i + size]] > 1:
                duplicate_mask[i : i + size] = b"x" * size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                row[0],
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return sort_by_id(result)


def run_repeat_removal(spark, rows: list[tuple], size: int, **options) -> list[tuple]:
    result = records(
        remove_duplicate_substrings(documents(spark, rows), size, **options)
    )
    spans = ([(span["start"], span["end"]) for span in row["spans"]] for row in result)
    return sort_by_id(
        (row["doc_id"], row["n_bytes"], doc_spans, row["kept"])
        for row, doc_spans in zip(result, spans)
    )


@pytest.mark.parametrize("depth", [5, 27])
def test_suffixes_are_sorted_and_hot_key_is_spread_across_partitions(spark, depth):
    rng = random.Random(depth)
    strings = [
        rng.choices(range(3), [8, 1, 1], k=rng.randint(1, 27)) for _ in range(100)
    ]
    strings += [[5]] * 1500 + [[0] * 27, [0, 1] * 13]
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    string_ids = [string_id for string_id, string in enumerate(strings) for _ in string]
    rows = ((string_ids[i], i, suffix[0]) for i, suffix in enumerate(suffixes))
    symbols = create_small_df(
        spark, rows, schema_of(string=BIGINT, at=BIGINT, symbol=BIGINT)
    )
    ranked = records(
        rank_suffixes(symbols, depth, materialize, part_rows=200).orderBy(
            "part", "rank"
        )
    )
    assert [suffixes[row["at"]][:depth] for row in ranked] == sorted(
        s[:depth] for s in suffixes
    )
    assert max(Counter(row["part"] for row in ranked).values()) < 700


def test_edge_cases_and_repeats_near_minimum_length_match_reference(spark):
    passage = generate_text(99, 150)
    boundary_cases = [
        (100, f"{generate_text(100)}<{passage[:400]}>{generate_text(101)}"),
        (101, f"[{passage[:400]}]"),
        (102, f"{generate_text(102)}<{passage[401:800]}>"),
        (103, f"[{passage[401:800]}]{generate_text(103)}"),
        (104, generate_text(4)[:300]),
        (105, generate_text(4)[300:600]),
        (106, "é" + generate_text(106, 100) + "è" + generate_text(106, 100) + "ê"),
        (107, "y" * 400),
        (108, "z" * 401),
    ]
    rows = EDGE_CASE_DOCUMENTS + boundary_cases
    assert run_repeat_removal(spark, rows, 400) == reference_remove_repeats(rows, 400)


@pytest.mark.parametrize("size", [3, 13, 60])
def test_spliced_and_periodic_texts_match_reference(spark, size):
    rng, texts = random.Random(size), ["ab"]
    alphabet = "abé" if size > 3 else [chr(code) for code in range(40, 120)]
    for _ in range(250):
        fragments = []
        for _ in range(rng.randrange(5)):
            random_text = "".join(rng.choices(alphabet, k=rng.randrange(1, size * 2)))
            copied_text = rng.choice(texts)[rng.randrange(size) :][
                : rng.randrange(size * 3)
            ]
            periodic_text = (random_text[: rng.randint(1, size)] * size)[
                : rng.randrange(size * 2)
            ]
            fragments.append(
                rng.choice([random_text, copied_text, copied_text, periodic_text])
            )
        texts.append("".join(fragments))
    rows = list(enumerate(texts))
    assert run_repeat_removal(
        spark, rows, size, part_rows=500
    ) == reference_remove_repeats(rows, size)
