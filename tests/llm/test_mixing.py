"""Tests that data mixes meet their targets, favour quality and ignore row order and partitioning."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from farelake.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, records


def test_plan_uses_full_epochs_first_and_meets_targets_within_half_a_document(
    spark, in_small_pieces
):
    sources = (
        ["tiny"] * 5
        + ["small"] * 200
        + ["hot"] * 600
        + [None] * 100
        + ["unlisted"] * 50
    )
    rows = [
        (n, generate_text(n, 10 + n % 9 * 10), "en", source)
        for n, source in enumerate(sources)
    ]
    config = MixConfig({"tiny": 5, "small": 3, "hot": 2, None: 1})
    plan = plan_mix(documents(spark, rows), config)
    by_source = defaultdict(list)
    for row in records(plan):
        by_source[row["source"]].append(row)
    copies = {
        source: {row["copies"] for row in source_rows}
        for source, source_rows in by_source.items()
    }
    assert copies == {
        "tiny": {3},
        "small": {2, 3},
        "hot": {0, 1},
        None: {1, 2},
        "unlisted": {0},
    }
    for source_rows in by_source.values():
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 45
        )
    total_target = sum(source_rows[0]["target"] for source_rows in by_source.values())
    assert total_target == pytest.approx(sum(len(row[1].split()) for row in rows))
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(3), config), plan
    )


def test_sampling_probability_is_weighted_by_quality(spark):
    docs = documents(spark, [(doc_id, "word") for doc_id in range(12_000)])
    quality = lit([1.0, 3.0, 0.0, None, -1.0, float("nan")])[
        (col("doc_id") % 6).cast("int")
    ]
    mixed = mix_documents(docs, MixConfig(share=0.04, quality=quality))
    sample_counts = dict(mixed.groupBy(col("doc_id") % 6).count().collect())
    assert sample_counts.keys() == {0, 1} and sample_counts[0] + sample_counts[1] == 480
    assert 2.2 < sample_counts[1] / sample_counts[0] < 3.6


def test_edge_case_rows_are_replicated_as_planned_without_python_udfs(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    mixed = mix_documents(docs)
    plan = records(plan_mix(docs))
    expected = [
        (row["doc_id"], row["source"]) for row in plan for _ in range(row["copies"])
    ]
    assert_same_rows(mixed.select("doc_id", "source"), expected)
    assert mixed.columns == docs.columns and mixed.subtract(docs).isEmpty()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed))
