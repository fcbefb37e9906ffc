"""Tests for the packaged corpus jobs and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from farelake.crosscheck import expected_sql
from farelake.llm import jobs
from farelake.llm.tables import SCHEMAS, read_table
from farelake.operators import joins
from farelake.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import assert_same_rows, records, settings, to_sorted_tuples


def write_corpus(spark, folder, **rows_by_table) -> str:
    for name in SCHEMAS:
        table(spark, name, rows_by_table.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    vectors = [(100 * n, [n % 3 - 1.0, 0.3]) for n in range(14)] + [
        (1, None),
        (2, [None, 1.0]),
    ]
    folder = tmp_path_factory.mktemp("odd")
    return write_corpus(
        spark, folder, documents=EDGE_CASE_DOCUMENTS, embeddings=vectors
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.nearest_vectors, jobs.source_mix]
)
def test_job_matches_reference_sql(spark, vocabularies, folders, odd, job, tables):
    folder = odd if tables == "odd" else folders[tables]
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, read_table(spark, folder, name).toArrow())
        expected = connection.sql(expected_sql(job)).to_arrow_table()
    actual = job(spark, folder).toArrow().select(expected.schema.names)
    assert len(expected) > 0 and actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.simhash_groups,
        jobs.packed_pieces,
        jobs.pseudo_likelihoods,
        jobs.archived_captures,
        jobs.quality_verdicts,
        jobs.nearest_vectors,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.personal_data,
        corpus_pipeline.run,
    ],
)
def test_job_handles_empty_tables(spark, vocabularies, empty, job):
    assert job(spark, empty).collect() == []


def test_passage_deduplication_threshold_counts_bytes_not_words(spark, tmp_path):
    # Both synthetic passages have over 50 words.
    long_passage = generate_text(50)[:400]
    short_passage = generate_text(51)[:399]
    assert min(len(long_passage.split()), len(short_passage.split())) > 50
    trimmed_docs = [(1, f"é<{long_passage}>", "é<>"), (2, f"[{long_passage}]", "[]")]
    unchanged_docs = [
        (3, f"({short_passage})"),
        (4, f"*{short_passage}*"),
        (5, generate_text(52)),
        (6, None),
    ]
    folder = write_corpus(
        spark, tmp_path, documents=[*(row[:2] for row in trimmed_docs), *unchanged_docs]
    )

    def make_expected_row(
        doc_id: int, text: str, retained_text: str, num_spans: int
    ) -> tuple:
        return (
            doc_id,
            len(text.encode()),
            400 * num_spans,
            num_spans,
            sha256(retained_text.encode()).hexdigest(),
        )

    assert sorted(map(tuple, jobs.repeated_passages(spark, folder).collect())) == [
        *(make_expected_row(*row, 1) for row in trimmed_docs),
        *(
            make_expected_row(doc_id, text or "", text or "", 0)
            for doc_id, text in unchanged_docs
        ),
    ]


def test_chat_digests_are_empty_for_empty_input(spark):
    assert jobs.compute_chat_digests(table(spark, "conversations", [])).collect() == []


@pytest.mark.parametrize("lookups", ["broadcast", "shuffled"])
def test_each_stage_processes_previous_stage_output(
    spark, vocabularies, monkeypatch, lookups
):
    if lookups == "shuffled":
        monkeypatch.setattr(joins, "fits_broadcast", lambda rows, limit_bytes: False)
    # The email address is synthetic.
    pii_doc = (40, generate_text(40) + " Write to jo@example.com soon.", "en", "alone")
    stage_dfs = [documents(spark, [*EDGE_CASE_DOCUMENTS, pii_doc])]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(docs.dtypes == stage_dfs[0].dtypes for docs in stage_dfs[:-1])
    filtered, deduplicated, masked, mixed, chunks = map(records, stage_dfs[1:])

    def get_doc_ids(rows: list[dict]) -> set:
        return {row["doc_id"] for row in rows}

    assert get_doc_ids(records(stage_dfs[0])) - get_doc_ids(filtered) == {
        20,
        21,
        22,
        23,
        24,
        25,
        30,
        31,
    }
    assert get_doc_ids(filtered) - get_doc_ids(deduplicated) == {26, 27, 28, 2**63 - 1}
    assert len(deduplicated) == len(masked) == len(filtered) - 6
    assert get_doc_ids([row for row in masked if row not in deduplicated]) == {40}
    assert all(row in masked and not re.search("@", row["text"]) for row in mixed)
    assert [row["doc_id"] for row in mixed].count(40) == 3
    packed_ids = [(chunk["doc_id"],) for chunk in chunks if chunk["start"] == 0]
    assert to_sorted_tuples(packed_ids) == to_sorted_tuples(
        (row["doc_id"],) for row in mixed
    )
