"""Jobs that run each operator with default parameters on a full table in a data directory.

Large outputs are reduced to digests so that the results of two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from farelake.llm.block_search import quantize, search_top_k
from farelake.llm.capture_index import build_capture_index
from farelake.llm.chat import format_conversations, extract_loss_text, parse_turns
from farelake.llm.fertility import COUNT_COLUMNS, METRIC_COLUMNS, evaluate_documents
from farelake.llm.masked_lm import score_documents, train_model
from farelake.llm.mixing import plan_mix
from farelake.llm.packing import (
    split_documents,
    estimate_group_count,
    assign_pieces_to_sequences,
)
from farelake.llm.pii import BASE_KINDS, detect_pii, format_spans, train_tagger
from farelake.llm.pii_examples import generate_labelled_examples
from farelake.llm.repeats import remove_duplicate_substrings
from farelake.llm.simhash import find_near_duplicate_groups
from farelake.llm.tables import read_table
from farelake.llm.warc import read_archives, write_archives
from farelake.storage.scratch import new_scratch_path


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its near-duplicate group's minimum id and size."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    simhash_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", simhash_hex.alias("fingerprint"), "component_id", "group_size"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_documents(docs).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "draw",
    )
    return assign_pieces_to_sequences(pieces, estimate_group_count(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return per-document counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    n_removed = col("n_bytes") - length("kept")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer metrics and quality filter result."""
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *METRIC_COLUMNS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    tagger = train_tagger(generate_labelled_examples(spark))
    detections = detect_pii(read_table(spark, data_dir, "documents"), tagger)
    kinds = col("base_spans.kind")
    counts = {
        kind: size(kinds) - size(array_remove(kinds, kind)) for kind in BASE_KINDS
    }
    return detections.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each one's pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_model(docs))


def archived_captures(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new `folder` (default: scratch space) and index them."""
    folder = folder or new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder)
    index = build_capture_index(read_archives(spark, folder, payloads=False))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "position", "capture_number")


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_step: int = 100
) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is a multiple of `query_step`."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter(col("vec_id") % query_step == 0), vectors)


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed = format_conversations(turns).withColumns(
        {
            "turns": parse_turns("formatted"),
            "learnt": extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
