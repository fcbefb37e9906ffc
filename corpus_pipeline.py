"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.fertility import drop_rejected
from farelake.llm.mixing import mix_documents
from farelake.llm.packing import pack_documents
from farelake.llm.pii import mask_pii, train_tagger
from farelake.llm.pii_examples import generate_labelled_examples
from farelake.llm.simhash import drop_near_duplicates
from farelake.llm.tables import read_table
from farelake.storage.scratch import materialize, scratch_space


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or tokenises abnormally."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping one row with the smallest id per group.

    Uses three-word shingles and a maximum Hamming distance of 2.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII. No rows are dropped, and rows without PII are unchanged."""
    return mask_pii(docs, train_tagger(generate_labelled_examples(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight. A row may appear up to three times with the same id."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign them positions in 2048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark) as materialize_intermediate:
        for stage in intermediate_stages:
            docs = materialize_intermediate(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
