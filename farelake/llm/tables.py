"""Corpus table schemas, and helpers for reading them and joining results back to document rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from farelake.llm.arrays import CHUNK_BYTES, Batches, chunk_text_batches

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Ids may be null or duplicated, so documents are keyed by both id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Below the lower bound, task overhead outweighs the gain. From the upper bound, Spark splits files.
_FEW_BYTES, _SPLIT_BYTES = 2 << 20, 128 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS` from `<name>.parquet`. It may have additional columns.

    A small single-file table would use only one core, so it is repartitioned by its id column.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if not _FEW_BYTES < size_bytes < _SPLIT_BYTES or len(df.inputFiles()) > 1:
        return df
    id_column = SCHEMAS[name].split()[0]
    return df.repartition(
        spark.sparkContext.defaultParallelism, id_column
    ).sortWithinPartitions(id_column)


def or_empty(column: str | Column) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit(""))


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `DOCUMENT_KEY`, a non-null `text` column and any `extra_columns`."""
    text = or_empty("text")
    key_columns = col("doc_id").cast("long").alias("doc_id"), xxhash64(text).alias(
        "text_hash"
    )
    return docs.select(*key_columns, text.alias("text"), *extra_columns)


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def map_text_batches(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to batches that hold about `CHUNK_BYTES` in their `text` column.

    Spark's default batches are much larger, and both the JVM and Python buffer several off-heap.
    Unless the batch size is already configured, this lowers it for the rest of the session.
    """
    conf = texts.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))
    return texts.mapInArrow(lambda batches: func(chunk_text_batches(batches)), schema)
