"""Small corpora. All texts here are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farelake.llm.tables import SCHEMAS
from farelake.operators.frames import create_small_df

WORDS = """
    the of and to in that it was for on with as at by from river stone market winter garden letter
    window engine harbour morning teacher village mountain carries opens follows builds remembers
    quiet early narrow golden distant careful slowly often never between under across people water
""".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row text_hash fingerprint group copies stays kept size key words quality weight target start "
    "length offset draw ids spans changed count mark script epochs cutoff n_bytes _salt"
).split()


def generate_text(seed: int, num_words: int = 200) -> str:
    rng = random.Random(seed)
    sentences = (
        " ".join(rng.choices(WORDS, k=10)).capitalize() for _ in range(num_words // 10)
    )
    return ". ".join(sentences) + "."


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named corpus schema, padding missing trailing values with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_small_df(
        spark, ((*row, *[None] * (len(schema) - len(row))) for row in rows), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for column name collisions."""
    return table(spark, "documents", rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))


# Each row is (ID, text, language, source).
EDGE_CASE_DOCUMENTS = [
    *((doc_id, generate_text(doc_id), "en", f"s{doc_id % 3}") for doc_id in range(12)),
    (20, None, None, None),
    (21, "", "en", "s0"),
    (22, " \t\r\n\x0b\x0c ", "", ""),
    (23, "One", "en", "s1"),
    (24, "two Words\x1c\x85 ÄÖ", "de", "é"),
    (25, "漢字 😀 é ́ ΣΑΣ İ <|endoftext|> it's ~ a~ \x00 " * 30, "zh", "😀"),
    (26, generate_text(0), "en", "s2"),
    (27, generate_text(1).upper(), "en", None),
    (28, generate_text(2).replace(" ", "  \n"), "en", "s0"),
    (29, generate_text(29, 40_000), "en", "s1"),
    (30, "x" * 20_000, "en", "s2"),
    (31, "again and " * 300, "en", "s0"),
    (32, "a line\n\n \na line\r\na line\n\n" + generate_text(32), "en", "s1"),
    (33, generate_text(33), "en", "s2"),
    (33, generate_text(33), "en", "s2"),
    (33, generate_text(34), "en", "s2"),
    (None, generate_text(35), "en", "s0"),
    (None, generate_text(3), "en", "s0"),
    (-(2**63), generate_text(36), "en", "s1"),
    (2**63 - 1, generate_text(36), "en", "s1"),
]
