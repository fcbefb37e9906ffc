"""Pack documents into fixed-capacity training sequences using first-fit decreasing bin packing.

Each document is split into full-length pieces and a remainder. The pieces are randomly assigned to
groups of a few thousand, and each group is packed independently. Each group samples the corpus's
length distribution, so this is nearly as space-efficient as packing all pieces together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from farelake.llm.arrays import Batches
from farelake.llm.tables import select_keyed_texts, map_text_batches, or_empty
from farelake.llm.vocabularies import load_text_encoder, resolve_vocabulary_path

SEQUENCE_CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECES_PER_GROUP = 2048

# Estimate used only to size groups before tokenization.
_BYTES_PER_TOKEN = 4

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, draw long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str = TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Split documents with `split_documents`, then pack them with `assign_pieces_to_sequences`."""
    pieces = split_documents(docs, capacity, tokenizer, end_id, seed)
    return assign_pieces_to_sequences(
        pieces, estimate_group_count(docs, capacity, group_pieces), capacity
    )


def split_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str = TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids`
    (little-endian uint32) and `draw`, a deterministic pseudorandom key. A null or empty text yields
    only `end_id`. Duplicate rows are split separately and get their own `draw` values.
    """
    path = resolve_vocabulary_path(tokenizer)
    split_fn = partial(
        _tokenize_and_split, path=path, capacity=capacity, end_id=end_id, seed=seed
    )
    return map_text_batches(select_keyed_texts(docs), split_fn, _PIECES_SCHEMA)


def estimate_group_count(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_pieces: int = PIECES_PER_GROUP,
) -> int:
    """Estimate the number of groups needed for about `group_pieces` pieces per group."""
    num_pieces = F.sum(
        1 + floor(octet_length(or_empty("text")) / (_BYTES_PER_TOKEN * capacity))
    )
    return math.ceil((docs.agg(num_pieces).first()[0] or 1) / group_pieces)


def assign_pieces_to_sequences(
    pieces: DataFrame, num_groups: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Replace each piece's `draw` with a `sequence_id` and `offset`, packing contiguously from 0.

    Other columns are shuffled with the piece, so drop `ids` first if only the layout is needed.
    """
    bucketed_df = pieces.drop("sequence_id", "offset").withColumn(
        "_group", pmod("draw", lit(num_groups))
    )
    passthrough_schema = bucketed_df.drop("draw", "_group").schema
    schema = (
        StructType([*passthrough_schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return bucketed_df.groupBy("_group").applyInArrow(
        lambda group: _pack_group(group, capacity), schema
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `length` and piece `offsets`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_df.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("length")
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(capacity - col("length"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


class CapacityTree:
    """Tournament tree over bins. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits. Return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(f"no bin has room for {length} of {self._capacity}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("draw", "ascending")])
    tree = CapacityTree(len(group), capacity)
    bins, offsets = np.array(
        [tree.place(length) for length in group["length"].to_pylist()]
    ).T
    sequence_ids = (group["_group"][0].as_py() << 32) + bins
    return (
        group.drop_columns(["draw", "_group"])
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets))
    )


def _tokenize_and_split(
    chunks: Batches, path: str, capacity: int, end_id: int, seed: int
) -> Batches:
    encode = load_text_encoder(path)
    occurrences = Counter()
    for chunk in chunks:
        tokens, pieces = encode(chunk["text"]), []
        keys = zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        for key, ids in zip(keys, np.split(tokens.values, tokens.offsets[1:-1])):
            ids = np.append(ids, end_id).astype("<u4")
            occurrences[key] += 1
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                piece_hash = (
                    xxhash.xxh3_64_intdigest(
                        f"{key} {occurrences[key]} {start}".encode(), seed
                    )
                    >> 1
                )
                pieces.append(
                    (key[0], start, len(piece), len(ids), piece_hash, piece.tobytes())
                )
        yield _build_piece_batch(pieces)


def _build_piece_batch(pieces: Iterable[tuple]) -> pa.RecordBatch:
    *int_columns, ids = zip(*pieces)
    columns = [pa.array(column, pa.int64()) for column in int_columns] + [
        pa.array(ids, pa.binary())
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _PIECES_SCHEMA.split(",")]
    )
