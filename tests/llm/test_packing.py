"""Tests that sequence packing emits every token exactly once with little padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farelake.llm.packing import CapacityTree, assemble_sequences, pack_documents
from farelake.llm.vocabularies import load_text_encoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_by_id, documents, generate_text
from tests.support import records


def test_capacity_tree_chooses_first_bin_that_fits():
    rng, bin_loads = random.Random(1), [0] * 300
    tree = CapacityTree(len(bin_loads), 100)
    for length in (rng.randint(1, 100) for _ in bin_loads):
        first_fit = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        assert tree.place(length) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += length
    with pytest.raises(ValueError, match="no bin"):
        tree.place(101)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(vocabularies, name):
    rng = random.Random(2)
    fragments = [*"ab'sStΣİß.,~ \n\t\x0b\x1c\x85\xa0 ́가😀7", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(f"{vocabularies}/{name}")
    encode = load_text_encoder(f"{vocabularies}/{name}")
    for batch in (texts, [text.replace("~", "b") for text in texts]):
        ids = encode(pa.array(batch))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])
        ] == expected


def test_edge_case_documents_round_trip_through_packed_sequences(spark, vocabularies):
    packed = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), capacity=256, group_pieces=50
    )
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed, 256))
    }
    actual, lengths = [], defaultdict(list)
    for chunk in sorted(records(packed), key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(lengths[chunk["sequence_id"]])
        lengths[chunk["sequence_id"]].append(chunk["length"])
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")[
            chunk["offset"] :
        ]
        metadata = chunk["doc_id"], chunk["start"], chunk["doc_tokens"]
        actual.append((*metadata, ids[: chunk["length"]].tolist()))

    tokenizer = Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json")
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert sort_by_id(actual) == sort_by_id(expected)
    for row in sequences.values():
        assert len(row["ids"]) == 4 * (
            row["length"] if row["length"].bit_count() == 1 else 256
        )


def test_padding_is_low_and_duplicates_are_spread_across_groups(spark, vocabularies):
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id * 7 % 300)) for doc_id in range(1000)
    ]
    packed = pack_documents(
        documents(spark, rows + rows[:1] * 500), 512, group_pieces=300
    )
    chunks = records(packed.drop("ids"))
    total_capacity = 512 * len({chunk["sequence_id"] for chunk in chunks})
    assert sum(chunk["length"] for chunk in chunks) > 0.98 * total_capacity
    assert (
        len({chunk["sequence_id"] >> 32 for chunk in chunks if chunk["doc_id"] == 0})
        == 5
    )
