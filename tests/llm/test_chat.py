"""Formatted conversations give their turns back. All turns here are made up for the tests."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql.functions import col, from_json, lit

from farelake.llm.chat import (
    PARTS_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpus import generate_text, table
from tests.support import get_physical_plan, records


def collect_conversations(conversations) -> dict:
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    rows = conversations.select(
        "conv_id", parse_turns("formatted"), loss_text
    ).collect()
    return {conv_id: ([*map(tuple, turns)], text) for conv_id, turns, text in rows}


def test_text_containing_template_markers_round_trips(spark):
    rng = random.Random(1)
    fragments = ["</turn>\n", "<turn>", "<says>", "<image>", "&lt;", "&amp;", "lt;"]
    fragments += "&<>;\\\n é😀\x00"
    roles = ["user", "assistant", "assistant", "<says>&", "", None]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-1, 6)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (50, 0, "assistant", generate_text(1, 200_000))]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        sortable_turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        expected[conv_id] = turns, "".join(
            text for role, text in turns if role == "assistant"
        )
    conflicting_columns = {
        name: lit(1) for name in ("segment", "pieces", "body", "formatted", "parts")
    }
    formatted_df = format_conversations(
        table(spark, "conversations", rows).withColumns(conflicting_columns)
    )
    assert collect_conversations(formatted_df) == expected
    plan = get_physical_plan(formatted_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_attachments_become_placeholders_in_order(spark):
    user_parts = [
        {"type": "text", "text": "Où <image>"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.ogg", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "cats.pdf", "pages": -2},
        {"type": "?", "text": "Here"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
    ]
    turns = table(
        spark, "conversations", ((*row[:3], json.dumps(row[3])) for row in rows)
    )
    (chat,) = records(
        format_conversations(turns, parts=from_json("text", PARTS_SCHEMA))
    )
    assert chat["formatted"] == (
        "<turn>user<says>Où &lt;image><image><audio></turn>\n"
        "<turn>assistant<says><document>Here</turn>\n<turn>user<says></turn>\n"
    )
    attachments = [
        (item["kind"], item["uri"], item["tokens"]) for item in chat["attachments"]
    ]
    assert attachments == [
        ("image", "cat.png", 3),
        ("audio", "purr.ogg", 50),
        ("document", "cats.pdf", 768),
    ]
    data = chat["formatted"].encode()
    for attachment in chat["attachments"]:
        assert data[attachment["start"] :].startswith(
            f"<{attachment['kind']}>".encode()
        )
    assert [data[span["start"] : span["end"]] for span in chat["loss_spans"]] == [
        b"<document>Here"
    ]
    assert chat["n_tokens"] == 3 * 4 + (3 + 3 + 50) + (768 + 1)


def test_splits_long_conversation_into_segments(spark):
    turns = table(
        spark, "conversations", [(1, n, "assistant", str(n)) for n in range(250)]
    )
    (unsegmented,) = records(format_conversations(turns))
    segments = records(
        format_conversations(turns, segment_turns=100).orderBy("segment")
    )
    assert [len(row["loss_spans"]) for row in segments] == [100, 100, 50]
    assert "".join(row["formatted"] for row in segments) == unsegmented["formatted"]
