"""Tests for WARC archive round trips and capture index ordering."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds

from farelake.llm.capture_index import build_capture_index, merge_runs, url_key
from farelake.llm.warc import read_archives, write_archives
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows, records

# Synthetic pages, each with its expected record type and original page ID. One page
# imitates WARC record framing.
PAGES = [
    (5, "http://example.org/a", "<p>same</p>", "revisit", 3),
    (3, "http://example.org/b", "<p>same</p>", "response", None),
    (None, "http://example.org/c", "<p>same</p>", "revisit", 3),
    (0, None, None, "response", None),
    (7, "", "", "revisit", 0),
    (
        8,
        "http://example.org/é \r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n😀\x00",
        "response",
        None,
    ),
    (9, "http://example.org/long", generate_text(9, 100_000), "response", None),
    (-1, "http://example.org/twice", "twice", "response", None),
    (-1, "http://example.org/twice", "twice", "response", None),
]


def pages(spark, rows):
    conflicting_columns = {
        name: lit(1) for name in ("text", "digest", "capture", "original", "copies")
    }
    return table(spark, "pages", (row[:3] for row in rows)).withColumns(
        conflicting_columns
    )


@pytest.mark.parametrize("width", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_matches_stable_sort(width):
    rng = random.Random(width)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(width)]
    sorted_entries = sorted(
        (key, run_id, pos)
        for run_id, run in enumerate(runs)
        for pos, key in enumerate(run)
    )
    assert list(merge_runs(runs)) == [entry[1:] for entry in sorted_entries]


def test_edge_case_pages_round_trip_as_standalone_gzip_members(spark, tmp_path):
    folder = tmp_path / "with space"
    write_archives(pages(spark, PAGES), str(folder), archive_bytes=1000)
    (folder / "left-by-a-lost-task.warc.gz").write_text("made up for the test")
    actual = read_archives(spark, str(folder))
    expected = []
    for page_id, _, html, record_type, original_id in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if record_type == "response" else None
        expected.append(
            (page_id, record_type, original_id, len(payload), digest, stored_payload)
        )
    assert_same_rows(
        actual.drop("url", "captured_at", "archive", "offset", "length"), expected
    )
    for row in records(actual):
        member = (folder / row["archive"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        record = gzip.decompress(member)
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: " + row["record_type"].encode()
        )
        assert record.endswith((row["payload"] or b"") + b"\r\n\r\n")


def test_small_payloads_skip_revisits_and_truncation_is_detected(spark, tmp_path):
    write_archives(pages(spark, PAGES[:5]), str(tmp_path), min_revisit_bytes=1)
    revisits = read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert_same_rows(revisits.select("page_id"), [(5,), (None,)])
    archive = next(tmp_path.glob("*.warc.gz"))
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_equivalent_urls_share_a_canonical_key(spark):
    expected_keys = {
        "HTTP://WWW.Example.org:80/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "https://user@example.org/a?a=1&b=2": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org/?": "org,example)/",
        None: ")/",
    }
    df = table(spark, "pages", enumerate(expected_keys))
    assert_same_rows(df.select("url", url_key("url")), expected_keys.items())


def test_captures_are_numbered_in_order_across_range_partitions(
    spark, tmp_path, in_small_pieces
):
    rng = random.Random(4)
    hosts = rng.choices(["hot", *map(str, range(30))], [20, *[1] * 30], k=600)
    rows = [
        (n - 300, f"http://{host}.example.org/", str(n % 50))
        for n, host in enumerate(hosts)
    ]
    captured_at = timestamp_seconds(pmod(col("page_id") * 7919, lit(100)) * 86_400)
    write_archives(pages(spark, rows), str(tmp_path), captured_at)
    index = build_capture_index(
        read_archives(spark, str(tmp_path), payloads=False), range_rows=40
    )
    captures = records(index.orderBy("url_key", "captured_at", "page_id"))
    assert [row["position"] for row in captures] == list(range(1, 601))
    assert min(row["captured_at"] for row in captures) == "1970-01-01T00:00:00Z"
    running_counts = Counter()
    for row in captures:
        running_counts[row["url_key"]] += 1
        assert row["capture_number"] == running_counts[row["url_key"]]
