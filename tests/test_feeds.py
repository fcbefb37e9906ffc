"""Tests for broker envelope mappings, merging feeds into one table, and feed stage previews."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from farelake.jobs import discover_streaming_jobs
from farelake.medallion.intake import Feed, merge_feeds, summarize_messages
from farelake.medallion.jobs import preview_feed_stages
from farelake.sources.feeds import (
    CAMEL_CASE_ENVELOPE,
    KAFKA_ENVELOPE,
    conform_to_message_schema,
    read_message_stream,
)
from farelake.streaming.preview import preview_stream
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    message,
    records,
    to_sorted_tuples,
)

SAMPLE_MESSAGE = message({"vendorID": "a", "totalAmount": 1.5}, 5)


def test_byte_offset_is_not_used_as_sequence_number(spark, tmp_path):
    df = make_dataframe(spark, "trip_messages", [SAMPLE_MESSAGE]).withColumnsRenamed(
        CAMEL_CASE_ENVELOPE
    )
    df = df.withColumn("offset", lit("4096"))
    df.write.parquet(str(tmp_path / "feed"))
    feed = read_message_stream(spark, "parquet", {"path": str(tmp_path / "feed")})
    assert records(preview_stream(feed)) == [SAMPLE_MESSAGE]
    assert (
        records(conform_to_message_schema(df.select("offset", "body")))[0][
            "sequence_number"
        ]
        is None
    )


@pytest.mark.parametrize("source_format", ["parquet", "json"])
def test_custom_envelope_mapping_is_applied_and_validated(
    spark, tmp_path, source_format
):
    envelope = {"enqueued_time": "at", "body": "data"}
    options = {"path": str(tmp_path / "feed")}
    df = (
        make_dataframe(spark, "trip_messages", [SAMPLE_MESSAGE])
        .select(*envelope)
        .withColumnsRenamed(envelope)
    )
    df.write.save(format=source_format, **options)
    (actual,) = records(
        preview_stream(read_message_stream(spark, source_format, options, envelope))
    )
    assert actual == dict.fromkeys(SAMPLE_MESSAGE) | {
        name: SAMPLE_MESSAGE[name] for name in envelope
    }
    with pytest.raises(ValueError, match="no column cab"):
        read_message_stream(
            spark, source_format, options, envelope | {"publisher": "cab"}
        )
    with pytest.raises(ValueError, match="no column sender"):
        read_message_stream(
            spark, source_format, options, envelope | {"sender": "data"}
        )


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("cab_shifts", "publisher"),
        ("latest_cab_state", "publisher"),
        ("overlapping_trips", "publisher"),
        ("deduplicated_totals", "publisher"),
        ("closing_hours", "enqueued_time"),
        ("gateway_alerts", "partition_key"),
    ],
)
def test_job_reports_missing_required_column(spark, workspace, tmp_path, name, needed):
    bodies_only = read_message_stream(spark, "text", {"path": str(tmp_path)})
    with pytest.raises(ValueError, match=needed):
        discover_streaming_jobs()[name](bodies_only, workspace)


def test_merge_feeds_does_not_duplicate_messages_on_restart(spark, workspace, tmp_path):
    feeds = {
        name: Feed("parquet", {"path": str(tmp_path / name)}, envelope)
        for name, envelope in (("hub", CAMEL_CASE_ENVELOPE), ("log", KAFKA_ENVELOPE))
    }
    for feeds_with_new_data in (["hub", "log"], [], ["log"]):
        for name in feeds_with_new_data:
            df = make_dataframe(
                spark, "trip_messages", [SAMPLE_MESSAGE]
            ).withColumnsRenamed(feeds[name].envelope)
            df.write.save(mode="append", **feeds[name].options)
        feeds = dict(reversed(feeds.items()))
        merged_df = merge_feeds(feeds, workspace).finish()
    assert {bytes(row.body) for row in merged_df.collect()} == {SAMPLE_MESSAGE["body"]}
    assert_same_rows(
        summarize_messages(merged_df).select(
            "feed", "sequence_number", "publisher", "total_amount"
        ),
        [("hub", 5, "cab", 1.5), ("log", 5, None, 1.5), ("log", 5, None, 1.5)],
    )


def test_preview_populates_stage_specific_columns(spark, tmp_path):
    body = '{"vendorID":"a","tpepPickupDateTime":-1500,"totalAmount":1.5}'
    data_dir = write_tables(tmp_path, trip_messages=[message(body, 7)] * 3)
    assert Counter(to_sorted_tuples(preview_feed_stages(spark, data_dir, limit=2))) == {
        ("raw", "0", 7, None, None, None, None): 2,
        ("decoded", None, None, body, None, None, None): 2,
        ("bronze", None, None, None, "a", -1500, 1.5): 2,
        ("silver", None, None, None, "a", -1000, 1.5): 2,
        ("gold", None, None, None, "a", None, 4.5): 1,
    }
    assert not spark.streams.active
