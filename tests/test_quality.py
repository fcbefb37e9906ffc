"""Test data quality checks on cases not expressible in SQL or missing from the shared datasets."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from farelake.functions.instants import MINUTE, epoch_millis
from farelake.medallion.hops import start_bronze
from farelake.medallion.layers import Layers
from farelake.quality.drift import profile_json_keys
from farelake.quality.feed import find_sequence_gaps
from farelake.quality.profile import profile_columns
from farelake.quality.quarantine import validate_messages, start_screened_bronze
from farelake.quality.repairs import propose_timestamp_repairs, recover_trips
from farelake.quality.validation import write_clean_and_rejected_trips
from farelake.quality.vendors import vendor_id_variants
from farelake.sources.datasets import read_dataset, stream_dataset
from tests.support import (
    NOON,
    append_input_file,
    assert_same_rows,
    make_dataframe,
    message,
    read_rows,
)

# Synthetic bodies, most of them deliberately malformed, with the expected reason and bad fields.
BODY_CLASSIFICATION_CASES = [
    (None, "empty", None),
    (" \t\r\n", "empty", None),
    ("\x0c", "not_json", None),
    ("12 monkeys", "not_json", None),
    ("1,2", "not_json", None),
    ("[1]]", "not_json", None),
    ('{"totalAmount":1,"vendorID":"a\\q}', "not_json", None),
    ('"text"', "not_object", None),
    (" [] ", "not_object", None),
    ("true", "not_object", None),
    (
        '{"totalAmount":"","passengerCount":1e0}',
        "mistyped",
        "passengerCount,totalAmount",
    ),
    ('{"vendorID":"a","endLat":"-INF"}', "mistyped", "endLat"),
    ('{"VendorID":"a"}', "no_vendor", None),
    ('{"vendorID":"","extra":"Infinity","paymentType":[1]}', None, None),
    (b'{"vendorID":"\xff","tipAmount":null}', None, None),
]


def test_validation_reports_first_matching_reason(spark):
    messages = [
        message(body, seq) for seq, (body, *_) in enumerate(BODY_CLASSIFICATION_CASES)
    ]
    validated = validate_messages(make_dataframe(spark, "trip_messages", messages))
    assert_same_rows(
        validated.select("sequence_number", "reason", "bad_fields"),
        [
            (seq, *expected)
            for seq, (_, *expected) in enumerate(BODY_CLASSIFICATION_CASES)
        ],
    )


def test_screened_bronze_resumes_from_checkpoint_and_quarantines_raw_bytes(
    spark, workspace, tmp_path
):
    layers = Layers(workspace)
    append_input_file(tmp_path, "trip_messages", [message({"vendorID": "before"})])
    feed = stream_dataset(spark, str(tmp_path), "trip_messages")
    start_bronze(feed, layers).awaitTermination()
    # The second body is deliberately malformed test data.
    append_input_file(
        tmp_path,
        "trip_messages",
        [message({"vendorID": "after"}), message(b"\xff\x00")],
    )
    start_screened_bronze(feed, layers).awaitTermination()
    quarantine = layers.quarantine.read()
    assert_same_rows(quarantine.select("body", "reason"), [(b"\xff\x00", "not_json")])
    assert_same_rows(layers.bronze.read().select("vendorID"), [("before",), ("after",)])


def test_recovers_only_unambiguous_trips(spark):
    # Synthetic bodies that fail validation.
    recoverable = [
        '{"VENDORID":"a","passengerCount":2.0}',
        '{"vendorID":"b","VendorID":"x","passengerCount":" 3","totalAmount":{"value":1.5}}',
        '{"vendorID":"c","tpepPickupDateTime":"1970-01-01T01:00:00.5+01:00","totalAmount":"2.5"}',
        '[{"vendorID":"d"},{"passengerCount":1},{"vendorID":"e"}]',
        '{"vendorID":{"value":"17"},"totalAmount":"-1.5e1"}',
    ]
    unrecoverable = [
        '{"vendorID":"f","passengerCount":1.5}',
        '{"vendorID":"g","passengerCount":3000000000}',
        '{"vendorID":"h","tpepPickupDateTime":"1970-01-01T00:00:00"}',
        '{"vendorID":"i","totalAmount":"0,3"}',
        *(
            f'{{"vendorID":"k","totalAmount":"{text}"}}'
            for text in ("12d", "5f", "0x1p4", "inf")
        ),
        '{"vendorID":{"id":"17"},"totalAmount":"1"}',
        '{"vendorID":["17"],"totalAmount":"1"}',
        '{"vendorID":"j"',
        "null",
    ]
    bodies = [
        *recoverable,
        *unrecoverable,
        '{"vendorID":"accepted in the first place"}',
    ]
    trips = recover_trips(
        validate_messages(make_dataframe(spark, "trip_messages", map(message, bodies)))
    )
    assert_same_rows(
        trips.select(
            "vendorid", "item", "tpeppickupdatetime", "passengercount", "totalamount"
        ),
        [
            ("a", 0, None, 2, None),
            ("b", 0, None, 3, 1.5),
            ("c", 0, 500, None, 2.5),
            ("d", 0, None, None, None),
            ("e", 2, None, None, None),
            ("17", 0, None, None, -15.0),
        ],
    )


def test_pickup_and_dropoff_timestamps_are_checked_independently(spark):
    start = NOON - 30 * MINUTE
    end = NOON - 10 * MINUTE
    start_ms = epoch_millis(start)
    end_ms = epoch_millis(end)
    offset_ms = 10**11
    cases = [
        (start_ms * 1000, end_ms, "pickup", "microseconds", start, end),
        (start_ms // 1000, end_ms, "pickup", "seconds", start, end),
        (start_ms, end_ms // 1000, "dropoff", "seconds", start, end),
        (start_ms // 1000, end_ms * 1000, "both", "mixed", start, end),
        (start_ms // 1000, None, "pickup", "seconds", start, None),
        (
            start_ms - offset_ms,
            end_ms - offset_ms,
            "both",
            "offset",
            NOON - 20 * MINUTE,
            NOON,
        ),
        (start_ms, 0, "dropoff", "unknown", start, None),
        (end_ms // 1000, start_ms, "pickup", "unknown", None, start),
        (2**63 - 1, -(2**63), "both", "unknown", None, None),
    ]
    times = [case[:2] for case in cases] + [
        (start_ms, end_ms),
        (None, end_ms),
        (None, None),
    ]
    bodies = (
        dict(tpepPickupDateTime=pickup, tpepDropoffDateTime=dropoff)
        for pickup, dropoff in times
    )
    repairs = propose_timestamp_repairs(
        make_dataframe(spark, "trip_messages", map(message, bodies, range(len(times))))
    )
    expected = [(seq, *case[2:]) for seq, case in enumerate(cases)]
    assert_same_rows(repairs.drop("partition_id", "publisher"), expected)


@pytest.mark.parametrize(
    "oddity",
    [
        f'"rateCodeId":{"9" * 1500}',
        f'"deep":{"[" * 1500}{"]" * 1500}',
        f'"{"k" * 60_000}":1',
    ],
    ids=["long number", "deep value", "long key"],
)
def test_body_with_oversized_field_is_still_parsed(spark, oddity):
    body = f'{{"vendorID":"a",{oddity},"passengerCount":"1","totalAmount":2}}'
    validated = validate_messages(
        make_dataframe(spark, "trip_messages", map(message, [body, f"[{body}]"]))
    )
    assert_same_rows(
        validated.select("reason", "trip.vendorID", "trip.totalAmount"),
        [("mistyped", "a", 2.0), ("not_object", None, None)],
    )


def test_number_normalization_skips_keys_and_malformed_numbers(spark):
    keys = ["lane 12", "v1.25", '12,"a', "-34", "56"]
    malformed = ['{"a":012}', '{"a":1.}', '{"a":"\\u12"}', '{"a":12 34}']
    bodies = [dict.fromkeys(keys, 78), *malformed]
    profile = profile_json_keys(
        make_dataframe(spark, "trip_messages", map(message, bodies))
    )
    assert_same_rows(
        profile.select("json_key", "json_type"), [(key, "integer") for key in keys]
    )


def test_json_types_are_inferred_from_literal_syntax(spark):
    literals_by_type = {
        "integer": ["-0", "7", "9" * 60, "9" * 1500],
        "decimal": ["1.0", "1e5", "-2E-400", "1e999"],
        "string": [
            '"7"',
            '""',
            '"true"',
            '"{\\"a\\":1}\\\\"',
            '"' + '\\"' * 40_000 + '"',
        ],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": ["[]", '["x"]'],
        "object": ['{"inner":1}'],
    }
    bodies = [
        f'{{"k\\u00e9y" : {value}}}'
        for json_type in literals_by_type
        for value in literals_by_type[json_type]
    ]
    ignored = ['[{"kéy":1}]', '{"kéy":"cut', "{}", None]
    profile = profile_json_keys(
        make_dataframe(spark, "trip_messages", map(message, bodies + ignored))
    )
    assert_same_rows(
        profile.select("json_key", "json_type", "messages"),
        [
            ("kéy", json_type, len(literals))
            for json_type, literals in literals_by_type.items()
        ],
    )


def test_keys_over_parser_length_limit_do_not_drop_fields(spark):
    keys = ["k" * 60_000, 'say "' * 12_000 + "\\", "\U0001f695" * 26_000]
    trip = {"vendorID": "a", **dict.fromkeys(keys, True), "totalAmount": "2.5"}
    # The long array looks like a key if the closing quote before it is read as an opening quote.
    long_array_trip = {
        "vendorID": "b",
        "stops,": [0] * 30_000,
        ":": None,
        "totalAmount": "3.5",
    }
    bodies = [trip, json.dumps(trip, ensure_ascii=False), long_array_trip]
    messages = make_dataframe(spark, "trip_messages", map(message, bodies))
    validated = validate_messages(messages)
    reasons = validated.select("trip.vendorID", "reason")
    assert_same_rows(reasons, [(vendor, "mistyped") for vendor in "aab"])
    recovered = recover_trips(validated).select("vendorid", "totalamount")
    assert_same_rows(recovered, [("a", 2.5), ("a", 2.5), ("b", 3.5)])
    counts = {
        "vendorID": 3,
        "totalAmount": 3,
        "stops,": 1,
        ":": 1,
        **dict.fromkeys(keys, 2),
    }
    assert_same_rows(
        profile_json_keys(messages).select("json_key", "messages"), counts.items()
    )


def test_wrong_case_detection_is_ascii_only(spark):
    statuses = {
        "extra": "declared",
        "EXTRA": "wrong_case",
        "vendorİD": "unknown",
        "": "unknown",
    }
    profile = profile_json_keys(
        make_dataframe(spark, "trip_messages", [message(dict.fromkeys(statuses, 1))])
    )
    assert_same_rows(profile.select("json_key", "status"), statuses.items())


def test_sequence_gaps_at_bigint_bounds(spark):
    min_bigint, max_bigint = -(2**63), 2**63 - 1
    messages = [message("{}", seq) for seq in (min_bigint, -1, 0, 0, max_bigint)]
    gaps = find_sequence_gaps(make_dataframe(spark, "trip_messages", messages))
    assert_same_rows(
        gaps.select("first_missing", "last_missing", "missing_count"),
        [(min_bigint + 1, -2, max_bigint - 1), (1, max_bigint - 1, max_bigint - 1)],
    )


def test_profile_counts_large_adjacent_integers_as_distinct(spark):
    df = make_dataframe(
        spark, "bronze_taxi", [{"tpeppickupdatetime": 2**63 - n} for n in (1, 2, 2)]
    )
    profile = profile_columns(df.select("tpeppickupdatetime"))
    assert_same_rows(
        profile.select("distinct_count", "mean_value"), [(2, float(2**63))]
    )


def test_each_trip_is_either_clean_or_rejected(spark, workspace, folders):
    silver = read_dataset(spark, folders["awkward"], "silver_taxi")
    write_clean_and_rejected_trips(silver, workspace)
    clean, rejected = write_clean_and_rejected_trips(silver, workspace)
    assert not clean.read().isEmpty()
    assert_same_rows(clean.read().union(rejected.read().drop("broken_rules")), silver)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_vendor_id_variants_match_brute_force(spark, folders, tables):
    trip_counts = Counter(
        row["vendor_id"] for row in read_rows(folders[tables], "silver_taxi")
    )
    groups = defaultdict(list)
    for variant in trip_counts.keys() - {None}:
        normalized = unicodedata.normalize("NFKC", variant).lower().strip(" ")
        groups[
            str(int(normalized)) if re.fullmatch("[0-9]+", normalized) else normalized
        ].append(variant)
    expected = []
    for normalized, group in groups.items():
        if len(group) > 1:
            canonical, total_trips = max(sorted(group), key=trip_counts.get), sum(
                map(trip_counts.get, group)
            )
            expected += [
                (variant, normalized, canonical, trip_counts[variant], total_trips)
                for variant in group
            ]
    assert expected
    assert_same_rows(vendor_id_variants(spark, folders[tables]), expected)
