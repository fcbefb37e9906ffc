"""Fuzz tests comparing bronze parsing, quarantine and the drift report with a strict JSON parser.

All bodies are synthetic, generated by randomly mutating one valid message.
"""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from farelake.plans.layers import bronze_trips
from farelake.quality.drift import profile_json_keys
from farelake.quality.quarantine import validate_messages
from tests.support import assert_same_rows, make_dataframe, message

ORIGINAL_BODY = (
    b'{"totalAmount":-12.50,"x1":[7,{"y":"z"}],"passengerCount": 20,"n":null,"b":true,'
    b'"vendorID":"a\\"1 34.5"}'
)
MUTATION_FRAGMENTS = [
    *(bytes([byte]) for byte in b'{}[]",:\\ \n\t0 19-.eu\x00\x80\xc3\xe0\xf0\xf4\xff'),
    *(b"", b"\xed\xa0\x80", b"\xf0\x90\x80", b"\xe0\x80", b"\xc3\xa9", b"99999999999"),
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}
INVALID_JSON = object()


@pytest.fixture(scope="module")
def cases(spark):
    """Return a DataFrame of mutated messages and the result of parsing each body in Python."""
    rng = random.Random(4)
    messages, parsed_values = [], []
    while len(messages) < 20_000:
        body = ORIGINAL_BODY
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body) + 1)
            delete_count = rng.choice([0, 0, 1, 2, 99])
            body = (
                body[:offset]
                + rng.choice(MUTATION_FRAGMENTS)
                + body[offset + delete_count :]
            )
        text = body.decode(errors="replace")
        try:
            value = json.loads(text)
        except json.JSONDecodeError as error:
            if error.msg == "Extra data" and text.lstrip().startswith("{"):
                continue  # A complete object with trailing data may be accepted or rejected.
            value = INVALID_JSON if text.strip(" \t\r\n") else ""
        messages.append(message(body, len(messages)))
        parsed_values.append(value)
    return make_dataframe(spark, "trip_messages", messages), parsed_values


def extract_fields(value) -> tuple:
    fields = value if isinstance(value, dict) else {}
    passengers = fields.get("passengerCount")
    total = fields.get("totalAmount")
    return (
        fields.get("vendorID"),
        (
            passengers
            if type(passengers) is int and -(2**31) <= passengers < 2**31
            else None
        ),
        float(total) if type(total) in (int, float) else None,
    )


def reason_for(value) -> str | None:
    if not isinstance(value, dict):
        return (
            "not_json"
            if value is INVALID_JSON
            else "empty" if value == "" else "not_object"
        )
    vendor, *typed_values = extract_fields(value)
    raw_values = [value.get("passengerCount"), value.get("totalAmount")]
    if typed_values.count(None) > raw_values.count(None):
        return "mistyped"
    return "no_vendor" if vendor is None else None


def test_bronze_fields(cases):
    messages, parsed_values = cases
    fields = ["vendorID", "passengerCount", "totalAmount"]
    assert_same_rows(
        bronze_trips(messages, fields, keep=["sequence_number"]),
        [(seq, *extract_fields(value)) for seq, value in enumerate(parsed_values)],
    )


def test_quarantine_reasons(cases):
    messages, parsed_values = cases
    reasons = validate_messages(messages).select("sequence_number", "reason")
    assert_same_rows(reasons, enumerate(map(reason_for, parsed_values)))


def test_json_key_and_type_counts(cases):
    messages, parsed_values = cases
    objects = (value for value in parsed_values if isinstance(value, dict))
    key_type_counts = Counter(
        (key, JSON_TYPES[type(obj[key])]) for obj in objects for key in obj
    )
    assert_same_rows(
        profile_json_keys(messages).select("json_key", "json_type", "messages"),
        [(*key_and_type, count) for key_and_type, count in key_type_counts.items()],
    )
