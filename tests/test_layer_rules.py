"""Tests for the transformations from raw messages to bronze, silver and gold rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from farelake import schemas
from farelake.examples.transforms import message_texts, count_parse_outcomes
from farelake.functions.instants import utc_datetime
from farelake.medallion.jobs import decode_message_bodies
from farelake.operators.columns import conform_schema, drop_columns, rename_columns
from farelake.plans.layers import (
    TOTAL_AMOUNT_COLUMN,
    bronze_trips,
    gold_vendor_totals,
    bronze_to_silver,
)
from farelake.sources.feeds import conform_to_message_schema
from tests.awkward_tables import write_tables
from tests.support import (
    NOON,
    assert_same_rows,
    make_dataframe,
    message,
    read_rows,
    records,
    settings,
)

NULL_FIELDS = (None, None, None)

# Synthetic message bodies, many deliberately malformed, each paired with its expected vendor,
# passenger count and total amount.
BODY_PARSING_CASES = [
    ('{"vendorID":7,"totalAmount":2}', ("7", None, 2.0)),
    ('{"vendorID":0.30}', ("0.3", None, None)),
    ('{"vendorID":false}', ("false", None, None)),
    ('{"vendorID":"a","passengerCount":"1","totalAmount":1}', ("a", None, 1.0)),
    ('{"vendorID":"a","passengerCount":1.0}', ("a", None, None)),
    ('{"vendorID":"a","passengerCount":3000000000}', ("a", None, None)),
    (
        '{"totalAmount":{"totalAmount":2},"passengerCount":[1],"vendorID":"a"}',
        ("a", None, None),
    ),
    ('{"VendorID":"a","passengerCount":2,"other":{"vendorID":"b"}}', (None, 2, None)),
    ('{"totalAmount":"2.5","vendorID":""}', ("", None, None)),
    ('{"totalAmount":"NaN"}', (None, None, math.nan)),
    ('{"totalAmount":"-Infinity"}', (None, None, -math.inf)),
    ('{"totalAmount":"+INF","passengerCount":1}', (None, 1, None)),
    (' {\n"vendor\\u0049D" : "\\u00e9\\n"\r\n} ', ("é\n", None, None)),
    (b'{"vendorID":"a\xe9 \xed\xa0\x80"}', ("a� ���", None, None)),
    ('{"deep":' + "[" * 2000 + "]" * 2000 + ',"passengerCount":1}', (None, 1, None)),
    ('{"note":"' + "long " * 50_000 + '","passengerCount":1}', (None, 1, None)),
    ('{"totalAmount":1,"vendorID":"a\\q}', NULL_FIELDS),
    ('{"vendorID":"a","passengerCount":1', NULL_FIELDS),
    ('[{"vendorID":"a"}]', NULL_FIELDS),
    ("junk", NULL_FIELDS),
    ("null", NULL_FIELDS),
    ("{}", NULL_FIELDS),
    ("", NULL_FIELDS),
    (None, NULL_FIELDS),
]


def test_each_body_produces_one_bronze_row(spark):
    messages = [message(body, seq) for seq, (body, _) in enumerate(BODY_PARSING_CASES)]
    bronze = bronze_trips(
        make_dataframe(spark, "trip_messages", messages), keep=["sequence_number"]
    )
    assert_same_rows(
        bronze.select("sequence_number", "vendorID", "passengerCount", "totalAmount"),
        [(seq, *fields) for seq, (_, fields) in enumerate(BODY_PARSING_CASES)],
    )


def test_decoding_follows_unicode_replacement_recommendation(spark, tmp_path):
    # Generate random bodies from byte values at the boundaries of the valid UTF-8 ranges.
    boundary_bytes = bytes.fromhex(
        "00 41 80 8f 90 9f a0 bf c0 c2 df e0 ed ef f0 f4 f5 ff"
    )
    rng = random.Random(1)
    bodies = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(6))) for _ in range(3000)
    ]
    texts = [body.decode(errors="replace") for body in bodies]
    messages = [message(body, seq) for seq, body in enumerate([*bodies, None])]
    data_dir = write_tables(tmp_path, trip_messages=messages)
    expected = [
        ("0", seq, text, text.encode() == bodies[seq]) for seq, text in enumerate(texts)
    ]
    assert_same_rows(
        decode_message_bodies(spark, data_dir), [*expected, ("0", 3000, None, None)]
    )


def test_long_bodies_are_decoded_without_truncation(spark, folders):
    bodies = [row["body"] for row in read_rows(folders["sample"], "trip_messages")]
    expected = [
        (None if body is None else body.decode(errors="replace"),) for body in bodies
    ]
    assert_same_rows(message_texts(spark, folders["sample"]), expected)


def test_parse_outcomes_list_rejected_fields(spark, tmp_path):
    bodies = ["{}", '{"extra":null}', '{"extra":"1","rateCodeId":true}', "[]", None]
    data_dir = write_tables(tmp_path, trip_messages=[message(body) for body in bodies])
    expected = [(True, "", 2), (True, "rateCodeId,extra", 1), (False, "", 2)]
    assert_same_rows(count_parse_outcomes(spark, data_dir), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_truncate_toward_zero_and_are_null_out_of_range(spark, ansi):
    cases = {
        1_700_000_000_999: utc_datetime(2023, 11, 14, 22, 13, 20),
        -1500: utc_datetime(1969, 12, 31, 23, 59, 59),
        -999: utc_datetime(1970, 1, 1),
        # These two instants have the same local time in the session time zone (DST overlap).
        1_712_410_200_000: utc_datetime(2024, 4, 6, 13, 30),
        1_712_413_800_000: utc_datetime(2024, 4, 6, 14, 30),
        253_402_300_799_999: utc_datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800_000: None,
        -62_135_596_800_999: utc_datetime(1, 1, 1),
        -62_135_596_801_000: None,
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    rows = [{"vendorid": str(millis), "tpeppickupdatetime": millis} for millis in cases]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        silver = bronze_to_silver(make_dataframe(spark, "bronze_taxi", rows))
        expected = [(str(millis), timestamp) for millis, timestamp in cases.items()]
        assert_same_rows(silver.select("vendor_id", "pickup_datetime"), expected)


def test_layers_match_declared_schemas(spark):
    bronze = bronze_trips(make_dataframe(spark, "trip_messages", []))
    silver = bronze_to_silver(bronze)
    assert bronze.schema == schemas.BRONZE
    assert silver.schema.toNullable() == schemas.SILVER
    assert gold_vendor_totals(silver).schema.toNullable() == schemas.GOLD


def test_gold_rounds_after_summing_and_preserves_null_and_nan(spark):
    amounts = {
        "half": [1.005],
        "small": [0.004] * 3,
        "nan": [1.0, math.nan],
        None: [None],
    }
    rows = [
        {"vendor_id": vendor, TOTAL_AMOUNT_COLUMN: value}
        for vendor in amounts
        for value in amounts[vendor]
    ]
    gold = gold_vendor_totals(make_dataframe(spark, "silver_taxi", rows))
    assert_same_rows(
        gold.select("vendor_id", "total_amount_per_vendor"),
        [("half", 1.01), ("small", 0.01), ("nan", math.nan), (None, None)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_passenger_count_overflow_raises(spark, ansi):
    rows = [{"passenger_count": 2**31 - 1}, {"passenger_count": 1}]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        gold = gold_vendor_totals(make_dataframe(spark, "silver_taxi", rows))
        with pytest.raises(Exception, match="CAST_OVERFLOW"):
            gold.collect()


def test_column_name_matching_is_case_insensitive(spark):
    df = spark.sql("SELECT 1 AS b, 'x' AS A, true AS other")
    conformed = conform_schema(
        df, schemas.schema_of(a=schemas.STRING, B=schemas.BIGINT)
    )
    assert conformed.dtypes == [("a", "string"), ("B", "bigint")]
    assert rename_columns(df, {"a": "b", "B": "a"}).columns == ["a", "b", "other"]
    assert drop_columns(df, ["a", "OTHER", "absent"]).columns == ["b"]
    with pytest.raises(ValueError, match="missing"):
        conform_schema(df, schemas.GOLD)


def test_kafka_rows_are_conformed_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT binary('gw') AS key, binary('{}') AS value, 'trips' AS topic, 0 AS partition, "
        "5L AS offset"
    ).withColumn("timestamp", lit(NOON))
    assert records(conform_to_message_schema(kafka_df)) == [
        message("{}", 5, publisher=None)
    ]
    with pytest.raises(ValueError, match="payload"):
        conform_to_message_schema(kafka_df.drop("value"))
