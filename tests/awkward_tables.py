"""Small edge-case input tables with frequent nulls, ties, duplicates, outliers and boundary values.

All rows, including the malformed message bodies, are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from farelake.functions.instants import EPOCH, epoch_millis, utc_datetime
from farelake.sources.datasets import DATASET_SCHEMAS
from tests.support import make_arrow_table, message

MINUTE, HOUR = 60_000, 3_600_000

VENDORS = ["17"] * 8 + [
    "4",
    "04",
    " 4",
    "\uff14",
    "0",
    "00",
    "Zé",
    "Ze\u0301",
    "ZÉ",
    "",
    " ",
]
VENDORS += [None, None]
CABS = ["busy"] * 4 + ["a", "b", "B", "", None]
ZONE_IDS = ["1"] * 5 + ["2", "2", "10", "3", "5", "6", "999", "", None]
AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.25, 500.0, 500.01, 9999.0]
MILES = [None, math.nan, math.inf, 0.0, -0.0, -1.0, 200.0, 200.01]
DURATIONS = [
    -MINUTE,
    0,
    1,
    900,
    MINUTE - 1,
    MINUTE,
    HOUR,
    2 * HOUR,
    6 * HOUR,
    6 * HOUR + 1000,
]
EPOCH_TIMESTAMPS = [
    None,
    0,
    -1500,
    -HOUR,
    -1,
    1_712_000_000,
    1_712_000_000_000_000,
    2**63 - 1,
    -(2**63),
]
EPOCH_TIMESTAMPS += [
    epoch_millis(utc_datetime(*day))
    for day in ((1, 1, 2), (1582, 10, 10), (9999, 12, 30))
]
PAYMENTS = ["1", "1", "1", "2", " CARD ", "Cash", "\t1", "", None]
SURCHARGES = [" 0.30 ", "0,3", "", ".3", "3e-1", "0.3\n", None]
BROKER_DELAY_MINUTES = [0, 30, 30, 90, 150, 180, 3000]
MALFORMED_BODIES = [
    None,
    b"",
    b" \t\r\n",
    b"junk",
    b'{"vendorID":"4"',
    b"[{}]",
    b"null",
    b"12",
    b"\xff",
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables not given in `tables` are written empty."""
    for name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    archived_trips = _trips(rng, 500, utc_datetime(2024, 1, 10), days=16)
    return write_tables(
        folder,
        trip_messages=_make_messages(
            rng, _trips(rng, 500, utc_datetime(2024, 4, 1), days=7)
        ),
        bronze_taxi=[
            _lowercase_keys(trip)
            for trip in _trips(rng, 300, utc_datetime(2024, 3, 22), days=6)
        ],
        silver_taxi=[
            _make_silver_row(rng, trip)
            for trip in archived_trips[:80]
            + _trips(rng, 400, utc_datetime(2024, 2, 10), days=25)
        ],
        trip_archive=[
            {"trip_id": trip_id, "publisher": rng.choice(CABS), **_lowercase_keys(trip)}
            for trip_id, trip in enumerate(archived_trips)
        ],
        taxi_zones=ZONES,
    )


def _zone(location_id: str, borough: str | None, *vertices: tuple) -> dict:
    boundary = [{"lon": lon, "lat": lat} for lon, lat in vertices] or None
    attributes = {"location_id": location_id, "zone_name": borough, "borough": borough}
    return {**attributes, "boundary": boundary}


ZONES = [
    _zone(
        "1",
        "West",
        (-41.12, 36.0),
        (-41.0, 36.0),
        (-41.1, 36.1),
        (-41.0, 36.2),
        (-41.12, 36.2),
    ),
    _zone("2", "East", (-41.0, 36.0), (-40.88, 36.0), (-40.88, 36.2), (-41.0, 36.2)),
    _zone("10", "East", (-41.03, 36.05), (-40.9, 36.05), (-40.95, 36.15)),
    _zone("3", None),
    _zone("4", "Unvisited", (10.0, 10.0), (11.0, 10.0), (11.0, 11.0)),
    _zone("5", "West", (-41.2, 36.0), (-40.8, 36.2)),
    _zone("6", None, (-42.0, 35.0), (-40.0, 35.0), (math.nan, 37.0), (-42.0, None)),
]


def _trips(rng: random.Random, count: int, start, days: int) -> list[dict]:
    def maybe_edge_case(default, edge_cases: list):
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    trips = []
    for _ in range(count):
        # Align pickups to half hours so ties, back-to-back trips and boundary values are common.
        pickup = epoch_millis(start) + rng.randrange(days * 48) * 30 * MINUTE
        duration = maybe_edge_case(rng.choice([5, 12, 30, 30, 90]) * MINUTE, DURATIONS)
        pickup = maybe_edge_case(
            pickup + maybe_edge_case(0, [1, 999, -1]), EPOCH_TIMESTAMPS
        )
        in_range = pickup is not None and abs(pickup) < 2**62
        vendor = rng.choice(VENDORS)
        # Limit non-finite totals to a few vendors so the other vendors' aggregates stay finite.
        edge_case_totals = AMOUNTS if vendor in ("04", "Zé") else [None, *AMOUNTS[4:]]
        miles = round(rng.uniform(0.5, 12), 2)
        fare = round(3 + 2.5 * miles + rng.random(), 1)
        tip = rng.choice([0.0, 1.5, 2.25])
        lon, lat = rng.choice([(-41.05, 36.03), (-40.95, 36.1), (-41.01, 36.06)])
        trips.append(
            {
                "vendorID": vendor,
                "tpepPickupDateTime": pickup,
                "tpepDropoffDateTime": (
                    pickup + duration if in_range else rng.choice(EPOCH_TIMESTAMPS)
                ),
                "passengerCount": (
                    None
                    if vendor == "0"
                    else maybe_edge_case(2, [None, -1, 0, 1, 8, 9, 255])
                ),
                "tripDistance": maybe_edge_case(
                    miles, MILES if vendor == "Zé" else [None, *MILES[3:]]
                ),
                "puLocationId": rng.choice(ZONE_IDS),
                "doLocationId": rng.choice(ZONE_IDS),
                "startLon": maybe_edge_case(
                    rng.gauss(lon, 0.002), [None, math.nan, 0.0, 1e300, lat]
                ),
                "startLat": maybe_edge_case(
                    rng.gauss(lat, 0.002), [None, -math.inf, 0.0, lon]
                ),
                "endLon": maybe_edge_case(rng.gauss(lon, 0.02), [None, math.nan]),
                "endLat": maybe_edge_case(rng.gauss(lat, 0.02), [None, 0.0]),
                "rateCodeId": maybe_edge_case(1, [None, 2, 99]),
                "storeAndFwdFlag": maybe_edge_case("N", [None, "Y"]),
                "paymentType": rng.choice(PAYMENTS),
                "fareAmount": maybe_edge_case(fare, AMOUNTS),
                "extra": maybe_edge_case(0.5, AMOUNTS),
                "mtaTax": 0.5,
                "improvementSurcharge": maybe_edge_case("0.3", SURCHARGES),
                "tipAmount": maybe_edge_case(tip, AMOUNTS),
                "tollsAmount": maybe_edge_case(0.0, AMOUNTS),
                "totalAmount": maybe_edge_case(
                    round(fare + tip + 1.3, 2), edge_case_totals
                ),
            }
        )
    return trips + rng.choices(trips, k=count // 8) + [dict.fromkeys(trips[0])] * 5


def _lowercase_keys(trip: dict) -> dict:
    return {name.lower(): value for name, value in trip.items()}


def _millis_to_datetime(millis: int | None):
    if millis is None or abs(millis) > 10**15:
        return None
    return EPOCH + timedelta(seconds=int(millis / 1000))


def _make_silver_row(rng: random.Random, trip: dict) -> dict:
    pickup = _millis_to_datetime(trip["tpepPickupDateTime"])
    base_time = pickup if pickup and pickup.year == 2024 else utc_datetime(2024, 2, 15)
    delay = timedelta(hours=rng.choice([-1, 0, 0.5, 1.5, 1.5, 2, 2.000001, 720, 721]))
    return {
        "vendor_id": trip["vendorID"],
        "pickup_datetime": pickup,
        "dropoff_datetime": _millis_to_datetime(trip["tpepDropoffDateTime"]),
        "passenger_count": trip["passengerCount"],
        "trip_distance": trip["tripDistance"],
        "fair_amount": trip["fareAmount"],
        "total_amount_incl_tax_tip_tolls": trip["totalAmount"],
        "ingestion_date": base_time + delay,
    }


def _make_body(rng: random.Random, trip: dict) -> bytes | None:
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_BODIES)
    fields = {
        name: (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )
        for name, value in trip.items()
    }
    schema_violations = [
        {"passengerCount": "1"},
        {"passengerCount": 1.0, "rateCodeId": 3_000_000_000},
        {"totalAmount": "2.5", "tripDistance": ""},
        {"totalAmount": "+INF"},
        {"fareAmount": {"value": 3}, "tags": [1, {"vendorID": "nested"}]},
        {"vendorID": 4, "storeAndFwdFlag": False, "improvementSurcharge": 0.3},
        {"VendorID": "shadow", "note": 'say "hi"\\'},
    ]
    if rng.random() < 0.2:
        fields.update(rng.choice(schema_violations))
    return json.dumps(fields, indent=rng.choice([None, None, 1])).encode()


def _make_messages(rng: random.Random, trips: list[dict]) -> list[dict]:
    sequence_numbers = {"0": 16_380, "1": -70, "10": 2**40}
    messages = []
    for trip in trips:
        partition = rng.choice(["0", "0", "1", "10"])
        sequence_numbers[partition] += rng.choice([1] * 12 + [2, 64, 10_000])
        pickup = _millis_to_datetime(trip["tpepPickupDateTime"])
        sent_at = pickup if pickup and pickup.year == 2024 else utc_datetime(2024, 4, 4)
        envelope = {
            "partition_id": partition,
            "enqueued_time": sent_at
            + timedelta(minutes=rng.choice(BROKER_DELAY_MINUTES)),
            "partition_key": rng.choice(
                ["gw-a", "gw-a", "gw-a", "gw-b", "gw-B", "", None]
            ),
            "publisher": rng.choice(CABS),
        }
        body = _make_body(rng, trip)
        if messages and rng.random() < 0.08:
            resent = rng.choice(messages)
            body, envelope["publisher"] = resent["body"], resent["publisher"]
        messages.append(message(body, sequence_numbers[partition], **envelope))
    messages += rng.choices(messages, k=40)
    rng.shuffle(messages)
    return messages
