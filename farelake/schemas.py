"""Explicit schemas for the message feed, the bronze, silver and gold layers, and auxiliary tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE, TIMESTAMP = DateType(), TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields of `schema`."""
    return StructType([schema[name] for name in names])


def lowercase_schema(schema: StructType) -> StructType:
    """Return `schema` with its top-level field names lowercased."""
    return schema_of(**{field.name.lower(): field.dataType for field in schema})


# A broker message: envelope metadata followed by the payload.
MESSAGE = schema_of(
    sequence_number=BIGINT,
    partition_id=STRING,
    enqueued_time=TIMESTAMP,
    partition_key=STRING,
    publisher=STRING,
    body=BINARY,
)

# A message rejected from bronze, with the rejection reason.
QUARANTINE = StructType([*MESSAGE, *schema_of(reason=STRING, bad_fields=STRING)])

# Deduplication key: these columns uniquely identify a message across redeliveries.
POSITION_COLUMNS = ("partition_id", "sequence_number")

# The JSON payload of a trip message, as sent by cabs.
TRIP = schema_of(
    vendorID=STRING,
    tpepPickupDateTime=BIGINT,
    tpepDropoffDateTime=BIGINT,
    passengerCount=INT,
    tripDistance=DOUBLE,
    puLocationId=STRING,
    doLocationId=STRING,
    startLon=DOUBLE,
    startLat=DOUBLE,
    endLon=DOUBLE,
    endLat=DOUBLE,
    rateCodeId=INT,
    storeAndFwdFlag=STRING,
    paymentType=STRING,
    fareAmount=DOUBLE,
    extra=DOUBLE,
    mtaTax=DOUBLE,
    improvementSurcharge=STRING,
    tipAmount=DOUBLE,
    tollsAmount=DOUBLE,
    totalAmount=DOUBLE,
)
TRIP_FIELDS = tuple(TRIP.names)

# Bronze, silver and gold columns. Consumers depend on these exact names, including `fair_Amount`.
BRONZE_FIELDS = (
    "vendorID",
    "tpepPickupDateTime",
    "tpepDropoffDateTime",
    "passengerCount",
    "tripDistance",
    "fareAmount",
    "totalAmount",
)
BRONZE = select_fields(TRIP, BRONZE_FIELDS)
SILVER = schema_of(
    vendor_Id=STRING,
    pickup_Datetime=TIMESTAMP,
    dropoff_Datetime=TIMESTAMP,
    passenger_Count=INT,
    trip_Distance=DOUBLE,
    fair_Amount=DOUBLE,
    total_Amount_Incl_Tax_Tip_Tolls=DOUBLE,
    ingestion_Date=TIMESTAMP,
)
GOLD = schema_of(
    vendor_Id=STRING,
    Total_amount_per_vendor=DOUBLE,
    Total_trip_distance=DOUBLE,
    Total_passengers=INT,
    ingestion_Date=TIMESTAMP,
)

ARCHIVE = StructType(
    [*schema_of(trip_id=BIGINT, publisher=STRING), *lowercase_schema(TRIP)]
)
ZONES = schema_of(
    location_id=STRING,
    zone_name=STRING,
    borough=STRING,
    boundary=ArrayType(schema_of(lon=DOUBLE, lat=DOUBLE)),
)
