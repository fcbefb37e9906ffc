"""Bronze, silver and gold transformations for batch or streaming DataFrames.

Bronze and silver are projections, with one row per message and no shuffle. Gold is a single
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp

from farelake import schemas
from farelake.functions.instants import epoch_millis_to_timestamp
from farelake.functions.measures import (
    latest_timestamp,
    narrow_to_int,
    round_total,
    sum_measure,
)
from farelake.operators.columns import conform_schema, flatten_fields, rename_columns
from farelake.operators.decoding import decode_body, parse_json, parser_text
from farelake.operators.totals import group_totals

# Bronze-to-silver name mapping for columns whose values pass through unchanged.
SILVER_COLUMN_MAPPING = {
    "vendorID": "vendor_Id",
    "passengerCount": "passenger_Count",
    "tripDistance": "trip_Distance",
    "fareAmount": "fair_Amount",
    "totalAmount": "total_Amount_Incl_Tax_Tip_Tolls",
}

# Silver column holding the total amount paid by the rider.
TOTAL_AMOUNT_COLUMN = "total_amount_incl_tax_tip_tolls"


def bronze_trips(
    messages: DataFrame,
    fields: Sequence[str] = schemas.BRONZE_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each message and return the message columns in `keep` followed by the trip `fields`.

    Malformed messages are kept with null trip fields so that bronze accounts for the whole feed.
    """
    decoded_df = decode_body(messages, keep=keep, decode=parser_text)
    parsed_df = parse_json(
        decoded_df, "body", schemas.select_fields(schemas.TRIP, fields), into="trip"
    )
    return flatten_fields(parsed_df, "trip", fields, keep)


def with_ingestion_timestamp(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add `ingestion_Date` from `clock`, defaulting to the processing time (constant per batch)."""
    return df.withColumn(
        "ingestion_Date", current_timestamp() if clock is None else clock
    )


def bronze_to_silver(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """Apply silver column names, convert epoch millis to timestamps and add the ingestion time."""
    converted_df = rename_columns(bronze, SILVER_COLUMN_MAPPING).withColumns(
        {
            "pickup_Datetime": epoch_millis_to_timestamp("tpepPickupDateTime"),
            "dropoff_Datetime": epoch_millis_to_timestamp("tpepDropoffDateTime"),
        }
    )
    return conform_schema(with_ingestion_timestamp(converted_df, clock), schemas.SILVER)


def gold_sums(
    amount_col: str = TOTAL_AMOUNT_COLUMN,
    distance_col: str = "trip_distance",
    passengers_col: str = "passenger_count",
) -> dict[str, Column]:
    """Return the three gold sums, unrounded so they can be combined before `finalize_totals`."""
    return {
        "total_amount_per_vendor": sum_measure(amount_col),
        "total_trip_distance": sum_measure(distance_col),
        "total_passengers": sum_measure(passengers_col),
    }


def finalize_totals(totals_df: DataFrame) -> DataFrame:
    """Round the `gold_sums` amount and distance to two decimals and narrow passengers to 32 bits."""
    return totals_df.withColumns(
        {
            "total_amount_per_vendor": round_total("total_amount_per_vendor"),
            "total_trip_distance": round_total("total_trip_distance"),
            "total_passengers": narrow_to_int("total_passengers"),
        }
    )


def gold_vendor_totals(silver: DataFrame) -> DataFrame:
    """Aggregate all-time revenue, distance, passengers and the latest ingestion time per vendor."""
    measures = {**gold_sums(), "ingestion_date": latest_timestamp("ingestion_date")}
    totals_df = group_totals(silver, ["vendor_id"], measures)
    return conform_schema(finalize_totals(totals_df), schemas.GOLD)


def combine_gold_totals(*gold_dfs: DataFrame) -> DataFrame:
    """Union several gold tables and re-aggregate their totals by vendor."""
    sums = gold_sums(
        "total_amount_per_vendor", "total_trip_distance", "total_passengers"
    )
    measures = {**sums, "ingestion_date": latest_timestamp("ingestion_date")}
    totals_df = group_totals(
        reduce(DataFrame.unionByName, gold_dfs), ["vendor_id"], measures
    )
    return conform_schema(finalize_totals(totals_df), schemas.GOLD)
