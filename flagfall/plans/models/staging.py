"""Staging models: rename, cast and label source columns, with one output row per source row."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import surrogate_key
from flagfall.functions.labels import decode, normalize_placeholders, yes_no
from flagfall.functions.numbers import to_money
from flagfall.operators.reshape import conform_schema, alias_columns
from flagfall.plans.models.dictionary import (
    NON_ZONE_IDS,
    PAYMENT_TYPES,
    RATE_CODES,
    UNKNOWN,
    ZONE_PLACEHOLDERS,
)
from flagfall.sources.layouts import NATURAL_KEY, RAW_TRIP_TYPES

# Charges that should sum to a trip's total, mapped from staged to raw column name.
CHARGES = {
    "fare_amount": "fare_amount",
    "extra_amount": "extra",
    "mta_tax_amount": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge_amount": "improvement_surcharge",
    "congestion_surcharge_amount": "congestion_surcharge",
    "airport_fee_amount": "airport_fee",
    "cbd_congestion_fee_amount": "cbd_congestion_fee",
}
AMOUNTS = {**CHARGES, "total_amount": "total_amount"}


def with_trip_id(raw_df: DataFrame) -> DataFrame:
    """Conform raw trips from any source schema to the declared raw types and prepend `trip_id`.

    The id is a hash of the unrounded natural key. Columns are cast before hashing, so that a trip
    gets the same id regardless of its source schema.
    """
    return conform_schema(raw_df, RAW_TRIP_TYPES).select(_trip_id(), "*")


def trip_id_hash() -> Column:
    """Return a much cheaper hash for `with_trip_id` rows that is equal whenever `trip_id` is.

    Like the id, it skips nulls. The vendor is widened to the location id type, since skipping nulls
    can make a vendor id indistinguishable from a location id.
    """
    vendor_col, *other_cols = NATURAL_KEY
    return F.xxhash64(F.col(vendor_col).cast("bigint"), *other_cols)


def stage_trips(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the 23 staged columns, followed by the input columns named in `keep`."""
    return stage_keyed_trips(with_trip_id(raw_df), keep)


def stage_keyed_trips(keyed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage trips already processed by `with_trip_id`. See `stage_trips`."""
    return keyed_df.select("trip_id", *_staged_trip_columns(), *keep)


def stage_zones(lookup: DataFrame) -> DataFrame:
    """Stage the zone lookup, normalizing placeholders to one label and flagging known zones."""
    return lookup.select(*_staged_zone_columns())


# Cached because these expressions take hundreds of JVM calls to build and most jobs need them.
@cache
def _trip_id() -> Column:
    return surrogate_key(*map(F.col, NATURAL_KEY)).alias("trip_id")


@cache
def _staged_trip_columns() -> tuple[Column, ...]:
    columns = {
        "vendor_id": F.col("vendorid"),
        "rate_code_id": F.col("ratecodeid").cast("int"),
        "payment_type_id": F.col("payment_type").cast("int"),
        "pickup_location_id": F.col("pulocationid"),
        "dropoff_location_id": F.col("dolocationid"),
        "pickup_datetime": F.col("tpep_pickup_datetime"),
        "dropoff_datetime": F.col("tpep_dropoff_datetime"),
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_distance_miles": F.col("trip_distance"),
        "is_store_and_forward": yes_no(F.col("store_and_fwd_flag")),
        **{name: to_money(F.col(raw_name)) for name, raw_name in AMOUNTS.items()},
        "payment_type_desc": decode(F.col("payment_type"), PAYMENT_TYPES, UNKNOWN),
        "rate_code_desc": decode(F.col("ratecodeid"), RATE_CODES, UNKNOWN),
    }
    return tuple(alias_columns(columns))


@cache
def _staged_zone_columns() -> tuple[Column, ...]:
    def normalize_label(name: str) -> Column:
        return normalize_placeholders(F.col(name), ZONE_PLACEHOLDERS, UNKNOWN)

    location_id = F.col("locationid").cast("bigint")
    columns = {
        "location_id": location_id,
        "borough": normalize_label("borough"),
        "zone_name": normalize_label("zonename"),
        "service_zone": normalize_label("service_zone"),
        "is_known_zone": ~location_id.isin(*NON_ZONE_IDS),
    }
    return tuple(alias_columns(columns))
