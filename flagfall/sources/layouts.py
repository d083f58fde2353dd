"""The declared columns and types of everything that the warehouse takes in."""

from collections.abc import Mapping

# The columns of a current monthly trip file, in file order.
RAW_TRIP_TYPES = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}
RAW_COLUMNS = tuple(RAW_TRIP_TYPES)

# Columns with a wider type in legacy files than in the current schema.
LEGACY_TYPES = {
    "vendorid": "bigint",
    "passenger_count": "double",
    "ratecodeid": "double",
}

# These five column names are mixed case in the files the city publishes.
_MIXED_CASE = {
    name.lower(): name
    for name in (
        "VendorID",
        "RatecodeID",
        "PULocationID",
        "DOLocationID",
        "Airport_fee",
    )
}
MIXED_CASE_COLUMNS = tuple(_MIXED_CASE.get(name, name) for name in RAW_COLUMNS)

# Trip records have no id, so these columns form a composite key.
NATURAL_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
)

# All of these columns are null in some feeds.
OPTIONAL_RAW_COLUMNS = (
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)

# Schema for late-arriving or corrected records, which are delivered individually.
DELIVERY_TYPES = {
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
    **RAW_TRIP_TYPES,
}

# Sort order for deliveries of the same trip; later ones supersede earlier ones.
DELIVERY_ORDER = ("received_at", "delivery_id")

ZONE_LOOKUP_TYPES = {
    "locationid": "bigint",
    "borough": "string",
    "zonename": "string",
    "service_zone": "string",
}


def as_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
