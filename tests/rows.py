"""Builders for small test inputs. All trips and zones are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.layouts import (
    DELIVERY_TYPES,
    RAW_TRIP_TYPES,
    ZONE_LOOKUP_TYPES,
    as_ddl,
)
from flagfall.sources.literal import create_literal_df

ZONE_ROWS = [
    (1, "Manhattan", "Harbour", "Yellow Zone"),
    (2, "Manhattan", "Market", "Yellow Zone"),
    (3, "Queens", "Airfield", "Airports"),
    (4, "Bronx", "Hill", "Boro Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Out of town", "N/A"),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    pickup: str = "2026-01-05 08:03:00", seconds: float = 600, **overrides
) -> dict:
    """Build a raw trip record from valid defaults and the given column overrides."""
    start = datetime.fromisoformat(pickup)
    return {
        "vendorid": 2,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.0,
        "total_amount": 12.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
        "file_month": date(2026, 1, 1),
        **overrides,
    }


def trips(
    count: int, first_pickup: str = "2026-01-05 08:00:00", **overrides
) -> list[dict]:
    """Build distinct trip records with pickups one minute apart."""
    start = datetime.fromisoformat(first_pickup)
    return [
        make_trip(str(start + timedelta(minutes=i)), **overrides) for i in range(count)
    ]


def make_delivery(delivery_id: int, received_at: str, record: dict) -> dict:
    """Return a copy of the record with redelivery metadata added."""
    return dict(
        record, delivery_id=delivery_id, received_at=datetime.fromisoformat(received_at)
    )


def make_raw_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    return _make_df(spark, records, {**RAW_TRIP_TYPES, "file_month": "date"})


def make_delivery_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    return _make_df(spark, records, DELIVERY_TYPES)


def make_lookup_df(
    spark: SparkSession, zone_rows: Sequence[tuple] = ZONE_ROWS
) -> DataFrame:
    return create_literal_df(spark, zone_rows, as_ddl(ZONE_LOOKUP_TYPES))


def write_file(
    path: Path, records: Sequence[dict], schema: Mapping[str, str] = RAW_TRIP_TYPES
) -> str:
    """Write the records to a single Parquet file. Schema column names may use any casing."""
    columns = {
        name: pa.array(
            [record.get(name.lower()) for record in records], _ARROW_TYPES[data_type]
        )
        for name, data_type in schema.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_zone_csv(path: Path, zone_rows: Sequence[tuple] = ZONE_ROWS) -> str:
    lines = ['"id","borough","zone","service_zone"']
    lines += ['{},"{}","{}","{}"'.format(*row) for row in zone_rows]
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [value for (value,) in df.select(name).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def _make_df(
    spark: SparkSession, records: Sequence[dict], schema: Mapping[str, str]
) -> DataFrame:
    rows = [[record[name] for name in schema] for record in records]
    return create_literal_df(spark, rows, as_ddl(schema))
