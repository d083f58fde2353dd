"""Builders for test dataset variants. The added rows are synthetic and intentionally malformed."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.plans.quality.order_checks import ORDER_TABLES
from flagfall.sources import dataset
from flagfall.sources.layouts import NATURAL_KEY, RAW_COLUMNS
from tests.rows import make_delivery, make_trip, trips

_FEEDS = (dataset.NEXT_MONTH_TRIPS, dataset.REDELIVERIES, dataset.CORRECTIONS)
_SCALABLE_TABLES = (*dataset.DOWNLOADS, *_FEEDS, *ORDER_TABLES)
_FIXED_SIZE_TABLES = (dataset.ZONES, dataset.ZONE_CSV_LINES)


def write_empty(source: Path, target: Path) -> None:
    """Write a copy of the dataset in which all tables except the zone tables are empty."""
    for name in (*_SCALABLE_TABLES, *_FIXED_SIZE_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table if name in _FIXED_SIZE_TABLES else table.slice(0, 0),
            target / f"{name}.parquet",
        )


def write_awkward(source: Path, target: Path) -> None:
    """Copy the dataset, adding edge cases and a skewed trip key that makes up a third of all rows."""
    extra_rows = {
        dataset.TRIPS: _edge_case_trips(),
        dataset.LEGACY_TRIPS: [
            make_trip(
                "2020-11-02 10:00",
                file_month=date(2020, 11, 1),
                passenger_count=n,
                ratecodeid=n,
            )
            for n in (0.5, 1.5, 2.5, 1.7, math.nan)
        ],
        dataset.REDELIVERIES: _edge_case_deliveries(),
        dataset.CORRECTIONS: [
            row | {"total_amount": 0.0} for row in _edge_case_deliveries()
        ],
        dataset.ZONES: [
            {"locationid": 300},
            {
                "locationid": 2**40,
                "borough": "queens",
                "zonename": "n/a",
                "service_zone": "",
            },
        ],
        dataset.ZONE_CSV_LINES: [
            {"line_no": 1000 + i, "line_text": text}
            for i, text in enumerate(
                [
                    "300,,,",
                    '999,"N/A","""",x',
                    '7,a"b,c,d',
                    '8,"a" ,b,c',
                    "9,a,b,c,",
                    "٣,a,b,c",
                ]
            )
        ],
        "orders": [
            {"o_orderkey": -1},
            {"o_orderkey": -2, "o_custkey": -5, "o_orderstatus": "f"},
        ],
        "lineitem": [{"l_orderkey": -9, "l_returnflag": ""}] * 3,
    }
    for name in (*_SCALABLE_TABLES, *_FIXED_SIZE_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target / f"{name}.parquet"
        )


def _edge_case_trips() -> list[dict]:
    noon = datetime(2026, 2, 1, 12)
    return [
        *(make_trip(passenger_count=i % 3, tip_amount=i % 7 / 2) for i in range(2500)),
        *(make_trip("2026-01-06 09:00", **{name: None}) for name in RAW_COLUMNS),
        make_trip(**dict.fromkeys(NATURAL_KEY)),
        make_trip(**dict.fromkeys(RAW_COLUMNS)),
        make_trip(file_month=date(2026, 3, 1), payment_type=2),
        make_trip("2026-01-07 09:00", pulocationid=None, dolocationid=7),
        make_trip("2026-01-07 09:00", pulocationid=7, dolocationid=None),
        make_trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=noon),
        make_trip(tpep_pickup_datetime=noon, tpep_dropoff_datetime=None),
        make_trip("2026-03-08 02:30:00"),
        make_trip("2026-03-08 01:55:00", seconds=4200),
        make_trip("2025-11-02 01:30:00", seconds=3600),
        make_trip("2026-01-31 23:59:59.75", seconds=0.5),
        make_trip("2026-01-08 10:00:00.1", seconds=0.8),
        make_trip("2026-01-09 10:00", seconds=86400 * 40),
        make_trip("2009-01-01 00:00:00"),
        make_trip("2008-12-31 23:59:59"),
        make_trip("1969-12-31 23:59:30.5", seconds=45),
        make_trip(
            "2026-05-26 10:00", pulocationid=300, dolocationid=2**40, payment_type=0
        ),
        make_trip("2026-05-26 11:00", trip_distance=math.nan, payment_type=2),
        make_trip(
            "2026-01-10 10:00", total_amount=-0.004, fare_amount=1.005, extra=math.nan
        ),
        make_trip("2026-01-10 11:00", total_amount=-0.005, fare_amount=math.nan),
        *(
            make_trip("2026-01-11 10:00", store_and_fwd_flag=flag)
            for flag in ("", "y", "é", "𝒴", "Ｙ")
        ),
        *trips(3, total_amount=-12.5),
        *[make_trip(total_amount=-12.5)] * 2,
    ]


def _edge_case_deliveries() -> list[dict]:
    noon = datetime(2026, 2, 1, 12)
    records = [
        ("2026-02-01 00:00", make_trip(passenger_count=5)),
        ("2026-02-01 00:00", make_trip(passenger_count=None)),
        ("2026-05-01 00:00", make_trip(passenger_count=5)),
        ("2026-01-06 00:00", make_trip(passenger_count=5, file_month=date(2026, 2, 1))),
        (
            "2026-02-02 00:00",
            make_trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=noon),
        ),
        (
            "2026-06-02 00:00",
            make_trip(tpep_pickup_datetime=noon, tpep_dropoff_datetime=None),
        ),
        ("2026-02-03 00:00", make_trip(**dict.fromkeys(RAW_COLUMNS))),
        ("2026-03-08 02:30", make_trip("2026-03-01 10:00", trip_distance=0.0)),
    ]
    return [make_delivery(10**9 + i, *record) for i, record in enumerate(records)] * 2
