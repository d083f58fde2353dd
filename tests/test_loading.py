"""Test that incremental loads match a full rebuild regardless of interruptions or load order."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from flagfall.plans.loading.monthly import MonthlyLoader
from flagfall.plans.models.marts import build_trip_fact
from tests.comparing import assert_same_rows
from tests.rows import column, make_raw_df, make_trip, collect_sorted_tuples, write_file


def test_monthly_loads_handle_interruptions_reruns_and_corrections(
    spark, warehouse, zones, tmp_path, monkeypatch
):
    january_trips = [make_trip(), make_trip(), make_trip(seconds=0)]
    february_trips = [make_trip("2026-02-02 10:00"), make_trip("2026-01-31 10:00")]
    january_path = write_file(tmp_path / "t_2026-01.parquet", january_trips)
    february_path = write_file(tmp_path / "t_2026-02.parquet", february_trips)
    loader = MonthlyLoader(warehouse, zones)
    loader.load(january_path)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyLoader, "record", raise_interrupt)
        loader.load(february_path)
    assert list(loader.finished_files()) == [date(2026, 1, 1)]

    assert loader.load(f"{tmp_path}/*.parquet") == [f"file:{february_path}"]
    assert loader.load(january_path, force=True) == [f"file:{january_path}"]
    assert_same_rows(
        warehouse.fact.read(),
        build_trip_fact(make_raw_df(spark, january_trips + february_trips), zones),
    )

    loader.load(write_file(tmp_path / "t_2026-01.parquet", [make_trip(seconds=0)]))
    assert collect_sorted_tuples(loader.summary()) == [
        (date(2026, 1, 1), 1, 0, 0, Decimal(0)),
        (date(2026, 2, 1), 2, 2, 1, Decimal(25)),
    ]


def test_rows_with_cast_errors_are_quarantined_until_corrected(
    warehouse, zones, tmp_path
):
    path = tmp_path / "t_2026-01.parquet"
    january = date(2026, 1, 1)
    valid_trips = [
        make_trip(),
        make_trip(seconds=60, tip_amount=float("nan"), passenger_count=None),
    ]
    invalid_trips = [
        make_trip(fare_amount=1e8),
        make_trip(tip_amount=float("inf"), passenger_count=2**31),
    ]
    strict_loader, lenient_loader = (
        MonthlyLoader(warehouse, zones, quarantine) for quarantine in (False, True)
    )
    with pytest.raises(PySparkException):
        strict_loader.load(write_file(path, valid_trips + invalid_trips))

    lenient_loader.load(str(path))
    invalid_columns = sorted(
        column(lenient_loader.set_aside(january).read(), "fatal_columns")
    )
    assert invalid_columns == [["fare_amount"], ["tip_amount", "passenger_count"]]
    assert collect_sorted_tuples(lenient_loader.summary()) == [
        (january, 4, 2, 0, Decimal(25))
    ]

    strict_loader.load(write_file(path, [*valid_trips, make_trip(seconds=90)]))
    assert (
        strict_loader.set_aside(january).read().isEmpty()
        and warehouse.fact.read().count() == 3
    )


def test_rejects_filename_without_valid_month(warehouse, zones, tmp_path):
    with pytest.raises(ValueError, match="needs a month"):
        MonthlyLoader(warehouse, zones).load(
            write_file(tmp_path / "t_2026-13.parquet", [make_trip()])
        )
