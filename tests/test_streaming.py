"""Test streaming with late, duplicate and out-of-order records, and recovery from pre-commit failures."""

from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from flagfall.sources.layouts import DELIVERY_TYPES, RAW_TRIP_TYPES
from flagfall.streaming import records, totals
from flagfall.streaming.feeds import read_delivery_stream, read_trip_stream
from tests.rows import (
    column,
    make_delivery,
    make_trip,
    trips,
    collect_sorted_tuples,
    write_file,
)


class LandingDirectory:
    """Input directory for a streaming file source."""

    def __init__(self, folder: Path, types):
        self.pattern = f"{folder}/*.parquet"
        self._paths = (folder / f"{number}.parquet" for number in count())
        self._types = types

    def add(self, *rows):
        write_file(next(self._paths), rows, self._types)


@pytest.fixture
def trip_files(tmp_path):
    return LandingDirectory(tmp_path / "trips", RAW_TRIP_TYPES)


@pytest.fixture
def delivery_files(tmp_path):
    return LandingDirectory(tmp_path / "deliveries", DELIVERY_TYPES)


def run_and_replay_last_batch(start_query, warehouse):
    """Run the query, delete its last checkpoint commit, and restart it to replay that batch."""
    start_query().awaitTermination()
    commits = Path(warehouse.folder).glob("*/_checkpoint/commits/[0-9]*")
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    start_query().awaitTermination()


def test_ingest_fact_loads_each_file_exactly_once(spark, warehouse, zones, trip_files):
    trip_files.add(make_trip(), make_trip(), make_trip(seconds=0))
    trip_files.add(make_trip("2020-01-01 10:00"))
    trip_stream = read_trip_stream(spark, trip_files.pattern, files_per_batch=1)
    run_and_replay_last_batch(
        lambda: records.ingest_fact(trip_stream, zones, warehouse), warehouse
    )
    assert warehouse.fact.read().count() == 3


def test_trips_are_deduplicated_within_and_across_streams(
    spark, warehouse, trip_files, delivery_files
):
    def start_query():
        delivery_stream = read_delivery_stream(spark, delivery_files.pattern)
        return records.store_distinct_trips(trip_stream, delivery_stream, warehouse)

    trip_stream = read_trip_stream(spark, trip_files.pattern)
    null_pickup_trip = make_trip(tpep_pickup_datetime=None)
    trip_files.add(
        make_trip(), make_trip(), null_pickup_trip, make_trip("2031-01-01 10:00")
    )
    start_query().awaitTermination()
    late_trips = [
        make_trip(passenger_count=4),
        null_pickup_trip,
        make_trip("2010-01-01 10:00"),
    ]
    delivery_files.add(
        *(
            make_delivery(n, "2026-09-01 00:00", record)
            for n, record in enumerate(late_trips)
        )
    )
    run_and_replay_last_batch(start_query, warehouse)
    trip_ids = column(warehouse.table(records.DISTINCT_TRIPS).read(), "trip_id")
    assert len(trip_ids) == len(set(trip_ids)) == 4


def test_upsert_ignores_stale_out_of_order_delivery(spark, warehouse, delivery_files):
    def start_query():
        return records.upsert_latest_records(
            read_delivery_stream(spark, delivery_files.pattern), warehouse
        )

    delivery_files.add(
        make_delivery(1, "2026-02-02 00:00", make_trip(passenger_count=None))
    )
    start_query().awaitTermination()
    delivery_files.add(
        make_delivery(2, "2026-02-01 00:00", make_trip(passenger_count=3))
    )
    run_and_replay_last_batch(start_query, warehouse)
    stored_df = warehouse.table(records.LATEST_RECORDS).read()
    assert collect_sorted_tuples(
        stored_df.select("delivery_id", "passenger_count")
    ) == [(1, None)]


@pytest.mark.parametrize("name", [records.DISTINCT_TRIPS, records.LATEST_RECORDS])
def test_delivery_does_not_read_or_rewrite_other_date_partitions(
    spark, warehouse, trip_files, delivery_files, name
):
    def ingest_and_list_files(*rows):
        delivery_files.add(
            *(make_delivery(n, "2026-02-01", record) for n, record in enumerate(rows))
        )
        delivery_stream = read_delivery_stream(spark, delivery_files.pattern)
        if name == records.LATEST_RECORDS:
            records.upsert_latest_records(delivery_stream, warehouse).awaitTermination()
        else:
            trip_stream = read_trip_stream(spark, trip_files.pattern)
            records.store_distinct_trips(
                trip_stream, delivery_stream, warehouse
            ).awaitTermination()
        return set(warehouse.table(name).read().inputFiles())

    (other_day_file,) = (
        file
        for file in ingest_and_list_files(make_trip(), make_trip("2026-01-06"))
        if "-01-06/" in file
    )
    # Corrupt the file so that any batch reading this partition fails.
    Path(other_day_file.removeprefix("file://")).write_bytes(b"not Parquet")
    assert other_day_file in ingest_and_list_files(make_trip(vendorid=1))


def test_future_event_time_does_not_drop_subsequent_records_as_late(
    spark, warehouse, zones, trip_files
):
    def start_query():
        return totals.count_hourly_demand(
            read_trip_stream(spark, trip_files.pattern), zones, warehouse
        )

    trip_files.add(make_trip(), make_trip("2031-01-01 10:15", pulocationid=None))
    start_query().awaitTermination()
    trip_files.add(*trips(2))
    run_and_replay_last_batch(start_query, warehouse)
    assert collect_sorted_tuples(warehouse.table(totals.HOURLY_DEMAND).read()) == [
        (1, datetime(2026, 1, 5, 8), "Manhattan", 3, Decimal("37.50")),
        (None, datetime(2031, 1, 1, 10), None, 1, Decimal("12.50")),
    ]


def test_late_pickup_merges_two_sessions(spark, warehouse, trip_files):
    def start_query():
        return totals.track_pickup_sessions(
            read_trip_stream(spark, trip_files.pattern), warehouse
        )

    trip_files.add(make_trip("2026-01-31 23:40"), make_trip("2026-02-01 00:40"))
    start_query().awaitTermination()
    assert column(totals.read_pickup_sessions(warehouse), "trips") == [1, 1]
    trip_files.add(make_trip("2026-02-01 00:10"))
    start_query().awaitTermination()
    assert column(totals.read_pickup_sessions(warehouse), "trips") == [3]


def test_quality_warning_clears_when_invalid_rate_drops_to_threshold(
    spark, warehouse, zones, trip_files
):
    def ingest_and_get_warnings(*rows):
        trip_files.add(*rows)
        trip_stream = read_trip_stream(spark, trip_files.pattern)
        totals.monitor_quality(trip_stream, zones, warehouse).awaitTermination()
        return column(warehouse.table(totals.FEED_QUALITY).read(), "is_warning")

    assert ingest_and_get_warnings(make_trip(seconds=0), *trips(8)) == [True]
    assert ingest_and_get_warnings(make_trip()) == [False]


def test_state_partitions_are_limited_without_changing_shared_session(
    spark, configure, warehouse, trip_files, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2000")
    trip_files.add(make_trip())
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *_: pytest.fail("the shared session was changed")
        )
        query = totals.track_pickup_sessions(
            read_trip_stream(spark, trip_files.pattern), warehouse
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8
