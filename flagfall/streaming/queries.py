"""Queries that replay a dataset folder through a streaming job and return the final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.wallclock import month_start
from flagfall.plans.models import inputs
from flagfall.sources.dataset import REDELIVERIES, read_table
from flagfall.sources.monthly import FILE_MONTH
from flagfall.streaming import records, totals
from flagfall.streaming.feeds import read_delivery_stream, read_trip_stream
from flagfall.streaming.replay import replay


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table incrementally as files land."""
    warehouse = inputs.create_scratch_warehouse(spark)
    zones = inputs.zones(spark, data_dir)
    replay(
        lambda trip_glob: records.ingest_fact(
            read_trip_stream(spark, trip_glob), zones, warehouse
        ),
        inputs.read_raw_trips(spark, data_dir),
    )
    return warehouse.fact.read()


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across monthly files and redeliveries, however late duplicates arrive."""
    warehouse = inputs.create_scratch_warehouse(spark)
    replay(
        lambda trip_glob, delivery_glob: records.store_distinct_trips(
            read_trip_stream(spark, trip_glob),
            read_delivery_stream(spark, delivery_glob),
            warehouse,
        ),
        inputs.read_raw_trips(spark, data_dir),
        _deliveries_as_received(spark, data_dir),
    )
    return warehouse.table(records.DISTINCT_TRIPS).read()


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each redelivered trip."""
    warehouse = inputs.create_scratch_warehouse(spark)
    replay(
        lambda delivery_glob: records.upsert_latest_records(
            read_delivery_stream(spark, delivery_glob), warehouse
        ),
        _deliveries_as_received(spark, data_dir),
    )
    return warehouse.table(records.LATEST_RECORDS).read()


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and revenue per location and event-time hour, including late records."""
    warehouse = inputs.create_scratch_warehouse(spark)
    zones = inputs.zones(spark, data_dir)
    replay(
        lambda trip_glob: totals.count_hourly_demand(
            read_trip_stream(spark, trip_glob), zones, warehouse
        ),
        inputs.read_raw_trips(spark, data_dir),
    )
    return warehouse.table(totals.HOURLY_DEMAND).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per vendor and day, flagging high rates of impossible trips."""
    warehouse = inputs.create_scratch_warehouse(spark)
    zones = inputs.zones(spark, data_dir)
    replay(
        lambda trip_glob: totals.monitor_quality(
            read_trip_stream(spark, trip_glob), zones, warehouse
        ),
        inputs.read_raw_trips(spark, data_dir),
    )
    return warehouse.table(totals.FEED_QUALITY).read()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's pickup sessions, separated by gaps of inactivity."""
    warehouse = inputs.create_scratch_warehouse(spark)
    replay(
        lambda trip_glob: totals.track_pickup_sessions(
            read_trip_stream(spark, trip_glob), warehouse
        ),
        inputs.read_raw_trips(spark, data_dir),
    )
    return totals.read_pickup_sessions(warehouse)


def _deliveries_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = read_table(spark, data_dir, REDELIVERIES)
    return deliveries.withColumn(FILE_MONTH, month_start(F.col("received_at")))
