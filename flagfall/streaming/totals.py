"""Streaming aggregations. Each micro-batch upserts the aggregate rows that it updated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.wallclock import hour_start
from flagfall.operators.joins import join_roles
from flagfall.operators.reshape import alias_columns
from flagfall.operators.timelines import aggregate_session_buckets, sessionize_buckets
from flagfall.plans.models.intermediate import plausible_trips, with_unlisted_flag
from flagfall.plans.models.marts import Warehouse, trips_and_revenue
from flagfall.plans.models.rules import STAGED_RULES
from flagfall.plans.models.staging import stage_trips
from flagfall.sources.stored import by_month_of
from flagfall.streaming.sinks import store_aggregate

HOURLY_DEMAND = "hourly_zone_demand"
FEED_QUALITY = "feed_quality"
PICKUP_BUCKETS = "pickup_slots"

WARNING_SHARE = 0.1
SESSION_GAP = timedelta(minutes=30)


def count_hourly_demand(
    trips: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate hourly pickups and revenue per location. Late records update their event-time hour.

    Boroughs are joined after aggregating, so a new zone lookup version does not split the totals.
    """
    key = ["pickup_location_id", "hour_start"]
    totals = (
        plausible_trips(stage_trips(trips))
        .withColumn("hour_start", hour_start(F.col("pickup_datetime")))
        .groupBy(*key)
        .agg(*alias_columns(trips_and_revenue()))
    )
    enriched_df = join_roles(
        totals, zones.select("location_id", "borough"), "location_id", ["pickup"]
    )
    demand = enriched_df.select(*key, "pickup_borough", "trips", "revenue")
    table = warehouse.table(HOURLY_DEMAND, by_month_of("hour_start"))
    return store_aggregate(demand, table, key, trigger_interval)


def monitor_quality(
    trips: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    warning_share: float = WARNING_SHARE,
) -> StreamingQuery:
    """Count data quality rule violations per vendor and pickup date.

    `is_warning` is set when the fraction of impossible trips exceeds `warning_share`.
    """
    key = ["vendor_id", "pickup_date"]
    counts = (
        with_unlisted_flag(stage_trips(trips), zones, STAGED_RULES)
        .withColumn("pickup_date", F.col("pickup_datetime").cast("date"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("records"),
            F.count_if(STAGED_RULES.null_key()).alias("null_keys"),
            F.count_if("has_unlisted_location").alias("unlisted_locations"),
            F.count_if(STAGED_RULES.no_distance()).alias("no_distance"),
            F.count_if(STAGED_RULES.impossible()).alias("impossible"),
        )
        .withColumn(
            "is_warning", F.col("impossible") / F.col("records") > warning_share
        )
    )
    return store_aggregate(counts, warehouse.table(FEED_QUALITY), key, trigger_interval)


def track_pickup_sessions(
    trips: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate each location's pickups into 30-minute buckets for `read_pickup_sessions`.

    A session window would send all of a busy location's trips to one task. Buckets are partially
    aggregated before the shuffle, and a late record that merges two sessions updates only one bucket.
    """
    pickups = plausible_trips(stage_trips(trips)).filter(
        F.isnotnull("pickup_location_id")
    )
    buckets = aggregate_session_buckets(
        pickups,
        "pickup_location_id",
        "pickup_datetime",
        SESSION_GAP,
        trips_and_revenue(),
    )
    table = warehouse.table(PICKUP_BUCKETS, by_month_of("first"))
    return store_aggregate(
        buckets, table, ["pickup_location_id", "slot"], trigger_interval
    )


def read_pickup_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each location's pickup sessions to date, including any that are still open."""
    buckets = warehouse.table(PICKUP_BUCKETS).read()
    sessions = sessionize_buckets(buckets, "pickup_location_id", SESSION_GAP)
    return sessions.withColumnsRenamed({"first": "first_pickup", "last": "last_pickup"})
