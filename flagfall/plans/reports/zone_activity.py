"""Zone-level activity reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import sum_money
from flagfall.functions.wallclock import hour_start, within_dates
from flagfall.operators.reshape import alias_columns, stack_rows
from flagfall.operators.timelines import fill_dates
from flagfall.plans.models.dictionary import COVERAGE_END, COVERAGE_START
from flagfall.plans.models.marts import ROUTE_KEY, trips_and_revenue

_DAYS_PER_WEEK = 7


def zone_scorecard(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's pickups, dropoffs, destinations, revenue and rank within its borough."""
    routes = fact.groupBy(*ROUTE_KEY).agg(*alias_columns(trips_and_revenue()))
    endpoints = stack_rows(
        routes,
        {"location_id": F.col("pickup_location_id"), "is_pickup": F.lit(True)},
        {"location_id": F.col("dropoff_location_id"), "is_pickup": F.lit(False)},
        keep=routes.columns,
    )
    is_pickup = F.col("is_pickup")
    activity = endpoints.groupBy("location_id").agg(
        F.sum(F.when(is_pickup, F.col("trips"))).alias("pickups"),
        F.sum(F.when(~is_pickup, F.col("trips"))).alias("dropoffs"),
        F.count(F.when(is_pickup, F.col("dropoff_location_id"))).alias("destinations"),
        sum_money(F.when(is_pickup, F.col("revenue"))).alias("revenue"),
    )
    rank_window = Window.partitionBy("borough").orderBy(F.desc("pickups"))
    return (
        zones.select("location_id", "borough", "zone_name")
        .join(activity, "location_id", "left")
        .fillna(0)
        .withColumn("rank_in_borough", F.rank().over(rank_window))
    )


def zone_daily_trend(
    fact: DataFrame,
    zones: DataFrame,
    first: date = COVERAGE_START,
    last: date = COVERAGE_END,
) -> DataFrame:
    """Compute gap-filled daily pickups and revenue per zone.

    Includes the 7-day rolling mean and week-over-week change of pickups.
    """
    pickup = F.col("pickup_datetime")
    daily_totals = (
        fact.filter(within_dates(pickup, first, last))
        .withColumnRenamed("pickup_location_id", "location_id")
        .groupBy("location_id", pickup.cast("date").alias("pickup_date"))
        .agg(F.count("*").alias("pickups"), sum_money("total_amount").alias("revenue"))
    )
    zone_window = Window.partitionBy("location_id").orderBy("pickup_date")
    rolling_window = zone_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
    has_full_week = F.count("*").over(rolling_window) == _DAYS_PER_WEEK
    return (
        fill_dates(
            daily_totals, zones.select("location_id"), "pickup_date", first, last
        )
        .withColumn(
            "mean_7_days", F.when(has_full_week, F.avg("pickups").over(rolling_window))
        )
        .withColumn(
            "change_on_week",
            F.col("pickups") - F.lag("pickups", _DAYS_PER_WEEK).over(zone_window),
        )
    )


def zone_hourly_net_flow(fact: DataFrame) -> DataFrame:
    """Compute hourly departures, arrivals and cumulative net flow since midnight per location."""

    def project_endpoint(endpoint: str) -> dict[str, Column]:
        return {
            "location_id": F.col(f"{endpoint}_location_id"),
            "time": F.col(f"{endpoint}_datetime"),
            "is_arrival": F.lit(endpoint == "dropoff"),
        }

    day_window = Window.partitionBy("location_id", F.col("hour_start").cast("date"))
    return (
        stack_rows(fact, project_endpoint("pickup"), project_endpoint("dropoff"))
        .filter(F.isnotnull("location_id"))
        .groupBy("location_id", hour_start(F.col("time")).alias("hour_start"))
        .agg(
            F.count_if(~F.col("is_arrival")).alias("departures"),
            F.count_if("is_arrival").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn(
            "day_balance", F.sum("net_flow").over(day_window.orderBy("hour_start"))
        )
    )
