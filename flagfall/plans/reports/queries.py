"""Entry points that run each report on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.models.inputs import fact, fact_without_zones, zones
from flagfall.plans.reports import revenue, routes, traffic, zone_activity


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue by charge type, with a month-to-date total."""
    return revenue.daily_revenue(fact_without_zones(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of trips and revenue by month, pickup borough and payment type."""
    return revenue.revenue_subtotals(fact(spark, data_dir))


def tipping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip statistics for card payments by pickup borough and rate code."""
    return revenue.tipping_profile(fact(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips, revenue and fees between each airport and each borough."""
    return revenue.airport_traffic(fact(spark, data_dir))


def zone_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix, with exact quantiles of distance and duration."""
    return routes.zone_pair_matrix(fact_without_zones(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each pickup month and borough."""
    return routes.top_routes(fact(spark, data_dir))


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics and rank for every zone, including zones with no trips."""
    return zone_activity.zone_scorecard(
        fact_without_zones(spark, data_dir), zones(spark, data_dir)
    )


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickups per zone, with the week-over-week change."""
    trips = fact_without_zones(spark, data_dir)
    return zone_activity.zone_daily_trend(trips, zones(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow (arrivals minus departures) per zone."""
    return zone_activity.zone_hourly_net_flow(fact_without_zones(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and speeds by pickup borough, weekday and hour."""
    return traffic.hour_of_week_profile(fact(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time of the peak."""
    return traffic.trips_in_progress(fact_without_zones(spark, data_dir))
