"""Forecasting and clustering of taxi demand by zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.wallclock import (
    HOURS_PER_WEEK,
    add_hours,
    hour_of_day_type,
    seconds_between,
    timestamp_literal,
    within_dates,
)
from flagfall.operators.clustering import k_means
from flagfall.plans.models.dictionary import COVERAGE_START

FORECAST_START = date(2026, 5, 25)
MIN_PROFILE_PICKUPS = 20

# Smoothing priors: a zone's own seasonality outweighs the baseline above this many expected pickups.
_DAILY_PRIOR = 8.0
_WEEKLY_PRIOR = 200.0


def forecast_week(
    fact: DataFrame,
    zones: DataFrame,
    start: date = FORECAST_START,
    history_start: date = COVERAGE_START,
) -> DataFrame:
    """Return each zone's actual and predicted hourly pickups for the week beginning at `start`.

    Predictions use only trips before `start`. The baseline is the zone's share of citywide demand
    in that hour of the week. It is then adjusted by the zone's daily and weekly seasonality factors,
    each shrunk towards 1 when the zone has few trips.
    """
    history_hours = (start - history_start).days * 24
    if history_hours < HOURS_PER_WEEK:
        raise ValueError("a forecast needs at least a week of history")

    pickup = F.col("pickup_datetime")
    hour = F.col("hour")
    hour_offset = F.floor(seconds_between(timestamp_literal(start), pickup) / 3600)
    counts = (
        fact.filter(within_dates(pickup, history_start, start + timedelta(days=6)))
        .withColumnRenamed("pickup_location_id", "location_id")
        .groupBy(
            "location_id", F.pmod(hour_offset, HOURS_PER_WEEK).cast("int").alias("hour")
        )
        .agg(
            F.count_if(pickup < timestamp_literal(start)).alias("seen"),
            F.count_if(pickup >= timestamp_literal(start)).alias("actual_pickups"),
        )
    )
    week_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias(
        "hour"
    )
    grid = (
        zones.select("location_id", week_hours)
        .join(counts, ["location_id", "hour"], "left")
        .fillna(0)
        .withColumn("hour_start", add_hours(timestamp_literal(start), hour))
        .withColumn("city", F.sum("seen").over(Window.partitionBy("hour")))
    )

    zone_window = Window.partitionBy("location_id")
    zone_share = F.sum("seen").over(zone_window) / F.greatest(
        F.sum("city").over(zone_window), F.lit(1)
    )
    hour_window = Window.partitionBy(
        "location_id", hour_of_day_type(F.col("hour_start"))
    )
    daily_factor = _smoothed_ratio(
        F.sum("seen").over(hour_window), F.sum("fit").over(hour_window), _DAILY_PRIOR
    )
    weekly_factor = _smoothed_ratio(F.col("seen"), F.col("fit"), _WEEKLY_PRIOR)
    history_weeks = F.floor((history_hours + hour) / HOURS_PER_WEEK)
    return (
        grid.withColumn("fit", F.col("city") * zone_share)
        .withColumn("fit", F.col("fit") * daily_factor)
        .withColumn("predicted_pickups", F.col("fit") * weekly_factor / history_weeks)
        .select("location_id", "hour_start", "actual_pickups", "predicted_pickups")
    )


def _smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    """Return the ratio of observed to expected pickups, shrunk towards 1 when both are small."""
    return (observed + prior) / (expected + prior)


def cluster_rhythms(
    fact: DataFrame, clusters: int = 4, min_pickups: int = MIN_PROFILE_PICKUPS
) -> DataFrame:
    """Cluster known zones by their hour-of-day pickup distribution."""
    hourly = (
        fact.filter("pickup_is_known_zone")
        .withColumnRenamed("pickup_location_id", "location_id")
        .groupBy("location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
    )
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("pickups"),
    )
    profiles = (
        hourly.groupBy("location_id")
        .agg(F.sum("count").alias("pickups"), by_hour.alias("by_hour"))
        .filter(F.col("pickups") >= min_pickups)
        .select("location_id", "pickups", shares.alias("shares"))
    )
    peak_hour = (F.array_position("shares", F.array_max("shares")) - 1).cast("int")
    return k_means(
        profiles, "location_id", "shares", trust="pickups", k=clusters
    ).select(
        "location_id",
        "pickups",
        peak_hour.alias("peak_hour"),
        "cluster_id",
        "centre_distance",
    )
