"""Traffic speed and volume reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.quantiles import exact_quantiles
from flagfall.operators.timelines import daily_peak_overlap
from flagfall.plans.models.rules import is_too_fast


def hour_of_week_profile(fact: DataFrame) -> DataFrame:
    """Compute trip counts and speeds by pickup borough, weekday (1 is Monday) and hour.

    Speed outliers are included in trip counts but excluded from both speed metrics.
    """

    def null_if_too_fast(name: str) -> Column:
        return F.when(~is_too_fast(), F.col(name))

    trips = fact.withColumns(
        {
            "weekday": F.weekday("pickup_datetime") + 1,
            "hour_of_day": F.hour("pickup_datetime"),
            "speed": null_if_too_fast("average_speed_mph"),
            "miles": null_if_too_fast("trip_distance_miles"),
            "minutes": null_if_too_fast("trip_duration_minutes"),
        }
    )
    return exact_quantiles(
        trips,
        ["pickup_borough", "weekday", "hour_of_day"],
        {"median_speed_mph": ("speed", 0.5)},
        aggregates={
            "trips": F.count("*"),
            "too_fast_trips": F.count_if(is_too_fast()),
            "fleet_speed_mph": F.sum("miles") / F.sum("minutes") * 60,
        },
    )


def trips_in_progress(fact: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per date, a lower bound on the number of active cabs."""
    peaks = daily_peak_overlap(fact, "pickup_datetime", "dropoff_datetime")
    return peaks.toDF("pickup_date", "trips_started", "peak_trips", "peak_at")
