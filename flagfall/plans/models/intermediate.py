"""Business logic between staging and the fact table: filtering, zone enrichment and metrics."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of
from flagfall.functions.numbers import per_hour, percent_of
from flagfall.functions.wallclock import seconds_between
from flagfall.operators.joins import flag_orphans, join_roles, build_key_set
from flagfall.plans.models.rules import STAGED_RULES, TripRules

ZONE_ROLES = ("pickup", "dropoff")


def plausible_trips(staged: DataFrame) -> DataFrame:
    """Return the staged trips that pass every plausibility rule. A null result does not pass."""
    return staged.filter(_is_plausible())


def with_plausible_flag(staged: DataFrame) -> DataFrame:
    """Add `is_plausible`, which is true for the rows that `plausible_trips` keeps."""
    return staged.withColumn("is_plausible", _is_plausible())


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone attributes, which are null for locations missing from `zones`."""
    return join_roles(trips, zones, "location_id", ZONE_ROLES)


def with_unlisted_flag(
    trips: DataFrame, zones: DataFrame, rules: TripRules
) -> DataFrame:
    """Add `has_unlisted_location`, true if either location id is non-null but not in `zones`."""
    flag_keys = {
        "_origin_unlisted": rules.origin,
        "_destination_unlisted": rules.destination,
    }
    flagged = flag_orphans(trips, build_key_set(zones.select("location_id")), flag_keys)
    return flagged.withColumn(
        "has_unlisted_location", any_of(map(F.col, flag_keys))
    ).drop(*flag_keys)


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add duration, speed and tip percentage to plausible trips. Speed is not capped."""
    return trips.select("*", *_metrics())


@cache
def _is_plausible() -> Column:
    return ~STAGED_RULES.implausible()


@cache
def _metrics() -> tuple[Column, ...]:
    seconds = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (
        (seconds / 60).alias("trip_duration_minutes"),
        per_hour(F.col("trip_distance_miles"), seconds).alias("average_speed_mph"),
        percent_of(F.col("tip_amount"), F.col("fare_amount")).alias("tip_percentage"),
    )
