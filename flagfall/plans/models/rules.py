"""Validation rules for trip records, shared across jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.logic import any_null
from flagfall.functions.wallclock import timestamp_literal
from flagfall.plans.models.dictionary import (
    EARLIEST_RECORD_DATE,
    MAX_PLAUSIBLE_MPH,
    MAX_ORDINARY_MINUTES,
)


@dataclass(frozen=True)
class TripRules:
    """Trip validation predicates, parameterized by raw or staged column names.

    A comparison with null evaluates to null, so the row is excluded from both filters and counts.
    """

    vendor: str
    pickup: str
    dropoff: str
    origin: str
    destination: str
    distance: str
    total: str

    def reversed_times(self) -> Column:
        return F.col(self.dropoff) <= F.col(self.pickup)

    def negative_total(self) -> Column:
        return F.col(self.total) < 0

    def zero_distance(self) -> Column:
        return F.col(self.distance) == 0

    def no_distance(self) -> Column:
        return F.col(self.distance) <= 0

    def picked_up_before(self, cutoff_date: date) -> Column:
        return F.col(self.pickup) < timestamp_literal(cutoff_date)

    def before_records(self) -> Column:
        return self.picked_up_before(EARLIEST_RECORD_DATE)

    def null_key(self) -> Column:
        """Match rows with a null in any required key column."""
        return any_null(
            [self.vendor, self.pickup, self.dropoff, self.origin, self.destination]
        )

    def impossible(self) -> Column:
        """Match rows that trigger a staging warning.

        A non-positive distance makes a trip unusable but does not trigger the warning.
        """
        return self.reversed_times() | self.negative_total() | self.before_records()

    def implausible(self) -> Column:
        """Match rows excluded from the fact table. Rows where this is null are also excluded."""
        return self.impossible() | self.no_distance()

    def rejection_reasons(self) -> dict[str, Column]:
        """Map each fact table rejection reason to its predicate. Accepted rows match none."""
        return {
            "missing_value": any_null(
                [self.pickup, self.dropoff, self.total, self.distance]
            ),
            "reversed_times": self.reversed_times(),
            "negative_total": self.negative_total(),
            "no_distance": self.no_distance(),
            "before_2009": self.before_records(),
        }


RAW_RULES = TripRules(
    vendor="vendorid",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    origin="pulocationid",
    destination="dolocationid",
    distance="trip_distance",
    total="total_amount",
)
STAGED_RULES = TripRules(
    vendor="vendor_id",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    origin="pickup_location_id",
    destination="dropoff_location_id",
    distance="trip_distance_miles",
    total="total_amount",
)


def is_too_fast() -> Column:
    """Match fact rows with an implausibly high average speed."""
    return F.col("average_speed_mph") > MAX_PLAUSIBLE_MPH


def is_ordinary_ride() -> Column:
    """Match fact rows whose speed and duration are within the outlier thresholds."""
    return ~is_too_fast() & (F.col("trip_duration_minutes") <= MAX_ORDINARY_MINUTES)


def is_between_known_zones() -> Column:
    """Match fact rows whose pickup and dropoff are both in known zones."""
    return F.col("pickup_is_known_zone") & F.col("dropoff_is_known_zone")
