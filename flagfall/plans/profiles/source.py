"""Exact source profiles, computed over all rows using raw, unrounded values."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import all_of
from flagfall.functions.numbers import percent_share
from flagfall.functions.wallclock import minutes_between
from flagfall.operators import profiling
from flagfall.operators.profiling import CodedColumn
from flagfall.operators.quantiles import exact_quantiles
from flagfall.plans.models.dictionary import (
    COVERAGE_END_EXCLUSIVE,
    FLAGS,
    PASSENGER_COUNTS,
    PAYMENT_NOT_REPORTED,
    PAYMENT_TYPES,
    RATE_CODES,
    VENDORS,
)
from flagfall.plans.models.rules import RAW_RULES
from flagfall.plans.models.staging import with_trip_id
from flagfall.sources.layouts import NATURAL_KEY, OPTIONAL_RAW_COLUMNS, RAW_COLUMNS
from flagfall.sources.monthly import FILE_MONTH

# Columns covered by the categorical and null profiles, keyed by the name used in the reports.
CODED_COLUMNS = {
    "vendor_id": CodedColumn("vendorid", VENDORS),
    "rate_code_id": CodedColumn("ratecodeid", RATE_CODES),
    "payment_type_id": CodedColumn("payment_type", PAYMENT_TYPES),
    "passenger_count": CodedColumn("passenger_count", PASSENGER_COUNTS),
    "store_and_fwd": CodedColumn("store_and_fwd_flag", FLAGS),
}
OPTIONAL_COLUMNS = {
    "passenger_count": "passenger_count",
    "rate_code_id": "ratecodeid",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "congestion_surcharge": "congestion_surcharge",
    "airport_fee": "airport_fee",
    "cbd_congestion_fee": "cbd_congestion_fee",
    "payment_type": "payment_type",
}


def raw_duration_minutes() -> Column:
    """Return raw trip duration as minute boundaries crossed; negative for reversed timestamps."""
    return minutes_between(F.col(RAW_RULES.pickup), F.col(RAW_RULES.dropoff))


def grain(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct natural key count and pickup time range."""
    pickup_range = {
        "earliest_pickup": F.min(RAW_RULES.pickup),
        "latest_pickup": F.max(RAW_RULES.pickup),
    }
    profile = profiling.profile_key(raw, NATURAL_KEY, pickup_range)
    return profile.withColumnRenamed("distinct_keys", "distinct_natural_keys")


def candidate_keys(raw: DataFrame) -> DataFrame:
    """Compare the uniqueness of the natural key, its six-column subsets and the trip ID."""

    def leave_one_out_keys(*omitted: str) -> dict[str, list[str]]:
        return {
            f"without_{name}": [c for c in NATURAL_KEY if c != name] for name in omitted
        }

    # Keys in a group share a timestamp, a location and a measure, which avoids shuffle skew.
    return profiling.compare_keys(
        with_trip_id(raw),
        leave_one_out_keys(
            RAW_RULES.vendor, RAW_RULES.dropoff, RAW_RULES.destination, RAW_RULES.total
        ),
        leave_one_out_keys(RAW_RULES.pickup, RAW_RULES.origin, RAW_RULES.distance)
        | {"natural_key": NATURAL_KEY},
        {"trip_id": ["trip_id"]},
    )


def categorical_codes(raw: DataFrame) -> DataFrame:
    """Count trips per categorical code and flag whether the data dictionary defines it."""
    return profiling.profile_codes(raw, CODED_COLUMNS).withColumnRenamed(
        "rows", "trips"
    )


def code_drift(raw: DataFrame) -> DataFrame:
    """Report new codes, missing codes and frequency shifts per monthly file vs. earlier files."""
    columns = [coded.column for coded in CODED_COLUMNS.values()]
    drift = profiling.profile_code_drift(raw, FILE_MONTH, columns)
    return drift.withColumnRenamed("previous_period", "previous_month")


def null_structure(raw: DataFrame) -> DataFrame:
    """Count nulls in each optional column and flag columns with equal counts."""
    return profiling.profile_nulls(raw, OPTIONAL_COLUMNS)


def null_patterns(raw: DataFrame) -> DataFrame:
    """Profile co-occurring nulls per vendor, to distinguish systematic from random missing data."""
    counts = {
        "trips": F.count("*"),
        "payment_zero_trips": F.count_if(F.col("payment_type") == PAYMENT_NOT_REPORTED),
    }
    vendor_trips = F.sum("trips").over(Window.partitionBy(RAW_RULES.vendor))
    null_columns = F.split("null_columns", ",")
    all_optional_null = all_of(
        F.array_contains(null_columns, name) for name in OPTIONAL_RAW_COLUMNS
    )
    return (
        profiling.profile_null_patterns(raw, [RAW_RULES.vendor], RAW_COLUMNS, counts)
        .withColumn("pct_of_vendor", percent_share(F.col("trips"), vendor_trips))
        .withColumn("lacks_optional_block", all_optional_null)
    )


def columns_by_file(raw: DataFrame) -> DataFrame:
    """Profile nulls, distinct values, range and mean of each raw column per monthly file."""
    return profiling.profile_columns(raw, [FILE_MONTH], RAW_COLUMNS)


def ranges_and_anomalies(
    raw: DataFrame, after_coverage: date = COVERAGE_END_EXCLUSIVE
) -> DataFrame:
    """Return one row of anomaly counts and the min, max and median fare, distance and duration.

    The min and max expose invalid values; the median shows whether they are more than outliers.
    """
    measures = {
        "fare": "fare_amount",
        "distance": RAW_RULES.distance,
        "minutes": "minutes",
    }
    anomalies = {
        "reversed_timestamps": RAW_RULES.reversed_times(),
        "negative_totals": RAW_RULES.negative_total(),
        "zero_distance": RAW_RULES.zero_distance(),
        "pre_2009_pickups": RAW_RULES.before_records(),
        "post_coverage_pickups": ~RAW_RULES.picked_up_before(after_coverage),
        "reversed_and_negative": RAW_RULES.reversed_times()
        & RAW_RULES.negative_total(),
        "total_implausible": RAW_RULES.impossible(),
    }
    aggregates = {name: F.count_if(condition) for name, condition in anomalies.items()}
    for name, column in measures.items():
        aggregates |= {f"min_{name}": F.min(column), f"max_{name}": F.max(column)}
    medians = {f"median_{name}": (column, 0.5) for name, column in measures.items()}

    trips = raw.withColumn("minutes", raw_duration_minutes())
    profile = exact_quantiles(trips, [], medians, aggregates, repetitive=True)
    range_columns = [
        f"{statistic}_{name}"
        for name in measures
        for statistic in ("min", "max", "median")
    ]
    return profile.select(*range_columns, *anomalies)
