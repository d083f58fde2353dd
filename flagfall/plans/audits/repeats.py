"""Audits of duplicate trips in the raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.functions.logic import first_matching_rule
from flagfall.functions.numbers import sum_money
from flagfall.functions.wallclock import month_start
from flagfall.operators.reshape import union_by_name
from flagfall.plans.models.intermediate import plausible_trips
from flagfall.plans.models.marts import RIDE_KEY
from flagfall.plans.models.staging import stage_trips, with_trip_id
from flagfall.sources.layouts import NATURAL_KEY, RAW_COLUMNS
from flagfall.sources.monthly import FILE_MONTH


def repeat_causes(raw: DataFrame) -> DataFrame:
    """Count duplicate trip ids by the first file they appear in and their most severe `cause`.

    In order of severity: 'different_keys' (an id collision caused by nulls), 'different_details',
    then the harmless 'copy_in_other_file' and 'copy_in_same_file'.
    """

    def has_multiple_values(*columns: str) -> Column:
        row_hash = fingerprint(*map(F.col, columns))
        return F.min(row_hash) != F.max(row_hash)

    causes = {
        "different_keys": has_multiple_values(*NATURAL_KEY),
        "different_details": has_multiple_values(*RAW_COLUMNS),
        "copy_in_other_file": has_multiple_values(FILE_MONTH),
    }
    per_id = (
        with_trip_id(raw)
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(FILE_MONTH).alias("first_file_month"),
            first_matching_rule(causes, default="copy_in_same_file").alias("cause"),
        )
    )
    return (
        per_id.filter(F.col("rows") > 1)
        .groupBy("first_file_month", "cause")
        .agg(
            F.count("*").alias("trip_ids"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.max("rows").alias("largest_group"),
        )
    )


def double_counted_rides(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report plausible rides with multiple totals and their overstated revenue, by vendor and month.

    Adding a tip changes the total and therefore the trip id, so a merge keeps both records. Records
    are treated as one ride if the rest of their natural key matches, and the highest total is
    assumed to be correct.
    """
    records = union_by_name(
        [plausible_trips(stage_trips(df)) for df in (raw, deliveries)]
    )
    rides = records.groupBy(*RIDE_KEY).agg(
        F.count_distinct("total_amount").alias("totals"),
        (F.sum_distinct("total_amount") - F.max("total_amount")).alias("excess"),
    )
    return (
        rides.filter(F.col("totals") > 1)
        .groupBy(
            "vendor_id", month_start(F.col("pickup_datetime")).alias("pickup_month")
        )
        .agg(
            F.count("*").alias("rides"),
            F.sum(F.col("totals") - 1).alias("surplus_trips"),
            sum_money("excess").alias("overstated_revenue"),
        )
    )
