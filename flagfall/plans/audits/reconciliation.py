"""Reconciliation of rows that are in the source but not in the fact table.

Both functions take staged trips that include the `file_month` column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import all_matching_rules, any_of, first_matching_rule
from flagfall.functions.numbers import sum_money, percent_share
from flagfall.plans.models.rules import STAGED_RULES
from flagfall.sources.monthly import FILE_MONTH


def reconcile(staged: DataFrame) -> DataFrame:
    """Aggregate each file's trips and revenue by outcome: 'kept' or the first rejection reason."""
    outcome = first_matching_rule(STAGED_RULES.rejection_reasons(), default="kept")
    file_trips = F.sum("trips").over(Window.partitionBy(FILE_MONTH))
    return (
        staged.groupBy(FILE_MONTH, outcome.alias("outcome"))
        .agg(F.count("*").alias("trips"), sum_money("total_amount").alias("revenue"))
        .withColumn("pct_of_file", percent_share(F.col("trips"), file_trips))
    )


def rejected(staged: DataFrame) -> DataFrame:
    """Return the trips excluded from the fact table, each with all of its rejection `reasons`."""
    reasons = STAGED_RULES.rejection_reasons()
    return staged.filter(any_of(reasons.values())).select(
        "trip_id",
        FILE_MONTH,
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance_miles",
        "total_amount",
        all_matching_rules(reasons).alias("reasons"),
    )
