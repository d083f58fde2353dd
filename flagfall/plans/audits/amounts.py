"""Audits of monetary amounts on staged trips, exact to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import any_null
from flagfall.functions.numbers import MONEY_TOTAL
from flagfall.operators.bloom import flag_possible_members
from flagfall.plans.models.staging import CHARGES

# A refund matches the charge it reverses on these columns.
_RIDE_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)


def total_gaps(staged: DataFrame) -> DataFrame:
    """Count trips by vendor and `gap`, the total minus the summed charges. Null charges count as 0."""
    charge_sum = sum(F.coalesce(name, F.lit(0)) for name in CHARGES)
    gap = (F.col("total_amount") - charge_sum).cast(MONEY_TOTAL)
    return (
        staged.filter(F.col("total_amount").isNotNull())
        .groupBy("vendor_id", gap.alias("gap"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(any_null(CHARGES)).alias("trips_with_null_charge"),
        )
        .withColumn("gap_total", (F.col("gap") * F.col("trips")).cast(MONEY_TOTAL))
    )


def match_refunds(staged: DataFrame) -> DataFrame:
    """Count the refunds that match a charge, for each refunded ride and amount.

    Refunds and charges are counted per ride rather than joined, to avoid join fan-out on heavily
    duplicated records. A Bloom filter built from the refunds drops most unrelated charges before
    the shuffle.
    """
    total = F.col("total_amount")
    refunds = F.col("refunds")
    ride_hash = F.xxhash64(*_RIDE_KEY, F.abs(total))
    refund_hashes = staged.filter(total < 0).select(ride_hash.alias("ride"))
    staged = flag_possible_members(
        staged, ride_hash, refund_hashes, "_may_match"
    ).filter("_may_match")

    unmatched_amount = F.col("amount") * (refunds - F.col("matched_refunds"))
    return (
        staged.filter(total != 0)
        .groupBy(*_RIDE_KEY, F.abs(total).alias("amount"))
        .agg(
            F.count_if(total < 0).alias("refunds"),
            F.count_if(total > 0).alias("charges"),
        )
        .filter(refunds > 0)
        .withColumn("matched_refunds", F.least("refunds", "charges"))
        .withColumn("unmatched_amount", unmatched_amount.cast(MONEY_TOTAL))
    )
