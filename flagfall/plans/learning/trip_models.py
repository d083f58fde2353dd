"""Trip-level prediction models.

Each model is trained on trips picked up before `holdout_start`. It also scores the labelled holdout
trips, so that model quality can be evaluated on every run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import first_matching_rule
from flagfall.functions.numbers import clamp, log_bucket
from flagfall.functions.wallclock import hour_of_day_type
from flagfall.operators.lookups import MedianModel
from flagfall.operators.regression import fit_probability, fit_mean
from flagfall.plans.models.dictionary import (
    CARD,
    CASH,
    MAX_ORDINARY_MINUTES,
    PAYMENT_NOT_REPORTED,
)
from flagfall.plans.models.rules import STAGED_RULES, is_ordinary_ride
from flagfall.plans.models.staging import CHARGES

HOLDOUT_START = date(2026, 5, 1)

_MIN_TIP_TRIPS = 50


def predict_durations(
    fact: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return actual and predicted durations in minutes for ordinary rides in the holdout set.

    The target is log minutes per mile, so zones, hour and trip distance each have a multiplicative
    effect on pace.
    """
    rides = fact.filter(is_ordinary_ride())
    is_train = STAGED_RULES.picked_up_before(holdout_start)
    miles = F.col("trip_distance_miles")
    minutes = F.col("trip_duration_minutes")
    features = [
        _listed_pickup_location(),
        F.concat_ws(">", "pickup_borough", "dropoff_borough"),
        hour_of_day_type(F.col("pickup_datetime")),
        _distance_bucket(per_doubling=3),
    ]
    log_pace = fit_mean(rides.filter(is_train), features, F.log(minutes) - F.log(miles))
    predicted = clamp(F.col("unbounded"), 1 / 60, MAX_ORDINARY_MINUTES)
    return (
        rides.filter(~is_train)
        .withColumn("unbounded", miles * F.exp(log_pace))
        .select("trip_id", minutes, predicted.alias("predicted_minutes"))
    )


def estimate_tips(fact: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Predict tips for card trips in the holdout set ('holdout') and all cash trips ('cash').

    Card readers suggest tips as a percentage of the bill, so the model fits the median tip rate by
    rate code, vendor and borough, falling back to coarser groupings when there are too few trips.
    """
    bill = sum(F.coalesce(name, F.lit(0)) for name in CHARGES if name != "tip_amount")
    trips = fact.filter(F.col("fare_amount") > 0).withColumn(
        "bill", F.greatest(bill, "fare_amount").cast("double")
    )
    tip = F.col("tip_amount")
    payment = F.col("payment_type_id")
    has_tip = (payment == CARD) & (tip >= 0)
    is_train = STAGED_RULES.picked_up_before(holdout_start)

    group_cols = ["rate_code_id", "vendor_id", "pickup_borough"]
    model = MedianModel.fit(
        trips.filter(has_tip & is_train),
        y=F.rint(tip / F.col("bill") * 1000) / 1000,
        groupings=[group_cols, group_cols[:2], group_cols[:1]],
        min_rows=_MIN_TIP_TRIPS,
    )
    segments = {"holdout": has_tip & ~is_train, "cash": payment == CASH}
    return model.predict(
        trips.filter(segments["holdout"] | segments["cash"]), "share"
    ).select(
        "trip_id",
        first_matching_rule(segments).alias("scored_as"),
        F.when(has_tip, tip).alias("actual_tip"),
        (F.col("share") * F.col("bill")).alias("predicted_tip"),
    )


def impute_cash_payments(
    fact: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict cash probability for trips with no reported payment type and labelled holdout trips.

    Uses only features available in feeds that omit the payment type: pickup location, pickup time
    and trip distance.
    """
    payment = F.col("payment_type_id")
    has_label = payment.isin(CARD, CASH)
    is_train = STAGED_RULES.picked_up_before(holdout_start)
    features = [
        _listed_pickup_location(),
        F.concat_ws("/", "pickup_borough", "pickup_service_zone"),
        F.hour("pickup_datetime"),
        _distance_bucket(per_doubling=2),
    ]
    probability = fit_probability(
        fact.filter(has_label & is_train), features, payment == CASH
    )
    to_score = fact.filter((has_label & ~is_train) | (payment == PAYMENT_NOT_REPORTED))
    return to_score.select("trip_id", payment, probability.alias("cash_probability"))


def _listed_pickup_location() -> Column:
    """Return the pickup location id, or null if not in the lookup, to bound feature cardinality."""
    return F.when(F.isnotnull("pickup_is_known_zone"), F.col("pickup_location_id"))


def _distance_bucket(per_doubling: int) -> Column:
    return log_bucket(clamp(F.col("trip_distance_miles"), 0.25, 24.0), per_doubling)
