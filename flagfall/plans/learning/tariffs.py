"""Estimation of meter tariffs by linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.regression import fit_grouped_ols
from flagfall.plans.models.dictionary import STANDARD_RATE
from flagfall.plans.models.rules import is_ordinary_ride

MIN_VENDOR_TRIPS = 30


def vendor_tariffs(fact: DataFrame, min_trips: int = MIN_VENDOR_TRIPS) -> DataFrame:
    """Estimate each vendor's base fare and per-mile and per-minute prices from standard-rate trips."""
    metered_trips = fact.filter(
        (F.col("rate_code_id") == STANDARD_RATE)
        & (F.col("fare_amount") > 0)
        & is_ordinary_ride()
    )
    fits = fit_grouped_ols(
        metered_trips,
        ["vendor_id"],
        "fare_amount",
        "trip_distance_miles",
        "trip_duration_minutes",
    )
    tariffs = fits.toDF(
        "vendor_id", "trips", "base_fare", "per_mile", "per_minute", "rmse"
    )
    return tariffs.filter(F.col("trips") >= min_trips)
