"""Audits of fact table outliers, which the plausibility filter intentionally retains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import null_as_false
from flagfall.functions.numbers import MONEY_TOTAL
from flagfall.operators.clipping import sigma_clip
from flagfall.operators.joins import join_lookup
from flagfall.operators.quantiles import values_at_positions
from flagfall.plans.models.marts import ROUTE_KEY
from flagfall.plans.models.rules import is_too_fast
from flagfall.sources.scratch import truncate_lineage

MIN_ROUTE_FARES = 20


def fare_limits(fact: DataFrame, min_fares: int = MIN_ROUTE_FARES) -> DataFrame:
    """Compute `fare_limit` as Q3 + 3 * IQR for each route with at least `min_fares` fares."""
    quartiles = {
        "q1": lambda n: F.ceil(n / 4) - 1,
        "q3": lambda n: F.ceil(3 * n / 4) - 1,
    }
    limit = F.col("q3") + 3 * (F.col("q3") - F.col("q1"))
    trips_with_route = fact.dropna(subset=ROUTE_KEY)
    return (
        values_at_positions(
            trips_with_route, ROUTE_KEY, "fare_amount", quartiles, repetitive=True
        )
        .filter(F.col("n_values") >= min_fares)
        .select(*ROUTE_KEY, limit.cast(MONEY_TOTAL).alias("fare_limit"))
    )


def outlying_trips(fact: DataFrame) -> DataFrame:
    """Return trips that exceed their route's fare limit or have an implausibly high speed."""
    return (
        join_lookup(fact, truncate_lineage(fare_limits(fact)), ROUTE_KEY)
        .select(
            "trip_id",
            *ROUTE_KEY,
            "trip_distance_miles",
            "trip_duration_minutes",
            "fare_amount",
            "fare_limit",
            null_as_false(F.col("fare_amount") > F.col("fare_limit")).alias(
                "is_overpriced"
            ),
            null_as_false(is_too_fast()).alias("is_too_fast"),
        )
        .filter(F.col("is_overpriced") | F.col("is_too_fast"))
    )


def speed_bounds(fact: DataFrame) -> DataFrame:
    """Compute each pickup borough's speed range after sigma clipping to convergence."""
    clipped = sigma_clip(fact, "pickup_borough", "average_speed_mph")
    return clipped.toDF(
        "pickup_borough", "trips", "kept_trips", "mean_mph", "min_mph", "max_mph"
    )
