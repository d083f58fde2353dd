"""Route reports. A route is an ordered pair of pickup and dropoff locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import MONEY_TOTAL
from flagfall.functions.wallclock import month_start
from flagfall.operators.quantiles import exact_quantiles
from flagfall.operators.reshape import alias_columns
from flagfall.plans.models.marts import ROUTE_KEY, trips_and_revenue
from flagfall.plans.models.rules import is_between_known_zones


def zone_pair_matrix(fact: DataFrame) -> DataFrame:
    """Compute trips, revenue, median distance, and median and p90 duration per route."""
    quantiles = {
        "median_miles": ("trip_distance_miles", 0.5),
        "median_minutes": ("trip_duration_minutes", 0.5),
        "p90_minutes": ("trip_duration_minutes", 0.9),
    }
    return exact_quantiles(fact, ROUTE_KEY, quantiles, aggregates=trips_and_revenue())


def top_routes(fact: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` routes by revenue for each pickup month and borough.

    Only trips between known zones are included.
    """
    group_columns = ["pickup_month", "pickup_borough"]
    route_columns = [*ROUTE_KEY, "pickup_zone_name", "dropoff_zone_name"]
    window = Window.partitionBy(*group_columns)
    return (
        fact.filter(is_between_known_zones())
        .withColumn("pickup_month", month_start(F.col("pickup_datetime")))
        .groupBy(*group_columns, *route_columns)
        .agg(*alias_columns(trips_and_revenue()))
        .select(
            *group_columns,
            F.row_number()
            .over(window.orderBy(F.desc("revenue"), *ROUTE_KEY))
            .alias("route_rank"),
            *route_columns,
            "trips",
            "revenue",
            F.sum("revenue").over(window).cast(MONEY_TOTAL).alias("borough_revenue"),
        )
        .filter(F.col("route_rank") <= places)
    )
