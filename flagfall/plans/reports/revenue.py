"""Revenue reports. Amounts are summed as decimals, so totals are exact to the cent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import MONEY_TOTAL, sum_money
from flagfall.functions.wallclock import month_start
from flagfall.operators.quantiles import exact_quantiles
from flagfall.operators.reshape import stack_rows
from flagfall.operators.subtotals import cube_with_distinct
from flagfall.plans.models.dictionary import AIRPORT_SERVICE_ZONES, CARD
from flagfall.plans.models.marts import trips_and_revenue
from flagfall.plans.models.staging import AMOUNTS


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, miles and charges by pickup date, with a month-to-date total."""
    month_window = Window.partitionBy(month_start(F.col("pickup_date"))).orderBy(
        "pickup_date"
    )
    month_to_date = F.sum("total_amount").over(month_window).cast(MONEY_TOTAL)
    return (
        fact.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("passengers"),
            F.sum("trip_distance_miles").alias("miles"),
            *(sum_money(name).alias(name) for name in AMOUNTS),
        )
        .withColumn("month_to_date_total", month_to_date)
    )


def revenue_subtotals(fact: DataFrame) -> DataFrame:
    """Return a cube of trips, distinct trips and revenue by month, borough and payment type."""
    dimensions = ["pickup_month", "pickup_borough", "payment_type_desc"]
    trips = fact.withColumn("pickup_month", month_start(F.col("pickup_datetime")))
    cube = cube_with_distinct(trips, dimensions, trips_and_revenue(), "trip_id")
    distinct_trips = F.col("distinct_ids").alias("distinct_trips")
    return cube.select("summed_over", *dimensions, "trips", distinct_trips, "revenue")


def tipping_profile(fact: DataFrame) -> DataFrame:
    """Aggregate tips by pickup borough and rate code.

    Only card payments are included, because cash tips are not recorded.
    """
    card_trips = fact.filter(
        (F.col("payment_type_id") == CARD) & F.isnotnull("tip_percentage")
    )
    return exact_quantiles(
        card_trips,
        ["pickup_borough", "rate_code_desc"],
        {"median_tip_percentage": ("tip_percentage", 0.5)},
        aggregates={
            "trips": F.count("*"),
            "tipped_trips": F.count_if(F.col("tip_amount") > 0),
            "tips": sum_money("tip_amount"),
            "fares": sum_money("fare_amount"),
            "mean_tip_percentage": F.avg("tip_percentage"),
        },
        repetitive=True,
    )


def airport_traffic(fact: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue and fees by airport, direction and opposite-end borough."""

    def project_endpoint(
        direction: str, endpoint: str, other_endpoint: str
    ) -> dict[str, Column]:
        return {
            "is_airport": F.col(f"{endpoint}_service_zone").isin(
                *AIRPORT_SERVICE_ZONES
            ),
            "airport_location_id": F.col(f"{endpoint}_location_id"),
            "direction": F.lit(direction),
            "other_borough": F.col(f"{other_endpoint}_borough"),
        }

    outbound = project_endpoint("from", "pickup", "dropoff")
    inbound = project_endpoint("to", "dropoff", "pickup")
    airport_trips = fact.filter(outbound["is_airport"] | inbound["is_airport"])
    passthrough_columns = ["pickup_datetime", "total_amount", "airport_fee_amount"]
    pickup_month = month_start(F.col("pickup_datetime")).alias("pickup_month")
    return (
        stack_rows(airport_trips, outbound, inbound, keep=passthrough_columns)
        .filter("is_airport")
        .groupBy("airport_location_id", "direction", pickup_month, "other_borough")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.isnull("airport_fee_amount")).alias("unknown_fee_trips"),
            sum_money("total_amount").alias("revenue"),
            sum_money("airport_fee_amount").alias("airport_fees"),
        )
    )


def monthly_borough_totals(fact: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue by pickup month and borough."""
    month = month_start(F.col("pickup_datetime")).alias("pickup_month")
    return fact.groupBy(month, "pickup_borough").agg(
        F.count("*").alias("trips"),
        F.zeroifnull(F.sum("passenger_count")).alias("passengers"),
        sum_money("total_amount").alias("revenue"),
    )
