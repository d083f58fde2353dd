"""Entry points that train and apply the statistical models on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.learning import anomalies, demand, tariffs, trip_models
from flagfall.plans.models.inputs import fact, fact_without_zones, zones


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's standard tariff from its trips, to compare pricing across meters."""
    return tariffs.vendor_tariffs(fact_without_zones(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest trips' durations with predictions from route, distance and start time."""
    return trip_models.predict_durations(fact(spark, data_dir))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded tips on cash trips, using the latest card trips as the test set."""
    return trip_models.estimate_tips(fact(spark, data_dir))


def payment_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of cash payment for each trip with a missing payment type."""
    return trip_models.impute_cash_payments(fact(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week-ahead forecast of each zone's hourly pickups, alongside the actuals."""
    return demand.forecast_week(
        fact_without_zones(spark, data_dir), zones(spark, data_dir)
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones by daily demand profile into four clusters, such as office and nightlife areas."""
    return demand.cluster_rhythms(fact(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all plausible trips by anomaly score, each with its most anomalous feature."""
    return anomalies.score_anomalies(fact(spark, data_dir))
