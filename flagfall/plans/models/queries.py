"""Model queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.models import inputs, lineage
from flagfall.plans.models.intermediate import plausible_trips, with_zones
from flagfall.plans.models.staging import stage_trips, with_trip_id
from flagfall.sources.layouts import NATURAL_KEY
from flagfall.sources.views import publish_view


def trip_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip's deterministic surrogate key and its seven natural key columns."""
    return with_trip_id(inputs.read_raw_trips(spark, data_dir)).select(
        "trip_id", *NATURAL_KEY
    )


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of all raw trips with ids, renamed columns, rounded amounts and code labels."""
    return publish_view(
        stage_trips(inputs.read_raw_trips(spark, data_dir)), lineage.STAGED_TRIPS
    )


def int_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the staged trips that pass the plausibility rules."""
    return publish_view(
        plausible_trips(stg_yellow_trips(spark, data_dir)), lineage.PLAUSIBLE_TRIPS
    )


def int_yellow_trips_zone_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the plausible trips enriched with pickup and dropoff zone attributes."""
    enriched = with_zones(
        int_yellow_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
    return publish_view(enriched, lineage.ENRICHED_TRIPS)


def int_yellow_trips_derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the enriched trips with duration, speed and tip percentage."""
    return publish_view(inputs.fact(spark, data_dir), lineage.TRIPS_WITH_METRICS)


def fct_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip fact table without a data quality gate and return the stored rows."""
    df = int_yellow_trips_derived_metrics(spark, data_dir)
    return inputs.create_scratch_warehouse(spark).publish_fact(df)


def dim_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged zones as a view, write the dimension table and return the stored rows."""
    df = publish_view(inputs.zones(spark, data_dir), lineage.STAGED_ZONES)
    return inputs.create_scratch_warehouse(spark).publish_dimension(df)
