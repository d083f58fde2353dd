"""Query inputs, derived lazily from a dataset directory.

Nothing is materialized, so column pruning limits each scan to the raw columns the query uses.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.models.intermediate import plausible_trips, with_metrics
from flagfall.plans.models.marts import Warehouse, build_trip_fact
from flagfall.plans.models.staging import stage_trips, stage_zones
from flagfall.sources.dataset import TRIPS, ZONES, read_table
from flagfall.sources.monthly import FILE_MONTH
from flagfall.sources.scratch import new_scratch_path


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips from the current download."""
    return read_table(spark, data_dir, TRIPS)


def read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the current download, keeping each row's `file_month`."""
    return stage_trips(read_raw_trips(spark, data_dir), keep=[FILE_MONTH])


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension rows."""
    return stage_zones(read_table(spark, data_dir, ZONES))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact rows."""
    return build_trip_fact(read_raw_trips(spark, data_dir), zones(spark, data_dir))


def fact_without_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact rows without the zone joins, for queries that need no zone attributes."""
    return with_metrics(plausible_trips(stage_trips(read_raw_trips(spark, data_dir))))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared directory, for queries that write tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_scratch_databases(spark: SparkSession, *names: str) -> str:
    """Create empty databases in the shared directory for one query and return their name prefix."""
    prefix = f"flagfall_{uuid.uuid4().hex[:12]}_"
    for name in names:
        spark.sql(
            f"CREATE DATABASE {prefix}{name} LOCATION '{new_scratch_path(spark, 'database')}'"
        )
    return prefix
