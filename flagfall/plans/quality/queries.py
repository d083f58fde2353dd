"""Violation queries for each check type, run on a dataset directory. An empty result is a pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    RowCheck,
    RuleCheck,
    Tables,
    Unique,
)
from flagfall.operators.reshape import union_by_name
from flagfall.operators.suite import run_checks, find_violating_rows
from flagfall.plans.models import inputs
from flagfall.plans.models.intermediate import plausible_trips
from flagfall.plans.models.lineage import (
    PLAUSIBLE_TRIPS,
    STAGED_TRIPS,
    STAGED_ZONES,
    derive_models,
)
from flagfall.plans.models.marts import ROUTE_KEY
from flagfall.plans.quality.casts import check_casts
from flagfall.plans.quality.layouts import check_file_schemas, find_schema_differences
from flagfall.plans.quality.order_checks import ORDER_CHECKS, ORDER_TABLES
from flagfall.plans.quality.trip_checks import TIME_COLUMNS, trip_checks
from flagfall.sources.dataset import (
    DOWNLOADS,
    LEGACY_TRIPS,
    NEXT_MONTH_TRIPS,
    TRIPS,
    ZONES,
    read_downloads,
    read_table,
)
from flagfall.sources.layouts import MIXED_CASE_COLUMNS, RAW_COLUMNS
from flagfall.sources.monthly import EXTENSION, FILE_MONTH, write_monthly_files
from flagfall.sources.scratch import new_scratch_path


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate staged trip IDs with their row counts."""
    tables = {STAGED_TRIPS: inputs.read_staged_trips(spark, data_dir)}
    return Unique(STAGED_TRIPS, "trip_id").violations(tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with nulls in required columns, one row per null value."""
    tables = {STAGED_TRIPS: inputs.read_staged_trips(spark, data_dir)}
    violations = find_violating_rows(tables, _runnable_checks(tables, NotNull))
    return violations.select(
        "column_name", "trip_id", "vendor_id", *TIME_COLUMNS, *ROUTE_KEY
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each vendor, borough and service zone outside the accepted values."""
    tables = _all_models(spark, data_dir)
    violation_dfs = [
        check.violations(tables).select(
            F.lit(check.relation).alias("relation"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("bad_value"),
            "n_records",
        )
        for check in _runnable_checks(tables, AcceptedValues)
    ]
    return union_by_name(violation_dfs)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged and fact trips with a location ID that is missing from the zone lookup."""
    tables = _all_models(spark, data_dir)
    unmatched_id = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in ROUTE_KEY)
    )
    violations = find_violating_rows(tables, _runnable_checks(tables, Relationship))
    return violations.select(
        "relation", "column_name", "trip_id", unmatched_id.alias("location_id")
    )


def check_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid staged trips, plus any that the plausibility filter failed to remove."""
    staged = inputs.read_staged_trips(spark, data_dir)
    tables = {STAGED_TRIPS: staged, PLAUSIBLE_TRIPS: plausible_trips(staged)}
    violations = find_violating_rows(tables, _runnable_checks(tables, RuleCheck))
    return violations.select(
        "relation", "trip_id", *TIME_COLUMNS, "trip_distance_miles", "total_amount"
    )


def check_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging check failures by file and vendor, to trace bad rows to their source."""
    tables = {
        STAGED_TRIPS: inputs.read_staged_trips(spark, data_dir),
        STAGED_ZONES: inputs.zones(spark, data_dir),
    }
    checks = [
        c
        for c in _runnable_checks(tables, RowCheck, Relationship)
        if c.relation == STAGED_TRIPS
    ]
    return (
        find_violating_rows(tables, checks)
        .groupBy(FILE_MONTH, "vendor_id", "check_name", "column_name")
        .agg(F.count("*").alias("failures"), F.min("trip_id").alias("example_trip_id"))
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and extra columns of each download and of their union."""
    downloads = read_downloads(spark, data_dir)
    return find_schema_differences(
        {**downloads, "all_files": union_by_name(list(downloads.values()))}
    )


def check_columns_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly file's columns, using the mixed-case names that the city publishes."""
    scratch_dir = new_scratch_path(spark, "monthly-files")
    column_mapping = dict(zip(RAW_COLUMNS, MIXED_CASE_COLUMNS))
    for table in (*DOWNLOADS, NEXT_MONTH_TRIPS):
        df = read_table(spark, data_dir, table).withColumnsRenamed(column_mapping)
        write_monthly_files(df, scratch_dir, table)
    report = check_file_schemas(
        spark, f"{scratch_dir}/*{EXTENSION}", MIXED_CASE_COLUMNS
    ).report
    return report.filter(F.isnotnull(FILE_MONTH))


def check_staging_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw numeric values that staging would reject, nullify or round, by file and column."""
    tables = (TRIPS, LEGACY_TRIPS, NEXT_MONTH_TRIPS)
    sources = {table: read_table(spark, data_dir, table) for table in tables}
    return check_casts(inputs.create_scratch_warehouse(spark), sources).report


def check_suite_other_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check suite on the orders, lineitem and customer tables and return its report."""
    tables = {name: read_table(spark, data_dir, name) for name in ORDER_TABLES}
    return run_checks(spark, tables, ORDER_CHECKS).report(spark)


def _all_models(spark: SparkSession, data_dir: str) -> Tables:
    return derive_models(
        inputs.read_raw_trips(spark, data_dir), read_table(spark, data_dir, ZONES)
    )


def _runnable_checks(tables: Tables, *check_types: type) -> list:
    """Return the trip checks of the given types that depend only on `tables`."""
    return [
        c
        for c in trip_checks()
        if isinstance(c, check_types) and c.reads <= tables.keys()
    ]
