"""Warehouse builds and file-level jobs that run on a dataset directory.

Queries that operate on individual monthly files first unpack the downloads into those files.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.labels import decode
from flagfall.functions.numbers import MONEY_TOTAL, sum_money
from flagfall.operators.reshape import alias_columns, union_by_name
from flagfall.plans.models import inputs
from flagfall.plans.models.marts import DIMENSION, FACT, trips_and_revenue
from flagfall.plans.models.staging import with_trip_id
from flagfall.plans.warehouse import samples
from flagfall.plans.warehouse.build import run_all_checks, run_build
from flagfall.plans.warehouse.layers import LAYERS, publish_layers
from flagfall.plans.warehouse.quarantine import publish_with_quarantine
from flagfall.sources import monthly
from flagfall.sources.dataset import (
    DOWNLOADS,
    LEGACY_TRIPS,
    PRIOR_TRIPS,
    REDELIVERIES,
    TRIPS,
    ZONES,
    read_table,
    table_path,
)
from flagfall.sources.layouts import NATURAL_KEY, RAW_COLUMNS
from flagfall.sources.literal import create_literal_df
from flagfall.sources.monthly import EXTENSION, FILE_MONTH, FILE_NAME
from flagfall.sources.scratch import new_scratch_path


def scan_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly files of every schema through one glob pattern and union them by name."""
    df = monthly.read_monthly_files(
        spark, _unpack_downloads(spark, data_dir, *DOWNLOADS)
    )
    return df.select(*RAW_COLUMNS, *df.drop(*RAW_COLUMNS).columns)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size in bytes of each monthly file, plus totals."""
    return monthly.file_manifest(
        spark, _unpack_downloads(spark, data_dir, *DOWNLOADS, keep_layout=False)
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build on the prior download's monthly files and return its report."""
    source = _unpack_downloads(spark, data_dir, PRIOR_TRIPS)
    output_dir = inputs.create_scratch_warehouse(spark).folder
    return run_build(spark, source, table_path(data_dir, ZONES), output_dir).report


def rebuild_with_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the prior download, then rebuild with the current download's files added.

    Returns the second report. `stored_rows` is each mart's row count after the rebuild. A mart
    blocked by the new months still holds the rows from the first build.
    """
    warehouse = inputs.create_scratch_warehouse(spark)
    for table_pattern in (PRIOR_TRIPS, f"{{{PRIOR_TRIPS},{TRIPS}}}"):
        source = table_path(data_dir, table_pattern)
        result = run_build(spark, source, table_path(data_dir, ZONES), warehouse.folder)

    marts = {FACT: warehouse.fact, DIMENSION: warehouse.dimension}
    row_counts = {
        name: mart.read().count() if mart.exists() else None
        for name, mart in marts.items()
    }
    stored_rows = F.when(
        F.col("item") == "build", decode(F.col("relation"), row_counts)
    )
    return result.report.withColumn("stored_rows", stored_rows.cast("bigint"))


def build_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build on a sample of each file, as a pre-merge check, and return its report."""
    sample_pattern = _write_samples(spark, data_dir, PRIOR_TRIPS)
    output_dir = inputs.create_scratch_warehouse(spark).folder
    return run_build(
        spark, sample_pattern, table_path(data_dir, ZONES), output_dir
    ).report


def check_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 47 checks on the current download, skipping none, and report failures and status."""
    raw = inputs.read_raw_trips(spark, data_dir)
    lookup = read_table(spark, data_dir, ZONES)
    return run_all_checks(inputs.create_scratch_warehouse(spark), raw, lookup).report


def build_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid rows of the current download and report the outcomes per file."""
    raw = inputs.read_raw_trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return publish_with_quarantine(inputs.create_scratch_warehouse(spark), raw, zones)


def sample_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of every current and legacy file, and return the sampled trips' keys."""
    sample_pattern = _write_samples(spark, data_dir, TRIPS, LEGACY_TRIPS)
    trips = with_trip_id(
        monthly.read_monthly_files(spark, sample_pattern, with_name=True)
    )
    keys = trips.select(_source_table(), FILE_MONTH, "trip_id", *NATURAL_KEY)
    return keys.withColumn("vendorid", F.col("vendorid").cast("bigint"))


def sample_dirty_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample per data quality issue to supplement the uniform samples."""
    return samples.sample_dirty_tail(inputs.read_raw_trips(spark, data_dir))


def sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which data quality issues each monthly sample covers and which it misses."""
    return samples.sample_fidelity(inputs.read_raw_trips(spark, data_dir))


def _write_samples(spark: SparkSession, data_dir: str, *tables: str) -> str:
    downloads = {table: read_table(spark, data_dir, table) for table in tables}
    return samples.write_download_samples(
        spark, downloads, new_scratch_path(spark, "samples")
    )


def _source_table() -> Column:
    return F.regexp_extract(FILE_NAME, r"^(.*?)_\d", 1).alias("source_table")


def _unpack_downloads(
    spark: SparkSession, data_dir: str, *tables: str, **options
) -> str:
    """Split downloads into monthly files in one directory and return a glob pattern for them."""
    folder = new_scratch_path(spark, "monthly-files")

    def unpack(table: str) -> None:
        monthly.write_monthly_files(
            read_table(spark, data_dir, table), folder, table, **options
        )

    run_concurrently(spark, [partial(unpack, table) for table in tables])
    return f"{folder}/*{EXTENSION}"
