"""Data profiling queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.profiling import compare_layouts
from flagfall.plans.models.inputs import create_scratch_warehouse, read_raw_trips
from flagfall.plans.profiles import sketches, source
from flagfall.sources.dataset import TRIPS, read_downloads
from flagfall.sources.monthly import FILE_MONTH


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each download's columns and types, and how they differ from the current download's."""
    downloads = {
        name: df.drop(FILE_MONTH)
        for name, df in read_downloads(spark, data_dir).items()
    }
    return compare_layouts(downloads, downloads[TRIPS])


def profile_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips and check whether their natural key is unique."""
    return source.grain(read_raw_trips(spark, data_dir))


def candidate_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which columns the natural key needs and check for hash collisions."""
    return source.candidate_keys(read_raw_trips(spark, data_dir))


def profile_categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distinct values of the categorical columns with the data dictionary."""
    return source.categorical_codes(read_raw_trips(spark, data_dir))


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in categorical codes between consecutive monthly files."""
    return source.code_drift(read_raw_trips(spark, data_dir))


def profile_null_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the optional columns and identify columns with equal null counts."""
    return source.null_structure(read_raw_trips(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sets of columns that are null on the same rows, by vendor."""
    return source.null_patterns(read_raw_trips(spark, data_dir))


def profile_columns_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw column statistics per monthly file, to compare a new month with earlier ones."""
    return source.columns_by_file(read_raw_trips(spark, data_dir))


def profile_ranges_and_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranges and exact medians of the main measures, and count anomalies by type."""
    return source.ranges_and_anomalies(read_raw_trips(spark, data_dir))


def approx_profile_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts from sketches stored per monthly file."""
    summaries = create_scratch_warehouse(spark).table("grain_summaries")
    sketches.add_grain_summaries(summaries, read_raw_trips(spark, data_dir))
    return sketches.estimate_grain(summaries.read())


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the main measures for each monthly file."""
    return sketches.estimate_quantiles(read_raw_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.2% of trips."""
    return sketches.heavy_routes(read_raw_trips(spark, data_dir))
