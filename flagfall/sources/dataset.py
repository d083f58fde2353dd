"""Read datasets: directories with one Parquet file or directory, `<table>.parquet`, per table.

A *download* is a table of raw trips from several monthly files. Its `file_month` column identifies
each row's source file.
"""

from pyspark.sql import DataFrame, SparkSession

TRIPS = "yellow_trips"
PRIOR_TRIPS = "yellow_trips_prior"
LEGACY_TRIPS = "yellow_trips_legacy"
DOWNLOADS = (TRIPS, PRIOR_TRIPS, LEGACY_TRIPS)

NEXT_MONTH_TRIPS = "next_month_trips"
REDELIVERIES = "trip_redeliveries"
CORRECTIONS = "trip_corrections"
ZONES = "taxi_zones"
ZONE_CSV_LINES = "zone_csv_lines"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the dataset without transforming it."""
    return spark.read.parquet(table_path(data_dir, table))


def read_downloads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all raw trip downloads, keyed by table name, with the current download first."""
    return {table: read_table(spark, data_dir, table) for table in DOWNLOADS}
