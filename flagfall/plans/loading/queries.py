"""Load and merge queries over a dataset directory. Each starts from an empty warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from flagfall.operators.reshape import union_by_name
from flagfall.plans.loading.monthly import MonthlyLoader
from flagfall.plans.models import inputs
from flagfall.plans.models.marts import FACT, RIDE_KEY, Warehouse
from flagfall.plans.reports.revenue import monthly_borough_totals
from flagfall.sources.dataset import (
    CORRECTIONS,
    LEGACY_TRIPS,
    NEXT_MONTH_TRIPS,
    PRIOR_TRIPS,
    REDELIVERIES,
    TRIPS,
    ZONE_CSV_LINES,
    read_downloads,
    read_table,
)
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.literal import create_literal_df
from flagfall.sources.monthly import (
    EXTENSION,
    FILE_MONTH,
    file_month,
    find_files,
    write_monthly_files,
)
from flagfall.sources.scratch import new_scratch_path
from flagfall.streaming.feeds import read_trip_stream
from flagfall.streaming.records import ingest_fact


def load_month_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly file in a separate run and return a per-file summary of the fact table.

    Simulates two failure scenarios: the last month's first run stops before updating the ledger,
    and the first month's file is submitted twice.
    """
    folder = new_scratch_path(spark, "monthly-files")
    write_monthly_files(inputs.read_raw_trips(spark, data_dir), folder, TRIPS)
    files = [file for file in find_files(spark, f"{folder}/*") if file_month(file)]
    loader = MonthlyLoader(
        inputs.create_scratch_warehouse(spark), inputs.zones(spark, data_dir)
    )
    for file in files:
        if file is files[-1]:
            loader.write_rows(file)
        loader.load(file.path)
    if files:
        loader.load(files[0].path)
    return loader.summary()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest file with quarantine enabled and report loaded and quarantined row counts."""
    raw_df = read_table(spark, data_dir, NEXT_MONTH_TRIPS)
    folder = new_scratch_path(spark, "monthly-files")
    zones = inputs.zones(spark, data_dir)
    loader = MonthlyLoader(
        inputs.create_scratch_warehouse(spark), zones, quarantine=True
    )
    for path in write_monthly_files(raw_df, folder, TRIPS, keep_layout=False):
        loader.load(path)
    counts = [
        (month, loader.set_aside(month).read().count())
        for month in loader.finished_files()
    ]
    quarantine_counts = create_literal_df(
        spark, counts, f"{FILE_MONTH} date, set_aside_rows bigint"
    )
    return loader.summary().join(quarantine_counts, FILE_MONTH)
