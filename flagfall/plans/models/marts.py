"""The consumer-facing trip fact and zone dimension, and the warehouse that stores them."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.numbers import sum_money
from flagfall.functions.wallclock import within_dates
from flagfall.operators.checks import ExpectedColumns
from flagfall.operators.suite import run_checks
from flagfall.plans.models.intermediate import (
    ZONE_ROLES,
    plausible_trips,
    with_metrics,
    with_zones,
)
from flagfall.plans.models.staging import AMOUNTS, stage_trips
from flagfall.sources.monthly import FILE_NAME
from flagfall.sources.stored import (
    Partitioning,
    StoredTable,
    by_day_of,
    drop_metadata_columns,
)

FACT = "fct_yellow_trips"
DIMENSION = "dim_taxi_zones"

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# Records that match on these columns describe the same ride, even if their totals differ.
RIDE_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEY,
    "trip_distance_miles",
)

# Schema contract for downstream consumers.
ZONE_ATTRIBUTES = ("borough", "zone_name", "service_zone", "is_known_zone")
DIMENSION_COLUMNS = ("location_id", *ZONE_ATTRIBUTES)
FACT_ZONE_COLUMNS = tuple(
    f"{role}_{name}" for role in ZONE_ROLES for name in ZONE_ATTRIBUTES
)
FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "rate_code_id",
    "payment_type_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "is_store_and_forward",
    *AMOUNTS,
    "payment_type_desc",
    "rate_code_desc",
    *FACT_ZONE_COLUMNS,
    "trip_duration_minutes",
    "average_speed_mph",
    "tip_percentage",
)

# Row-level provenance columns, which let loads, streams and merges share the fact table.
_PROVENANCE_TYPES = {
    FILE_NAME: "string",
    "_file_month": "date",
    "_is_streamed": "boolean",
    "_received_at": "timestamp_ntz",
    "_delivery_id": "bigint",
    "_feed": "int",
    "_merge_action": "string",
}
DELIVERY_RANK = ("_received_at", "_delivery_id", "_feed")


def build_fact_from_staged(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build fact rows from the plausible staged trips. Extra input columns are placed last."""
    fact_df = with_metrics(with_zones(plausible_trips(staged), zones))
    extra_cols = [name for name in fact_df.columns if name not in FACT_COLUMNS]
    return fact_df.select(*FACT_COLUMNS, *extra_cols) if extra_cols else fact_df


def build_trip_fact(
    raw_df: DataFrame, zones: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from batch or streaming raw trips. Needs no shuffle if `zones` is small."""
    return build_fact_from_staged(stage_trips(raw_df, keep), zones)


def trips_and_revenue() -> dict[str, Column]:
    """Return the trip count and revenue aggregates used by most fact table reports."""
    return {"trips": F.count("*"), "revenue": sum_money("total_amount")}


class Warehouse:
    """An output directory with one stored table per subdirectory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, partitioning: Partitioning | None = None) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}", partitioning)

    @property
    def fact(self) -> StoredTable:
        """The trip fact table, partitioned by pickup time."""
        path = f"{self.folder}/{FACT}"
        return StoredTable(
            self.spark, path, by_day_of("pickup_datetime"), _PROVENANCE_TYPES
        )

    @property
    def dimension(self) -> StoredTable:
        """The zone dimension table."""
        return self.table(DIMENSION)

    def trips_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read trips picked up in the inclusive date range. Pruned partitions are never listed."""
        df = self.fact.read(self.fact.partitions_between(start_date, end_date))
        return df.filter(within_dates(F.col("pickup_datetime"), start_date, end_date))

    def trips_of_month(self, month: date) -> DataFrame:
        """Read trips picked up in the given date's month, regardless of source file."""
        _, days = monthrange(month.year, month.month)
        return self.trips_between(month.replace(day=1), month.replace(day=days))

    def current_zones(self, seed_df: DataFrame) -> DataFrame:
        """Read the zone dimension, initializing it from `seed_df` if it does not exist."""
        return (
            self.dimension.read()
            if self.dimension.exists()
            else self.publish_dimension(seed_df)
        )

    def publish_in(self, database: str) -> None:
        """Register both marts in a catalog database. Later writes keep the entries in sync."""
        for name in (FACT, DIMENSION):
            self.table(name).publish_as(f"{database}.{name}")

    def publish_fact(self, df: DataFrame) -> DataFrame:
        """Check for an exact column match, overwrite the fact table and return the stored rows."""
        self._verify_columns(FACT, df, FACT_COLUMNS)
        return self.fact.replace(df)

    def publish_dimension(self, df: DataFrame) -> DataFrame:
        """Check for an exact column match, overwrite the dimension and return the stored rows."""
        self._verify_columns(DIMENSION, df, DIMENSION_COLUMNS)
        return self.dimension.replace(df)

    def publish_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a small report as a single file, preserving order, and return the stored rows."""
        return self.table(name).replace(report.coalesce(1))

    def _verify_columns(
        self, name: str, df: DataFrame, expected: Sequence[str]
    ) -> None:
        run_checks(
            self.spark,
            {name: drop_metadata_columns(df)},
            [ExpectedColumns(name, expected)],
        ).raise_if_failed()
