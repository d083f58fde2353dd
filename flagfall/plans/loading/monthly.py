"""Incremental loading of monthly files into the fact table."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numbers import sum_money
from flagfall.functions.wallclock import month_start
from flagfall.operators.reshape import alias_columns
from flagfall.plans.loading.settling import without_superseded
from flagfall.plans.models.marts import Warehouse, build_trip_fact, trips_and_revenue
from flagfall.plans.quality.casts import fatal_columns
from flagfall.sources.filesystem import FileEntry, FileSystem
from flagfall.sources.literal import collect_bounded, create_literal_df
from flagfall.sources.monthly import (
    FILE_MONTH,
    FILE_NAME,
    SchemaGroup,
    file_month,
    find_files,
)
from flagfall.sources.stored import MAX_PARTITIONS, StoredTable

LEDGER = "loaded_files"
QUARANTINED_ROWS = "set_aside_rows"

_LEDGER_SCHEMA = (
    "file_month date, path string, size_bytes bigint, modified_ms bigint, "
    "fact_generation bigint, source_rows bigint"
)
_FILES_SCHEMA = f"file_month date, source_rows bigint, {FILE_NAME} string"
_SUMMED_COLUMNS = (
    f"{FILE_NAME} string, pickup_datetime timestamp_ntz, total_amount decimal(10,2)"
)


class LoadedFile(NamedTuple):
    """A ledger entry for one loaded file."""

    file_month: date
    path: str
    size_bytes: int
    modified_ms: int
    fact_generation: int
    source_rows: int | None = None

    @property
    def identity(self) -> tuple[str, int, int, int]:
        """A fingerprint that changes when the file is modified or the fact table is rebuilt."""
        return self.path, self.size_bytes, self.modified_ms, self.fact_generation


class MonthlyLoader:
    """Loads monthly files into a warehouse's fact table and tracks completed files in a ledger.

    A load replaces only the rows from its own source file, so late-arriving trips never overwrite
    an earlier file's rows, and then records the file in the ledger. New files are append-only.
    Loads are idempotent: one interrupted at any point can be rerun without losing or duplicating
    rows.

    A numeric value that does not fit its column type fails the load. With `quarantine`, such rows
    are quarantined unchanged and the rest of the file is loaded.
    """

    def __init__(
        self, warehouse: Warehouse, zones: DataFrame, quarantine: bool = False
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._zones = warehouse.current_zones(zones)
        self._ledger = warehouse.table(LEDGER)
        self._quarantine = quarantine

    def load(self, pattern: str, force: bool = False) -> list[str]:
        """Load one monthly file, or all that match a pattern, and return the paths loaded.

        Files that are already in the ledger and unchanged are skipped unless `force` is set.
        """
        files = find_files(self._spark, pattern)
        months = [file_month(file) for file in files]
        if None in months or len(set(months)) < len(months):
            raise ValueError(
                f"each file matching {pattern} needs a month of its own in its name"
            )
        loaded = {entry.identity for entry in self.finished_files().values()}
        pending = [
            file
            for file in files
            if force or self._describe(file).identity not in loaded
        ]
        for file in pending:
            self.record(self.write_rows(file))
        return [file.path for file in pending]

    def write_rows(self, file: FileEntry) -> LoadedFile:
        """Replace the file's rows in the fact table (the first step of a load)."""
        entry = self._describe(file)
        fact = self._warehouse.fact
        schema = self._spark.read.option("mergeSchema", True).parquet(file.path).schema
        raw_df = SchemaGroup(schema, [file]).read(self._spark)
        bad_cols = fatal_columns(raw_df)
        valid_df = raw_df.filter(F.size(bad_cols) == 0) if self._quarantine else raw_df
        incoming_df = build_trip_fact(valid_df, self._zones, keep=[FILE_NAME])
        if fact.exists():
            existing_df = fact.read(fact.partitions_of(incoming_df), hidden=True)
            incoming_df = without_superseded(self._warehouse, incoming_df, existing_df)
        fact.replace_where(
            F.col(FILE_NAME) == FileSystem(self._spark).name_in_url(file.path),
            incoming_df,
        )

        quarantine_table = self.set_aside(entry.file_month)
        if self._quarantine or quarantine_table.exists():
            quarantine_table.replace(
                raw_df.filter(F.size(bad_cols) > 0).withColumn(
                    "fatal_columns", bad_cols
                )
            )
        return entry._replace(source_rows=raw_df.count())

    def set_aside(self, month: date) -> StoredTable:
        """Return the quarantine table for the month's latest load.

        Rows keep the source file's schema, plus `fatal_columns`.
        """
        return self._warehouse.table(f"{QUARANTINED_ROWS}/{month:%Y-%m}")

    def record(self, *entries: LoadedFile) -> None:
        """Upsert entries into the ledger by file month (the second step of a load)."""
        ledger = self.finished_files() | {entry.file_month: entry for entry in entries}
        self._ledger.replace(
            create_literal_df(self._spark, ledger.values(), _LEDGER_SCHEMA)
        )

    def adopt(self, files: Sequence[FileEntry]) -> None:
        """Mark the source files of a freshly built fact table as loaded, so loads skip them."""
        self.record(*(self._describe(file) for file in files if file_month(file)))

    def finished_files(self) -> dict[date, LoadedFile]:
        """Return the ledger entries keyed by file month."""
        if not self._ledger.exists():
            return {}
        rows = collect_bounded(self._ledger.read(), MAX_PARTITIONS, "monthly files")
        return {row.file_month: LoadedFile(*row) for row in rows}

    def summary(self) -> DataFrame:
        """Return source, fact and late-arriving row counts and revenue for each loaded file."""
        fs = FileSystem(self._spark)
        fact = self._warehouse.fact
        entries = self.finished_files().values()
        files = [(e.file_month, e.source_rows, fs.name_in_url(e.path)) for e in entries]
        files = create_literal_df(self._spark, files, _FILES_SCHEMA)
        if fact.exists():
            fact_df = fact.read(hidden=True)
        else:
            fact_df = create_literal_df(self._spark, [], _SUMMED_COLUMNS)
        pickup_month = month_start(F.col("pickup_datetime")).alias("pickup_month")
        totals = fact_df.groupBy(FILE_NAME, pickup_month).agg(
            *alias_columns(trips_and_revenue())
        )
        late_trips = F.when(F.col("pickup_month") < F.col(FILE_MONTH), F.col("trips"))
        per_file = files.join(totals, FILE_NAME, "left").groupBy(
            FILE_MONTH, "source_rows"
        )
        return per_file.agg(
            F.zeroifnull(F.sum("trips")).alias("fact_rows"),
            F.zeroifnull(F.sum(late_trips)).alias("late_rows"),
            sum_money("revenue").alias("revenue"),
        )

    def _describe(self, file: FileEntry) -> LoadedFile:
        fs, path = FileSystem(self._spark), file.path
        state = fs.size(path), fs.modified_ms(path), self._warehouse.fact.generation()
        return LoadedFile(file_month(file), path, *state)
