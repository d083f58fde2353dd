"""Versioned Parquet tables with atomic writes: readers never see missing, partial or duplicate data.

Overwriting a folder in place deletes the old rows before the new ones are committed. Instead, each
write goes to a new folder under `data/`. Once Spark has finished, a small manifest listing the
table's current folders is committed under `versions/`. An interrupted write leaves the table
unchanged and is safe to retry. A table supports one writer at a time.

Columns whose names start with an underscore hold writer metadata and are hidden from readers.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.functions.logic import null_as_false
from flagfall.functions.wallclock import month_start
from flagfall.operators.reshape import conform_schema, union_by_name
from flagfall.sizing import with_small_tasks
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.literal import collect_bounded, create_literal_df
from flagfall.sources.parquet import persistent_file_options, parquet_options
from flagfall.sources.views import create_view, build_folders_query

Transform = Callable[[DataFrame], DataFrame]

# Enough for more than 10,000 years of daily partitions.
MAX_PARTITIONS = 4_000_000

_SMALL_FILE_BYTES = 16 * 2**20
_TARGET_FILE_BYTES = 128 * 2**20

# Below this size, a rewrite also shuffles the retained rows, to produce one file per partition.
_GATHERED_BYTES = 8 * 2**20

_PARTITION = "partition"
_MONTH = "month"

# The partition name Spark writes for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A partitioning scheme: its name and the expression that computes a row's partition value.

    The value need not be a column of the table. Partitions are named by their value cast to string.
    If `value` is a plain string, all rows are written to a single partition with that name.

    With `loads_by_month`, the value is a day, but loads write monthly partitions to avoid a shuffle.
    The first merge into a month splits it by day, so later merges rewrite only the affected days.
    """

    name: str
    value: Column | str
    loads_by_month: bool = False


_UNPARTITIONED = Partitioning("nothing", "all")


def by_month_of(column: str) -> Partitioning:
    """Partition by the calendar month of a date or timestamp column."""
    return Partitioning(f"month of {column}", month_start(F.col(column)))


def by_day_of(*columns: str) -> Partitioning:
    """Partition by the date of the first non-null timestamp column."""
    day = F.coalesce(*columns).cast("date")
    return Partitioning(f"day of {' or '.join(columns)}", day, loads_by_month=True)


def rebalance_by(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Shuffle rows with the same value into one task, splitting large groups across several."""
    return (
        df.withColumn("_place", partition_expr)
        .hint("rebalance", "_place")
        .drop("_place")
    )


def metadata_columns(df: DataFrame) -> list[str]:
    """Return the names of the underscore-prefixed metadata columns."""
    return [name for name in df.columns if name.startswith("_")]


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the metadata columns, if any."""
    return df.drop(*names) if (names := metadata_columns(df)) else df


@dataclass(frozen=True)
class _Version:
    number: int = 0
    partitioning: str = ""
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    generation: int = 0
    last_batch: int | None = None


class StoredTable:
    """A versioned table at `path` whose partitions can be read and overwritten individually.

    `metadata_types` maps metadata columns to their types. They are null if a write omits them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        metadata_types: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark)
        self._partitioning = partitioning or _UNPARTITIONED
        self._bookkeeping = metadata_types or {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def generation(self) -> int:
        """Return the number of times the table has been fully overwritten."""
        return self._current().generation

    def read(
        self, partitions: Collection[str] | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(version.schema)
        if folders := self._folders(version, partitions):
            df = self.spark.read.schema(schema).parquet(*folders)
        else:
            df = create_literal_df(self.spark, [], schema)
        return df if hidden else drop_metadata_columns(df)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that cover the partition values in `df`."""
        values_df = df.select(
            F.lit(self._partitioning.value).alias(_PARTITION)
        ).distinct()
        values_df = values_df.select(
            F.coalesce(F.col(_PARTITION).cast("string"), F.lit(_NULL_PARTITION))
        )
        names = {
            name for (name,) in collect_bounded(values_df, MAX_PARTITIONS, "partitions")
        }
        if self._partitioning.loads_by_month:
            names |= set(map(_month_partition, names))
        return sorted(names & self._current().folders.keys())

    def partitions_between(self, start_date: date, end_date: date) -> list[str]:
        """Return the partitions of a day-partitioned table that overlap the inclusive date range."""
        day_range = start_date.isoformat(), end_date.isoformat()
        ranges = day_range, tuple(map(_month_partition, day_range))
        partitions = sorted(self._current().folders)
        return [
            name
            for name in partitions
            if any(low <= name <= high for low, high in ranges)
        ]

    def replace(
        self, df: DataFrame, split: bool = False, clustered: bool = False
    ) -> DataFrame:
        """Overwrite the whole table with `df` and return the new snapshot.

        `split` writes daily partitions directly. This shuffles unless `df` is `clustered` by day.
        """
        version = self._current()
        df = self._gather(df) if split and not clustered else df
        self._write(
            df, _Version(version.number, generation=version.generation + 1), split
        )
        return self.read()

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        split: bool = False,
        kept: DataFrame | None = None,
    ) -> None:
        """Atomically clear the given partitions and insert `df`. No other partition is rewritten.

        Rows are partitioned by day if `split` is set or they replace daily partitions. `kept` holds
        rows to retain, read directly from those partitions, so writing them back needs no shuffle.
        """
        version = self._current()
        split = split or not all(map(_is_month, partitions))
        self._rewrite(version, self._folders(version, partitions), df, split, kept)

    def update_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the partitions with updated rows read from those same partitions."""
        self.replace_partitions(partitions, df.limit(0), kept=df)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Atomically delete the rows that match `condition` and insert `df`.

        Only folders with matching rows are rewritten, not other folders in the same partitions.
        """
        version = self._current()
        folders = self._folders_with(condition) if version.folders else []
        if not folders:
            self.append(df)
            return
        existing_df = self.spark.read.schema(
            StructType.fromJson(version.schema)
        ).parquet(*folders)
        split = not all(_is_month(folder.rpartition("/")[2]) for folder in folders)
        self._rewrite(
            version, folders, df, split, existing_df.filter(~null_as_false(condition))
        )

    def append(
        self, df: DataFrame, split: bool = False, transform: Transform | None = None
    ) -> None:
        """Atomically append `df`. `transform` adds derived columns after any shuffle."""
        df = self._gather(df) if split else df
        self._write(transform(df) if transform else df, self._current(), split)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping a retry of the last one. Assumes one stream per table."""
        version = self._current()
        if batch_id != version.last_batch:
            self._write(df, replace(version, last_batch=batch_id), split=False)

    def publish_as(self, view_name: str) -> None:
        """Register a catalog view, such as 'marts.trips', that is refreshed after every write.

        Other sessions and BI tools then switch to each new version atomically.
        """
        if not self._files.glob(f"{self.path}/views/{view_name}"):
            self._files.write_text(f"{self.path}/views/{view_name}", "")
        if self.exists():
            self._point_views(self._current())

    def compact(self) -> None:
        """Compact partitions made up of small files, as produced by appends and outlier dates."""
        version = self._current()
        for name in version.folders:
            df = self.read([name], hidden=True)
            file_count = len(df.inputFiles())
            total_bytes = sum(map(self._files.size, self._folders(version, [name])))
            if file_count > 1 and total_bytes / file_count < _SMALL_FILE_BYTES:
                target = StoredTable(
                    self.spark, self.path, Partitioning(version.partitioning, name)
                )
                target.replace_partitions(
                    [name], df.repartition(1 + total_bytes // _TARGET_FILE_BYTES)
                )

    def folders(self) -> list[str]:
        """Return the current version's Parquet folders, for external tools to read."""
        return self._folders(self._current())

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, for a retention job to expire."""
        current, superseded = set(self.folders()), []
        for write_dir in self._files.glob(f"{self.path}/data/*"):
            folder = f"{self.path}/data/{write_dir.name}"
            subfolders = {
                f"{folder}/{entry.name}" for entry in self._files.glob(f"{folder}/*")
            }
            superseded += (
                sorted(subfolders - current) if subfolders & current else [folder]
            )
        return superseded

    def _folders(
        self, version: _Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        names = (
            version.folders
            if partitions is None
            else set(partitions) & set(version.folders)
        )
        return [
            f"{self.path}/{path}"
            for name in sorted(names)
            for path in version.folders[name]
        ]

    def _folders_with(self, condition: Column) -> list[str]:
        folder_expr = F.substring_index(
            F.substring_index(F.input_file_name(), "/", -4), "/", 3
        )
        folders_df = (
            self.read(hidden=True).filter(condition).select(folder_expr).distinct()
        )
        folder_rows = collect_bounded(folders_df, MAX_PARTITIONS, "folders")
        return sorted(f"{self.path}/{unquote(path)}" for (path,) in folder_rows)

    def _current(self) -> _Version:
        latest = self._files.last_match(f"{self.path}/versions/*.json")
        return (
            _Version(**json.loads(self._files.read_text(latest)))
            if latest
            else _Version()
        )

    def _require_fit(self, version: _Version, df: DataFrame) -> None:
        if version.partitioning != self._partitioning.name:
            raise ValueError(
                f"{self.path} is split by {version.partitioning}, not by {self._partitioning.name}"
            )
        if _types(StructType.fromJson(version.schema)) != _types(df.schema):
            raise ValueError(
                f"the rows do not have the columns and types of {self.path}"
            )

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value, so that each task does not write a file per partition."""
        value = self._partitioning.value
        return (
            df.hint("rebalance") if isinstance(value, str) else rebalance_by(df, value)
        )

    def _rewrite(
        self,
        version: _Version,
        folders: Collection[str],
        df: DataFrame,
        split: bool,
        kept: DataFrame | None,
    ) -> None:
        """Commit a version that replaces `folders` with the rows of `df` and `kept`."""
        cumulative_sizes = accumulate(map(self._files.size, folders))
        if kept is not None and all(
            size < _GATHERED_BYTES for size in cumulative_sizes
        ):
            df, kept = union_by_name([kept, df]), None
        df = self._gather(df) if split else df
        df = df if kept is None else union_by_name([kept, df])

        removed_folders = set(folders)
        retained_folders = {}
        for name, paths in version.folders.items():
            if remaining := [
                path for path in paths if f"{self.path}/{path}" not in removed_folders
            ]:
                retained_folders[name] = remaining
        self._write(df, replace(version, folders=retained_folders), split)

    def _write(self, df: DataFrame, base_version: _Version, split: bool) -> None:
        """Write `df` and commit the next version, adding its folders to those of `base_version`."""
        df = conform_schema(df, self._bookkeeping)
        if base_version.schema:
            self._require_fit(base_version, df)
        write_dir = f"data/{uuid.uuid4().hex[:12]}"
        self._write_folders(df, f"{self.path}/{write_dir}", split)

        folders = dict(base_version.folders)
        for entry in self._files.glob(f"{self.path}/{write_dir}/*"):
            name = unquote(entry.name.removeprefix(f"{_PARTITION}="))
            folders[name] = [*folders.get(name, []), f"{write_dir}/{entry.name}"]
        version = replace(
            base_version,
            number=base_version.number + 1,
            partitioning=self._partitioning.name,
            schema=base_version.schema or df.schema.toNullable().jsonValue(),
            folders=folders,
        )
        temp_manifest = f"{self.path}/{write_dir}/_version.json"
        self._files.write_text(temp_manifest, json.dumps(asdict(version)))
        self._files.move(
            temp_manifest, f"{self.path}/versions/{version.number:010d}.json"
        )
        self._point_views(version)

    def _write_folders(self, df: DataFrame, folder: str, split: bool) -> None:
        value = self._partitioning.value
        partition_col = _PARTITION
        options = parquet_options(df) | persistent_file_options()
        if isinstance(value, str):
            df.write.options(**options).parquet(f"{folder}/{partition_col}={value}")
            return
        if self._partitioning.loads_by_month and not split:
            value, partition_col = month_start(value), _MONTH
        df = with_small_tasks(df.select("*", value.alias(partition_col)))
        df.write.options(**options).partitionBy(partition_col).parquet(folder)

    def _point_views(self, version: _Version) -> None:
        for view in self._files.glob(f"{self.path}/views/*"):
            folders = [path for paths in version.folders.values() for path in paths]
            query = build_folders_query(
                self._files.absolute(self.path), folders, self.read([]).dtypes
            )
            create_view(self.spark, view.name, query)


def _is_month(partition: str) -> bool:
    return partition.startswith(f"{_MONTH}=")


def _month_partition(day: str) -> str:
    return f"{_MONTH}={day if day == _NULL_PARTITION else day[:-2] + '01'}"


def _types(schema: StructType) -> dict:
    return {column.name: column.dataType for column in schema.toNullable()}
