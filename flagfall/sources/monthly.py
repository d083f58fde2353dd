"""Read and write monthly Parquet files with schema drift in columns, column order and types.

A monthly file is a single Parquet file or a directory of part files, with the month in its name,
as in `yellow_trips_2026-01.parquet`.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.concurrency import run_concurrently
from flagfall.operators.reshape import union_by_name
from flagfall.sizing import with_small_tasks
from flagfall.sources.filesystem import FileEntry, FileSystem
from flagfall.sources.literal import create_literal_df
from flagfall.sources.parquet import persistent_file_options

FILE_MONTH = "file_month"
FILE_NAME = "_file_name"
EXTENSION = ".parquet"

_MONTH_PATTERN = r"\d{4}-\d{2}"


def file_stem(file: FileEntry) -> str:
    """Return the file name without its extension."""
    return file.name.removesuffix(EXTENSION)


def file_prefix(file: FileEntry) -> str:
    """Return the part of the file name before the month."""
    return re.split(f"_?{_MONTH_PATTERN}", file_stem(file))[0]


def file_month(file: FileEntry) -> date | None:
    """Return the first day of the month in the file name, or None if it has no valid month."""
    match = re.search(_MONTH_PATTERN, file.name)
    try:
        return date.fromisoformat(f"{match[0]}-01") if match else None
    except ValueError:
        return None


@dataclass(frozen=True)
class SchemaGroup:
    """Monthly files that share a schema and can be read in a single scan."""

    schema: StructType
    files: Sequence[FileEntry]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files and append a URL-encoded `_file_name` column."""
        file_path = F.col("_metadata.file_path")
        if self.files[0].is_folder:
            file_name = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
        else:
            file_name = F.substring_index(file_path, "/", -1)
        df = spark.read.schema(self.schema).parquet(*(file.path for file in self.files))
        return df.select("*", file_name.alias(FILE_NAME))


def find_files(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the monthly files that match a glob pattern, oldest first."""
    files = FileSystem(spark).glob(pattern)
    if not files:
        raise FileNotFoundError(f"no monthly file matches {pattern}")
    return sorted(files, key=lambda file: file_month(file) or date.min)


def find_schema_groups(spark: SparkSession, pattern: str) -> list[SchemaGroup]:
    """Group the matching files by schema, newest first, reading only their Parquet footers."""

    def read_schema(file: FileEntry) -> StructType:
        return spark.read.option("mergeSchema", True).parquet(file.path).schema

    files = find_files(spark, pattern)[::-1]
    schemas = run_concurrently(spark, [partial(read_schema, file) for file in files])
    groups = defaultdict(list)
    for file, schema in zip(files, schemas):
        groups[schema, file.is_folder].append(file)
    return [
        SchemaGroup(schema, group_files) for (schema, _), group_files in groups.items()
    ]


def read_monthly_files(
    spark: SparkSession, pattern: str, with_name: bool = False
) -> DataFrame:
    """Union all matching files, deriving `file_month` from the file name where it is missing.

    Columns are matched case-insensitively by name and follow the newest file's order. Missing
    columns are filled with null and differing types are widened. Spark's `mergeSchema` rejects
    such types, so each schema group is scanned separately. `with_name` also keeps `_file_name`.
    """
    df = union_by_name(
        [group.read(spark) for group in find_schema_groups(spark, pattern)]
    )
    month = F.regexp_extract(FILE_NAME, _MONTH_PATTERN, 0).try_cast("date")
    if FILE_MONTH in df.columns:
        month = F.coalesce(FILE_MONTH, month)
    df = df.withColumn(FILE_MONTH, month)
    return df if with_name else df.drop(FILE_NAME)


def write_file_per_value(
    df: DataFrame, partition_col: str, folder: str, make_stem: Callable[[str], str]
) -> list[str]:
    """Write one Parquet directory per `partition_col` value in a single job and return the paths.

    `make_stem` maps each value, as a string, to its file stem. The partition column is not stored.
    Each output becomes visible only once it is complete, and must not already exist.
    """
    fs = FileSystem(df.sparkSession)
    staging_dir = f"{folder}/_drafts-{uuid.uuid4().hex[:12]}"
    df = with_small_tasks(df.withColumnRenamed(partition_col, "output_file"))
    df.write.options(**persistent_file_options()).partitionBy("output_file").parquet(
        staging_dir
    )
    paths = []
    for partition_dir in fs.glob(f"{staging_dir}/*"):
        value = unquote(partition_dir.name.partition("=")[2])
        paths.append(f"{folder}/{make_stem(value)}{EXTENSION}")
        fs.move(partition_dir.path, paths[-1])
    return paths


def write_empty_file(spark: SparkSession, schema: StructType, path: str) -> str:
    """Write an empty Parquet file with the given schema and return its path."""
    create_literal_df(spark, [], schema).write.parquet(path)
    return path


def write_monthly_files(
    download: DataFrame,
    folder: str,
    prefix: str,
    suffix: str = "",
    keep_layout: bool = True,
) -> list[str]:
    """Split a download by `file_month` into `<prefix>_<yyyy-mm><suffix>.parquet` files.

    Returns the paths, oldest first. With `keep_layout`, an empty download produces one schema-only
    file with 'empty' in place of the month.
    """

    def make_stem(month_start: str) -> str:
        return f"{prefix}_{month_start.removesuffix('-01')}{suffix}"

    paths = write_file_per_value(download, FILE_MONTH, folder, make_stem)
    if paths or not keep_layout:
        return paths
    path = f"{folder}/{make_stem('empty')}{EXTENSION}"
    return [
        write_empty_file(download.sparkSession, download.drop(FILE_MONTH).schema, path)
    ]


def _readable_stem(file_name: Column) -> Column:
    """Decode `_file_name` from `SchemaGroup.read` and strip its extension to match `file_stem`."""
    decoded_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded_name, re.escape(EXTENSION) + "$", "")


def file_manifest(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the row count and size in bytes of each matching file, followed by a 'total' row."""
    fs = FileSystem(spark)
    schema_groups = find_schema_groups(spark, pattern) if fs.glob(pattern) else []
    schema = "file_name string, row_count bigint, size_bytes bigint"
    if not schema_groups:
        return create_literal_df(spark, [("total", 0, 0)], schema)
    counts = (
        union_by_name([group.read(spark).select(FILE_NAME) for group in schema_groups])
        .groupBy(FILE_NAME)
        .agg(F.count("*").alias("row_count"))
        .withColumn("file_name", _readable_stem(F.col(FILE_NAME)))
    )
    sizes = [
        (file_stem(f), 0, fs.size(f.path))
        for group in schema_groups
        for f in group.files
    ]
    return (
        union_by_name([create_literal_df(spark, sizes, schema), counts])
        .rollup("file_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .coalesce(1)
        .sortWithinPartitions(F.asc_nulls_last("file_name"))
        .fillna({"file_name": "total"})
    )
