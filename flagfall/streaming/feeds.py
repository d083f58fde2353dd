"""Streaming sources for landing files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.reshape import conform_schema
from flagfall.sizing import with_small_splits
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.layouts import (
    DELIVERY_TYPES,
    LEGACY_TYPES,
    RAW_TRIP_TYPES,
    as_ddl,
)
from flagfall.sources.monthly import EXTENSION, FILE_NAME, find_schema_groups


def read_trip_stream(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new trip files that match a glob pattern, conformed to the raw schema.

    Each row carries its monthly file's `_file_name`. Files with the wider legacy column types use a
    separate reader. They are detected when the stream is created, so a legacy file that lands while
    a job is running fails that job and is picked up on restart.
    """
    path = F.col("_metadata.file_path")
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    file_name = F.when(parent.endswith(EXTENSION), parent).otherwise(
        F.substring_index(path, "/", -1)
    )
    # An empty list would be constant-folded, and Spark would then filter rows but not prune files.
    is_legacy = file_name.isin("", *_find_legacy_files(spark, pattern))

    def read_files(types: Mapping[str, str], file_filter: Column) -> DataFrame:
        stream_df = _read_file_stream(spark, pattern, types, files_per_batch).filter(
            file_filter
        )
        return conform_schema(
            stream_df.withColumn(FILE_NAME, file_name), RAW_TRIP_TYPES
        )

    return read_files(RAW_TRIP_TYPES, ~is_legacy).union(
        read_files(RAW_TRIP_TYPES | LEGACY_TYPES, is_legacy)
    )


def read_delivery_stream(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream redelivered records from existing and new files that match a glob pattern."""
    return _read_file_stream(spark, pattern, DELIVERY_TYPES, files_per_batch)


def _read_file_stream(
    spark: SparkSession,
    pattern: str,
    types: Mapping[str, str],
    files_per_batch: int | None,
) -> DataFrame:
    # Use small splits: a task with more months than open file writers sorts the rest of its split.
    reader = with_small_splits(spark).readStream.schema(as_ddl(types))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _find_legacy_files(spark: SparkSession, pattern: str) -> list[str]:
    fs = FileSystem(spark)
    return [
        fs.name_in_url(file.path)
        for group in (find_schema_groups(spark, pattern) if fs.glob(pattern) else [])
        if any(
            LEGACY_TYPES.get(c.name.lower()) == c.dataType.simpleString()
            for c in group.schema
        )
        for file in group.files
    ]
