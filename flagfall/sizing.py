"""Partition sizing that keeps per-task memory constant as tables grow."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# A trip takes 20 bytes in Parquet but 300 in a sort or hash map, so 128 MB splits would spill.
_AT_MOST = {
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
}
# One open writer per day of the month, plus a few for out-of-month rows, avoids a sort on write.
_MIN_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 40}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_INITIAL_PARTITIONS = 512


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return an equivalent session whose scans use small splits wherever they are consumed."""
    overrides = _split_size_overrides(spark)
    return _clone_session(spark, overrides) if overrides else spark


def with_small_tasks(df: DataFrame) -> DataFrame:
    """Return `df` in a session tuned to sort, aggregate and write without spilling.

    Shuffles start with many partitions for AQE to coalesce, and partitioned writes skip the sort.
    This also applies to DataFrames derived from the result. New reads in that session use small
    splits, while existing scans in `df` keep the split size of the session that created them.
    """
    conf = df.sparkSession.conf
    overrides = _split_size_overrides(df.sparkSession)
    overrides |= {
        key: minimum
        for key, minimum in _MIN_SETTINGS.items()
        if int(conf.get(key)) < minimum
    }
    if (
        int(
            conf.get(_INITIAL_PARTITIONS_KEY, None) or conf.get(_SHUFFLE_PARTITIONS_KEY)
        )
        < _MIN_INITIAL_PARTITIONS
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = _MIN_INITIAL_PARTITIONS
    return with_settings(df, overrides) if overrides else df


def with_settings(df: DataFrame, overrides: Mapping[str, int]) -> DataFrame:
    """Return a batch or streaming DataFrame in a cloned session with `overrides` applied."""
    spark = df.sparkSession
    cloned_session = _clone_session(df.sparkSession, overrides)
    view_name = f"rows_{uuid.uuid4().hex}"
    # Add a no-op filter, because dropping a view of `df` itself would also uncache `df`.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _split_size_overrides(spark: SparkSession) -> dict[str, int]:
    return {
        key: limit
        for key, limit in _AT_MOST.items()
        if _parse_bytes(spark.conf.get(key)) > limit
    }


def _clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    cloned_session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if spark.conf.isModifiable(key) or cloned_session.conf.get(key, None) is None:
            cloned_session.conf.set(key, value)
    return cloned_session


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as '128m' or '134217728b', into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** (1 + "kmgtp".index(size[-1]))
    )
