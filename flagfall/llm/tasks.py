"""Helpers for running NumPy code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.arrays import find_runs
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    zip_path = new_scratch_path(spark, "library") + ".zip"
    fs = FileSystem(spark)
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    sc.addPyFile(fs.last_match(zip_path))
    _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Iterable[pa.Array]], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that concatenates the arrays `func` yields for each batch."""
    ship_library(spark)

    def evaluate(*columns):
        return pa.concat_arrays(list(func(*columns)))

    # Nondeterministic, so the optimiser does not duplicate the call in every filter on its result.
    return F.arrow_udf(evaluate, data_type).asNondeterministic()


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce small, compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def split_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches that are sorted by `keys` into single-key slices, yielding (key, slice)."""
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, length in zip(*find_runs(*key_columns)):
            yield tuple(column[start] for column in key_columns), batch.slice(
                start, length
            )
