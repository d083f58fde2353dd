"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.parquet import parquet_options


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session that has no such folder gets a temporary one instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    if not folder:
        if not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flagfall-")
    elif folder.startswith("file:") and not is_local:
        warnings.warn(
            f"{folder} must be mounted on every machine of the cluster", stacklevel=1
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"flagfall-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark)}/{app_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, page_rows: int | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    Prefer this to `truncate_lineage` for large data that benefits from column pruning or predicate
    pushdown. A smaller `page_rows` lets filters on sorted data skip more rows.
    """
    spark = df.sparkSession
    options = parquet_options(df)
    if page_rows:
        options["parquet.page.row.count.limit"] = str(page_rows)
    folder = new_scratch_path(spark, "spool")
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
