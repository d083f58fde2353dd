"""Small, deterministic samples of the monthly files for running a full build quickly."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.logic import all_matching_rules, any_of
from flagfall.functions.numbers import percent_share
from flagfall.operators.reshape import alias_columns
from flagfall.operators.sampling import sample_bottom_k
from flagfall.plans.models.dictionary import COVERAGE_END_EXCLUSIVE, VENDORS
from flagfall.plans.models.rules import RAW_RULES
from flagfall.plans.models.staging import with_trip_id
from flagfall.sources import monthly
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.layouts import NATURAL_KEY
from flagfall.sources.monthly import EXTENSION, FILE_MONTH, FILE_NAME

ROWS_PER_FILE = 10_000
ROWS_PER_ISSUE = 100
SUFFIX = "_ci"

_CURRENT = "current"

log = logging.getLogger(__name__)


def sample_trips(
    raw: DataFrame, group_col: str, size: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `size` trips with the lowest ids in each group.

    The output columns are `group_col`, `trip_id`, the natural key and `keep`. Ids are hashes, so
    the sample is deterministic and spread across the whole month.
    """
    keyed = with_trip_id(raw).select(group_col, "trip_id", *NATURAL_KEY, *keep)
    return sample_bottom_k(
        keyed, group_col, "trip_id", size, tie_break=[*NATURAL_KEY, *keep]
    )


def write_samples(
    spark: SparkSession, source: str, folder: str, size: int = ROWS_PER_FILE
) -> str:
    """Sample every monthly file into `<name>_ci.parquet` and return the samples' glob pattern.

    Each sample preserves its source file's schema, so builds also exercise schema drift. The
    pattern is stable across runs and matches only the samples from the last completed run.
    """
    schema_groups = monthly.find_schema_groups(spark, source)
    names = [monthly.file_stem(file) for group in schema_groups for file in group.files]
    if len(set(names)) < len(names):
        raise ValueError(
            f"samples are named after their files, so names must differ in {source}"
        )
    writers = [
        partial(_sample_schema_group, spark, group, size) for group in schema_groups
    ]
    return _replace_samples(spark, folder, writers)


def write_download_samples(
    spark: SparkSession,
    downloads: Mapping[str, DataFrame],
    folder: str,
    size: int = ROWS_PER_FILE,
) -> str:
    """Like `write_samples`, but sample each month of the named downloads without unpacking them."""
    writers = [
        partial(_sample_download, name, df, size) for name, df in downloads.items()
    ]
    return _replace_samples(spark, folder, writers)


def current_samples(folder: str) -> str:
    """Return the glob pattern for the latest samples written to `folder`."""
    return f"{folder}/{_CURRENT}/*{SUFFIX}{EXTENSION}"


def sample_dirty_tail(
    raw: DataFrame,
    size: int = ROWS_PER_ISSUE,
    after_coverage: date = COVERAGE_END_EXCLUSIVE,
) -> DataFrame:
    """Return the `size` trips with the lowest ids for each data quality issue.

    A uniform sample is likely to miss rare issues. Adding these rows exercises every check.
    """
    conditions = _quality_issue_conditions(after_coverage)
    issue = F.explode(F.split(all_matching_rules(conditions), ","))
    flagged = raw.filter(any_of(conditions.values())).withColumn("trait", issue)
    return sample_trips(flagged, "trait", size, keep=[FILE_MONTH])


def sample_fidelity(
    raw: DataFrame,
    size: int = ROWS_PER_FILE,
    after_coverage: date = COVERAGE_END_EXCLUSIVE,
) -> DataFrame:
    """Compare the frequency of each data quality issue between each file and its sample.

    `is_lost` flags issues that occur in the file but not in the sample.
    """
    conditions = _quality_issue_conditions(after_coverage)
    issue_counts = alias_columns(
        {name: F.count_if(cond) for name, cond in conditions.items()}
    )

    def count_issues(df: DataFrame, prefix: str) -> DataFrame:
        per_file = df.groupBy(FILE_MONTH).agg(F.count("*").alias("rows"), *issue_counts)
        return (
            per_file.unpivot(
                [FILE_MONTH, "rows"], list(conditions), "trait", f"{prefix}_hits"
            )
            .withColumn(
                f"{prefix}_pct", percent_share(F.col(f"{prefix}_hits"), F.col("rows"))
            )
            .drop("rows")
        )

    sample_counts = count_issues(sample_trips(raw, FILE_MONTH, size), "sample")
    return (
        count_issues(raw, "source")
        .join(sample_counts, [FILE_MONTH, "trait"])
        .select(
            FILE_MONTH,
            "trait",
            "source_hits",
            "sample_hits",
            "source_pct",
            "sample_pct",
        )
        .withColumn("is_lost", (F.col("source_hits") > 0) & (F.col("sample_hits") == 0))
    )


def _quality_issue_conditions(after_coverage: date) -> dict[str, Column]:
    return {
        "reversed_times": RAW_RULES.reversed_times(),
        "negative_total": RAW_RULES.negative_total(),
        "zero_distance": RAW_RULES.zero_distance(),
        "before_2009": RAW_RULES.before_records(),
        "post_coverage": ~RAW_RULES.picked_up_before(after_coverage),
        "unlisted_vendor": ~F.col(RAW_RULES.vendor).isin(*VENDORS),
    }


def _replace_samples(
    spark: SparkSession, folder: str, writers: Sequence[Callable]
) -> str:
    """Write samples to a staging directory, promote it to current, and log its manifest.

    The previous samples are archived under `superseded`, outside the glob pattern.
    """
    fs = FileSystem(spark)
    run_id = uuid.uuid4().hex[:12]
    staging_dir = f"{folder}/_draft-{run_id}"
    current_dir = f"{folder}/{_CURRENT}"
    run_concurrently(spark, [partial(writer, staging_dir) for writer in writers])
    if fs.glob(current_dir):
        fs.move(current_dir, f"{folder}/superseded/{run_id}")
    fs.move(staging_dir, current_dir)

    pattern = current_samples(folder)
    for name, row_count, size_bytes in monthly.file_manifest(
        spark, pattern
    ).toLocalIterator():
        log.info("%s: %d rows, %d bytes", name, row_count, size_bytes)
    return pattern


def _sample_preserving_schema(rows: DataFrame, group_col: str, size: int) -> DataFrame:
    """`sample_trips` with the rows' own columns and types."""
    packed = rows.withColumn("_row", F.struct(*rows.drop(group_col).columns))
    return sample_trips(packed, group_col, size, keep=["_row"]).select(
        "_row.*", group_col
    )


def _sample_download(name: str, rows: DataFrame, size: int, folder: str) -> None:
    monthly.write_monthly_files(
        _sample_preserving_schema(rows, FILE_MONTH, size), folder, name, SUFFIX
    )


def _sample_schema_group(
    spark: SparkSession, layout: monthly.SchemaGroup, size: int, folder: str
) -> None:
    sample = _sample_preserving_schema(layout.read(spark), FILE_NAME, size)
    written_paths = monthly.write_file_per_value(
        sample,
        FILE_NAME,
        folder,
        lambda name: unquote(name).removesuffix(EXTENSION) + SUFFIX,
    )
    for file in layout.files:
        path = f"{folder}/{monthly.file_stem(file)}{SUFFIX}{EXTENSION}"
        if path not in written_paths:
            monthly.write_empty_file(spark, layout.schema, path)
