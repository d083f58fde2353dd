"""Detection of hot keys too large for one task, for work that cannot be pre-aggregated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.sources.scratch import truncate_lineage

HOT_KEY_ROWS = 20_000

_SAMPLES_PER_HOT_KEY = 20


def split_hot_keys(
    df: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys (None if there are none).

    A key is hot if it has about `hot_key_rows` rows or more. Every row is in exactly one output.
    Key counts are estimated from a sample, so a key near the threshold may be misclassified, which
    affects performance but not correctness.
    """
    sample = df.select(key).sample(
        min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows), seed=0
    )
    key_counts = sample.groupBy(key).agg(F.count("*").alias("_sightings"))
    hot_keys = key_counts.filter(
        F.col("_sightings") >= min(hot_key_rows, _SAMPLES_PER_HOT_KEY)
    )
    hot_keys = truncate_lineage(hot_keys.select(key))
    if hot_keys.isEmpty():
        return df, None
    hot_keys = broadcast_if_small(hot_keys)
    return join_null_safe(df, hot_keys, [key], "left_anti"), join_null_safe(
        df, hot_keys, [key], "left_semi"
    )
