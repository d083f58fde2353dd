"""Deterministic sampling that is independent of row order and input partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.sources.scratch import truncate_lineage

_INITIAL_OVERSAMPLING = 2
_OVERSAMPLING_GROWTH = 8
_NUM_SALT_BUCKETS = 32


def sample_bottom_k(
    df: DataFrame, by: str, hash_column: str, k: int, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` rows with the lowest hex `hash_column` per group, or all rows if it has fewer.

    Hashes are uniformly distributed, so a hash threshold can be estimated from each group's row
    count. Only the candidates below it, about `2 * k` rows regardless of group size, are shuffled.
    The threshold is raised until every group has enough candidates, so the result is exact.
    """
    if k < 1:
        raise ValueError("a sample needs at least one row")
    group_sizes = truncate_lineage(
        df.groupBy(by).agg(F.count("*").alias("_group_rows"))
    )
    lookup = broadcast_if_small(group_sizes)
    target_rows = _INITIAL_OVERSAMPLING * k
    while True:
        fraction = target_rows / F.col("_group_rows")
        threshold = F.when(
            fraction < 1,
            F.lower(F.lpad(F.hex((fraction * 16**15).cast("bigint")), 15, "0")),
        )
        joined = join_null_safe(
            df, lookup.select(by, threshold.alias("_cut")), [by], "left"
        )
        candidates = truncate_lineage(
            joined.filter(F.isnull("_cut") | (F.col(hash_column) < F.col("_cut")))
        )
        required = group_sizes.filter(fraction < 1).select(
            by, F.lit(k).alias("_lacking")
        )
        shortfall = required.union(candidates.select(by, F.lit(-1))).groupBy(by)
        if (
            shortfall.agg(F.sum("_lacking").alias("_lacking"))
            .filter("_lacking > 0")
            .isEmpty()
        ):
            break
        target_rows *= _OVERSAMPLING_GROWTH

    def take_bottom_k(input_df: DataFrame, *partition_by: str) -> DataFrame:
        ordering = [F.col(name).asc_nulls_last() for name in (hash_column, *tie_break)]
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*ordering)
        )
        return input_df.withColumn("_position", row_number).filter(
            F.col("_position") <= k
        )

    # Any number of duplicate rows can fall below the threshold, so first reduce the candidates
    # within salted buckets to avoid skew.
    salted = candidates.drop("_cut").withColumn("_heat", F.spark_partition_id())
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while num_buckets > 1:
        salted = take_bottom_k(
            salted.withColumn("_heat", F.col("_heat") % num_buckets), by, "_heat"
        )
        num_buckets //= _NUM_SALT_BUCKETS
    return take_bottom_k(salted, by).drop("_heat", "_position")
