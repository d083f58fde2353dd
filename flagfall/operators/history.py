"""Slowly changing dimension (SCD Type 2) history built from each key's records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import all_matching_rules
from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.operators.skew import HOT_KEY_ROWS, split_hot_keys
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet


def build_version_history(
    records: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return a version for each key's first record and each record that differs from the previous.

    `order_by` starts with the valid-from time; records that tie on all of `order_by` must be
    duplicates. Returns the key, `version_no`, the `order_by` columns, `valid_to` (the next
    version's start) and `changed_columns`, the tracked columns that differ (compared null-safely).
    """
    records = records.select(
        key, *order_by, *tracked_cols, F.lit(False).alias("_is_context")
    )
    regular_df, hot_df = split_hot_keys(records, key, hot_key_rows)
    versions = _build_versions(regular_df, [key], order_by, tracked_cols)
    if hot_df is None:
        return versions
    return versions.unionByName(
        _build_hot_key_versions(hot_df, key, order_by, tracked_cols)
    )


def _build_versions(
    records: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build versions per window partition. Context records are only used for change detection."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    has_previous = F.col("_previous").isNotNull()
    changed_cols = all_matching_rules(
        {
            name: ~F.col(name).eqNullSafe(F.col("_previous")[name])
            for name in tracked_cols
        }
    )
    return (
        records.withColumn("_previous", F.lag(F.struct(*tracked_cols)).over(window))
        .withColumn("changed_columns", F.when(has_previous, changed_cols).otherwise(""))
        .filter(
            ~F.col("_is_context") & (~has_previous | (F.col("changed_columns") != ""))
        )
        .select(
            *partition_by,
            F.row_number().over(window).alias("version_no"),
            *order_by,
            F.lead(order_by[0]).over(window).alias("valid_to"),
            "changed_columns",
        )
    )


def _build_hot_key_versions(
    records: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Range-partition hot keys' records, build versions per range, then link them across ranges."""
    partitioned = materialize_to_parquet(
        records.distinct()
        .repartitionByRange(key, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    last_record = F.max_by(
        F.struct(key, *order_by, *tracked_cols), F.struct(key, *order_by)
    )
    context = (
        partitioned.groupBy((F.col("_range") + 1).alias("_range"))
        .agg(last_record.alias("_last"))
        .select("_last.*", F.lit(True).alias("_is_context"), "_range")
    )
    versions = materialize_to_parquet(
        _build_versions(
            partitioned.unionByName(context), [key, "_range"], order_by, tracked_cols
        )
    )

    range_window = Window.partitionBy(key).orderBy("_range")
    range_offsets = (
        versions.groupBy(key, "_range")
        .agg(F.count("*").alias("_versions"), F.min(order_by[0]).alias("_start"))
        .select(
            key,
            "_range",
            (F.sum("_versions").over(range_window) - F.col("_versions")).alias(
                "_earlier"
            ),
            F.lead("_start").over(range_window).alias("_next_start"),
        )
    )
    range_offsets = broadcast_if_small(truncate_lineage(range_offsets))
    return join_null_safe(versions, range_offsets, [key, "_range"], "inner").select(
        key,
        (F.col("_earlier") + F.col("version_no")).cast("int").alias("version_no"),
        *order_by,
        F.coalesce("valid_to", "_next_start").alias("valid_to"),
        "changed_columns",
    )
