"""Exact order statistics without collecting all of a group's values in one task.

Spark's `median` and `percentile` merge all of a group's values in one task's memory. This module
counts values in narrow, order-preserving buckets to locate the bucket containing each target
position. Only that bucket's distinct values are sorted, and if there are still too many for one
task, the bucket is subdivided.

Internally, a group is a set of contiguous *ranges* of its sorted values. A row represents `_n`
equal values and carries its range's `_start` position and, once known, the group's `n_values`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of
from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.operators.reshape import alias_columns, stack_rows, union_by_name
from flagfall.sources.scratch import truncate_lineage

Position = Callable[[Column], Column]

MAX_SORTED_VALUES = 100_000

# Buckets per power of two. At the first resolution, 270,000 buckets cover all doubles. Each later
# resolution splits a bucket into 65,536, and the last leaves about 16,000 doubles per bucket.
_RESOLUTIONS = (2**6, 2**22, 2**38)
_EXPONENT_LOWER_BOUND = -1100


def values_at_positions(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    repetitive: bool = False,
) -> DataFrame:
    """Return the values at the given positions of each group, sorted ascending and ignoring nulls.

    Each position is zero-based and is a function of the group's value count. Returns `by`,
    that count as `n_values`, and one column per position.

    The input is scanned twice to reduce the shuffle. Set `repetitive` for low-cardinality values
    such as prices, which are cheaper to count in a single scan. The result is the same either way.
    """
    position_matches = {
        name: position(F.col("n_values")).between(
            F.col("_end") - F.col("_n"), F.col("_end") - 1
        )
        for name, position in positions.items()
    }
    initial_range = {
        "_n": F.lit(1),
        "_start": F.lit(0),
        "n_values": F.lit(None).cast("bigint"),
    }
    candidates = df.filter(F.col(value_col).isNotNull()).select(
        *by, value_col, *alias_columns(initial_range)
    )

    for resolution in (None, *_RESOLUTIONS) if repetitive else _RESOLUTIONS:
        if resolution:
            bucket = _bucket(F.col(value_col).cast("double"), resolution)
            candidates = _filter_target_buckets(
                candidates, by, bucket, any_of(position_matches.values())
            )
        candidates = truncate_lineage(_aggregate_counts(candidates, by, value_col))
        if (
            candidates.groupBy(*by, "_start")
            .count()
            .filter(F.col("count") > MAX_SORTED_VALUES)
            .isEmpty()
        ):
            break

    outputs = [
        F.max(F.when(is_match, F.col(value_col))).alias(name)
        for name, is_match in position_matches.items()
    ]
    return (
        _with_end_positions(candidates, by, value_col)
        .groupBy(*by, "n_values")
        .agg(*outputs)
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    aggregates: Mapping[str, Column] | None = None,
    repetitive: bool = False,
) -> DataFrame:
    """Return one row per group, with the given aggregates followed by exact quantiles.

    `quantiles` maps an output name to a column and a fraction q. The result is the value at
    position q * (n - 1) of the n non-null values, interpolated linearly, or null if n is 0.
    NaN sorts last. With an empty `by`, the whole table is one group.
    """
    aggregates = aggregates or {}
    measures = list(dict.fromkeys(column for column, _ in quantiles.values()))
    fractions = list(dict.fromkeys(fraction for _, fraction in quantiles.values()))

    projections = [
        {"_measure": F.lit(i), "_value": F.col(column).cast("double")}
        for i, column in enumerate(measures)
    ]
    positions = {}
    for i, fraction in enumerate(fractions):
        positions[f"_below_{i}"] = lambda n, q=fraction: F.floor((n - 1) * q)
        positions[f"_above_{i}"] = lambda n, q=fraction: F.ceil((n - 1) * q)
    bounds = values_at_positions(
        stack_rows(df, *projections, keep=by),
        [*by, "_measure"],
        "_value",
        positions,
        repetitive,
    )

    def interpolate(column: str, fraction: float) -> Column:
        i = fractions.index(fraction)
        lower = F.col(f"_below_{i}")
        upper = F.col(f"_above_{i}")
        position = (F.col("n_values") - 1) * fraction
        weight = position - F.floor(position)
        value = F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )
        return F.when(F.col("_measure") == measures.index(column), value)

    partial_results = [
        df.groupBy(*by).agg(F.count("*").alias("_rows"), *alias_columns(aggregates)),
        bounds.select(
            *by, *(interpolate(*spec).alias(name) for name, spec in quantiles.items())
        ),
    ]
    outputs = [F.max(name).alias(name) for name in (*aggregates, *quantiles)]
    return union_by_name(partial_results).groupBy(*by).agg(*outputs)


def _bucket(value: Column, resolution: int) -> Column:
    """Map a value to an order-preserving, log-scale bucket."""
    magnitude = F.rint((F.log2(F.abs(value)) - _EXPONENT_LOWER_BOUND) * resolution)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def _aggregate_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*by, "_start", "n_values", column).agg(F.sum("_n").alias("_n"))


def _with_end_positions(
    counts: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Add `_end`, each row's exclusive end position, and fill in `n_values` where null."""
    range_window = Window.partitionBy(*by, "_start")
    return counts.withColumns(
        {
            "_end": F.col("_start") + F.sum("_n").over(range_window.orderBy(order_by)),
            "n_values": F.coalesce("n_values", F.sum("_n").over(range_window)),
        }
    )


def _filter_target_buckets(
    df: DataFrame, by: Sequence[str], bucket: Column, is_target: Column
) -> DataFrame:
    """Keep the rows of buckets that contain a target position, making each bucket its own range."""
    df = df.withColumn("_bucket", bucket)
    join_keys = [*by, "_start", "_bucket"]
    target_buckets = (
        _with_end_positions(_aggregate_counts(df, by, "_bucket"), by, "_bucket")
        .filter(is_target)
        .select(
            *join_keys, "n_values", (F.col("_end") - F.col("_n")).alias("_new_start")
        )
    )
    target_buckets = broadcast_if_small(truncate_lineage(target_buckets))
    filtered = join_null_safe(df.drop("n_values"), target_buckets, join_keys, "inner")
    return filtered.drop("_start", "_bucket").withColumnRenamed("_new_start", "_start")
