"""Sigma clipping: iteratively remove each group's outliers until convergence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import is_finite
from flagfall.operators.joins import fits_broadcast, join_null_safe
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet

# With this many buckets per power of two, fewer than 70,000 cover the full range of doubles.
_BUCKETS_PER_DOUBLING = 16
_SMALLEST_EXPONENT = -1074

# Prevents rounding errors from removing a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame, group_column: str, value_column: str, n_sigma: float = 3.0
) -> DataFrame:
    """Return each group's finite `values` count and its post-clip `kept`, `mean`, `min` and `max`.

    Each iteration removes values more than `n_sigma` population standard deviations from the mean
    of the remaining values. Values are pre-aggregated once into ordered buckets. Each iteration
    then drops whole buckets and rescans only the two that straddle a group's clipping bounds.
    """
    values = df.filter(is_finite(F.col(value_column))).select(
        F.col(group_column), F.col(value_column).cast("double")
    )
    values = values.toDF("group", "value").withColumn("bucket", _bucket(F.col("value")))
    values = materialize_to_parquet(
        values.sortWithinPartitions("bucket"), page_rows=1000
    )
    buckets = truncate_lineage(_compute_bucket_moments(values))
    bounds = initial_bounds = truncate_lineage(_compute_clip_bounds(buckets, n_sigma))
    maybe_broadcast = (
        F.broadcast if fits_broadcast(bounds) else lambda lookup_df: lookup_df
    )

    low, high, min_value, max_value = map(F.col, ("low", "high", "least", "greatest"))
    has_outliers = (low > min_value) | (high < max_value)
    while not bounds.filter(has_outliers).isEmpty():
        ranges = maybe_broadcast(bounds.select("group", "low", "high"))
        overlapping = join_null_safe(buckets, ranges, ["group"], "inner")
        overlapping = overlapping.filter((max_value >= low) & (min_value <= high))
        clamped_bounds = F.greatest(low, min_value).alias("low"), F.least(
            high, max_value
        ).alias("high")
        boundary_buckets = overlapping.filter(has_outliers).select(
            "group", "bucket", *clamped_bounds
        )
        ((boundary_bucket_ids,),) = boundary_buckets.agg(
            F.collect_set("bucket")
        ).collect()
        candidates = values.filter(F.col("bucket").isin(boundary_bucket_ids))
        boundary_values = join_null_safe(
            candidates, maybe_broadcast(boundary_buckets), ["group", "bucket"], "inner"
        )
        clipped = _compute_bucket_moments(
            boundary_values.filter(F.col("value").between(low, high))
        )
        buckets = clipped.unionByName(
            overlapping.filter(~has_outliers).drop("low", "high")
        )
        buckets = materialize_to_parquet(buckets.hint("rebalance"))
        bounds = truncate_lineage(_compute_clip_bounds(buckets, n_sigma))

    group_sizes = initial_bounds.select("group", F.col("n").alias("values"))
    summary = join_null_safe(
        group_sizes, bounds.drop("low", "high"), ["group"], "inner"
    )
    return summary.toDF(group_column, "values", "kept", "mean", "min", "max")


def _bucket(value: Column) -> Column:
    magnitude = F.floor(
        (F.log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.coalesce(F.signum(value) * magnitude, F.lit(0)).cast("int")


def _compute_bucket_moments(values: DataFrame) -> DataFrame:
    """Compute per-bucket moments, scaling values by a power of two so squares cannot overflow."""
    exponent = F.floor(F.abs("bucket") / _BUCKETS_PER_DOUBLING) + _SMALLEST_EXPONENT
    scale = F.pow(F.lit(2.0), F.least(exponent, F.lit(1023)))
    scaled = F.col("value") / scale
    return values.groupBy("group", "bucket").agg(
        F.count("*").alias("n"),
        F.least(
            F.greatest(F.avg(scaled) * scale, F.min("value")), F.max("value")
        ).alias("mean"),
        (F.stddev_pop(scaled) * scale).alias("deviation"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def _compute_clip_bounds(buckets: DataFrame, n_sigma: float) -> DataFrame:
    """Compute each group's moments and `low`/`high` bounds, working in units of half its range."""
    window = Window.partitionBy("group")
    n = F.col("n")
    group_min = F.min("least").over(window)
    group_max = F.max("greatest").over(window)
    scaling_columns = {
        "middle": group_min / 2 + group_max / 2,
        "unit": F.nullifzero(group_max / 2 - group_min / 2),
    }
    midpoint, half_range, offset, mean_offset = map(
        F.col, ("middle", "unit", "offset", "centre")
    )
    mean_squared_deviation = (offset - mean_offset) ** 2 + (
        F.col("deviation") / half_range
    ) ** 2
    moments = (
        buckets.withColumns(scaling_columns)
        .withColumn("offset", (F.col("mean") - midpoint) / half_range)
        .withColumn("centre", F.sum(n * offset).over(window) / F.sum(n).over(window))
        .groupBy("group", "middle", "unit", "centre")
        .agg(
            F.sum(n).alias("n"),
            (
                F.sqrt(F.sum(n * mean_squared_deviation) / F.sum(n))
                * n_sigma
                * _TOLERANCE_FACTOR
            ).alias("reach"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )

    def unscale(scaled: Column, name: str) -> Column:
        return F.coalesce(midpoint + scaled * half_range, "least").alias(name)

    low = unscale(mean_offset - F.col("reach"), "low")
    high = unscale(mean_offset + F.col("reach"), "high")
    return moments.select(
        "group", "n", unscale(mean_offset, "mean"), "least", "greatest", low, high
    )
