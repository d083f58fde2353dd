"""Operators on events and intervals in wall-clock time."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions.wallclock import explode_date_range, time_bucket
from flagfall.operators.reshape import alias_columns, stack_rows


def fill_dates(
    totals: DataFrame,
    keys: DataFrame,
    date_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the totals for every key and date in the range, filling gaps with zeros."""
    date_spine = keys.select(
        "*", explode_date_range(start_date, end_date).alias(date_column)
    )
    return date_spine.join(totals, date_spine.columns, "left").fillna(0)


def daily_peak_overlap(
    intervals: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Compute the start count and peak concurrency for each day on which intervals start.

    Intervals are half-open, [start, end), and must end after they start. Returns `day`, `starts`,
    `peak` and `peak_at`, the earliest start time of the day at which the peak is reached.

    A global running sum would process the whole timeline in one task. Instead, each time segment
    is summarized by its net change and its peak relative to its start. Timestamps roll up into
    minutes and minutes into days, so the only unpartitioned window sees one row per day.
    """
    deltas = stack_rows(
        intervals,
        {"peak_at": F.col(start_column), "change": F.lit(1)},
        {"peak_at": F.col(end_column), "change": F.lit(-1)},
    )
    per_timestamp = (
        deltas.groupBy("peak_at")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.sum("change").alias("change"),
        )
        .select(
            "*",
            F.when(F.col("starts") > 0, F.col("change")).alias("peak"),
            F.col("peak_at").cast("date").alias("day"),
            time_bucket(F.col("peak_at"), 60).alias("minute"),
        )
    )
    per_minute = _merge_segments(per_timestamp, ["day", "minute"], "peak_at")
    per_day = _merge_segments(per_minute, ["day"], "minute")
    return (
        per_day.withColumn("peak", _running_peak(Window.orderBy("day")))
        .filter(F.col("starts") > 0)
        .select("day", "starts", "peak", "peak_at")
    )


def _running_peak(window: WindowSpec) -> Column:
    return F.sum("change").over(window) - F.col("change") + F.col("peak")


def _merge_segments(
    segments: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    peak = _running_peak(Window.partitionBy(*group_by).orderBy(order_by))
    peak_sort_key = F.when(
        F.col("peak").isNotNull(), F.struct(-F.col("peak"), "peak_at")
    )
    return (
        segments.withColumn("peak", peak)
        .groupBy(*group_by)
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min(peak_sort_key)["peak_at"].alias("peak_at"),
        )
    )


def aggregate_session_buckets(
    events: DataFrame,
    key: str,
    time_column: str,
    max_gap: timedelta,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate events by key and time bucket (`slot`) of length `max_gap`.

    Returns the `first` and `last` event time and the additive aggregates. A key's events in one
    bucket always belong to the same session, so this is all that `sessionize_buckets` needs. Rows
    per key are bounded by the time range, regardless of event volume. Also supports streaming input.
    """
    if max_gap < timedelta(seconds=1):
        raise ValueError("the gap must be at least a second")
    bucket = time_bucket(F.col(time_column), int(max_gap.total_seconds()))
    return events.groupBy(key, bucket.alias("slot")).agg(
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
        *alias_columns(aggregates)
    )


def sessionize_buckets(buckets: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's buckets into one row per session, splitting on gaps longer than `max_gap`."""
    totals = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in buckets.drop(key, "slot", "first", "last").schema
    ]
    window = Window.partitionBy(key).orderBy("slot")
    max_gap_interval = F.make_dt_interval(secs=F.lit(max_gap.total_seconds()))
    is_new_session = F.col("first") - F.lag("last").over(window) > max_gap_interval
    return (
        buckets.withColumn("_after_pause", is_new_session)
        .withColumn("_spell", F.count_if("_after_pause").over(window))
        .groupBy(key, "_spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals)
        .drop("_spell")
    )
