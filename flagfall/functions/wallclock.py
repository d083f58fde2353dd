"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`date_trunc` and `timestampdiff` first convert to the session time zone, which shifts timestamps
that fall in a DST gap. These helpers avoid that conversion, so results are time zone independent.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168


def timestamp_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _to_seconds(time: Column) -> Column:
    # Using year 1 as the epoch keeps the interval positive, so the cast always rounds down.
    return (time - timestamp_literal(date.min)).cast("bigint")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(_to_seconds(time) / bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to whole seconds."""
    return _to_seconds(end) - _to_seconds(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed from `start` to `end`: 10:00:59 to 10:01:01 gives 1."""
    return time_bucket(end, 60) - time_bucket(start, 60)


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(time.cast("date"), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as a year-month string, such as '2026-01'."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def within_dates(time: Column, start: date, end: date) -> Column:
    """Build an inclusive date range filter that supports predicate pushdown."""
    return (time >= timestamp_literal(start)) & (
        time < timestamp_literal(end + timedelta(days=1))
    )


def add_hours(time: Column, hours: Column) -> Column:
    """Add hours to a wall-clock timestamp."""
    return time + F.make_dt_interval(hours=hours)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(time.cast("date").cast("timestamp_ntz"), F.hour(time))


def hour_of_day_type(time: Column) -> Column:
    """Encode the hour of day as 0-23 on weekdays and 24-47 on weekends."""
    return F.hour(time) + F.when(F.weekday(time) >= 5, 24).otherwise(0)


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the window ends on {end}, before it starts on {start}")
    return F.explode(
        F.sequence(
            timestamp_literal(start).cast("date"), timestamp_literal(end).cast("date")
        )
    )
