"""Column expressions for rounding, monetary amounts and ratios."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

# Adding this and truncating rounds half away from zero. Adding exactly 0.5 would incorrectly round
# the largest double below 0.5 up to 1.
_JUST_UNDER_HALF = math.nextafter(0.5, 0.0)


def round_to_hundredths(value: Column) -> Column:
    """Round a double to two decimals: multiply by 100, round half away from zero, divide by 100.

    Spark's `round` uses the double's decimal string instead, which is slow and treats 1.005
    (actually 1.00499...) as a tie.
    """
    return (value * 100 + F.signum(value) * _JUST_UNDER_HALF).cast("bigint") / 100


def to_money(dollars: Column) -> Column:
    """Convert a double to a decimal for exact sums, rounding to cents like `round_to_hundredths`.

    NaN becomes null and overflow fails the job, regardless of ANSI mode.

    The conversion goes through an interval (one second per dollar) because intervals are Spark's
    only fixed-point type that rounds and scales in plain 64-bit arithmetic. Decimal arithmetic is
    several times slower, and with ten amount columns it generates a method that is too large for
    the JVM to compile.
    """
    cents_as_micros = F.expr("INTERVAL '0.0001' SECOND") * F.nanvl(dollars, F.lit(None))
    return (cents_as_micros * 10_000).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Aggregate an amount to its exact sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def round_half_even(value: Column) -> Column:
    """Round a double to the nearest integer, with ties to even. NaN becomes null."""
    return F.rint(F.nanvl(value, F.lit(None)))


def percent_of(part: Column, base: Column) -> Column:
    """Return `part` as a percentage of `base`, to two decimals; null unless `base` is positive."""
    return F.when(
        base > 0, round_to_hundredths(part.cast("double") / base.cast("double") * 100)
    )


def percent_share(row_count: Column, total_count: Column) -> Column:
    """Return a count as an unrounded percentage of the total, or null if the total is zero."""
    return F.try_divide(row_count * 100.0, total_count)


def per_hour(quantity: Column, seconds: Column) -> Column:
    """Convert a positive quantity to an hourly rate. A zero duration gives infinity."""
    return F.when(seconds == 0, math.inf).otherwise(quantity / (seconds / 3600))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, preserving nulls."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index; null unless the value is finite and positive."""
    return F.when(is_finite(value), F.floor(F.log2(value) * buckets_per_doubling))
