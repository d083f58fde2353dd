"""Test column expressions against plain Python reference results."""

import hashlib
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from flagfall.functions import labels, logic, numbers, wallclock
from flagfall.functions.keys import fingerprint, surrogate_key
from flagfall.sources.literal import create_literal_df


def evaluate(spark, function, data_type, *columns):
    names = [f"c{i}" for i in range(len(columns))]
    df = create_literal_df(
        spark, zip(*columns), ", ".join(f"{name} {data_type}" for name in names)
    )
    return [value for (value,) in df.select(function(*map(F.col, names))).collect()]


def parse_timestamps(*iso_strings):
    return [datetime.fromisoformat(text) for text in iso_strings]


def test_rounds_scaled_double_half_away_from_zero(spark):
    values = (
        np.random.default_rng(0).integers(-(10**6), 10**6, 20_000) / 1000
    ).tolist()
    values += [
        1.005,
        -0.004,
        -0.005,
        0.125,
        -0.125,
        math.nextafter(0.005, 0),
        99_999_999.99,
    ]
    expected = [
        Decimal(value * 100).quantize(1, ROUND_HALF_UP) / 100 for value in values
    ]
    assert evaluate(spark, numbers.to_money, "double", values) == expected
    assert evaluate(spark, numbers.round_to_hundredths, "double", values) == [
        *map(float, expected)
    ]


def test_to_money_returns_null_for_null_and_nan(spark):
    assert evaluate(spark, numbers.to_money, "double", [None, math.nan]) == [None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", [1e8, -1e300, math.inf])
def test_to_money_raises_on_overflow(spark, configure, ansi, amount):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(ArithmeticException):
        evaluate(spark, numbers.to_money, "double", [amount])


def test_percentage_uses_doubles_and_requires_positive_denominator(spark):
    tips = [Decimal("1.38"), Decimal("0.23"), Decimal(1), Decimal(1), None]
    fares = [Decimal("9.60"), Decimal(40), Decimal(0), Decimal(-5), Decimal(5)]
    result = evaluate(spark, numbers.percent_of, numbers.MONEY, tips, fares)
    assert result == [14.37, 0.57, None, None, None]


def test_hourly_rate_is_infinite_for_zero_duration_and_propagates_null(spark):
    result = evaluate(
        spark, numbers.per_hour, "double", [2.0, 2.0, 2.0], [600.0, 0.0, None]
    )
    assert result == [12.0, math.inf, None]


def test_log_bucket_is_null_unless_value_is_finite_and_positive(spark):
    values = [1.0, 3.0, 0.3, 0.0, -1.0, math.nan, math.inf, None]
    result = evaluate(
        spark, lambda value: numbers.log_bucket(value, 2), "double", values
    )
    assert result == [0, 3, -4, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    starts = parse_timestamps(
        "2026-01-05 10:00:59.9", "2026-03-08 01:30", "1969-12-31 23:59:59.5"
    )
    ends = parse_timestamps(
        "2026-01-05 10:01:01.1", "2026-03-08 02:30", "1970-01-01 00:00:00.4"
    )
    ntz = "timestamp_ntz"
    assert evaluate(spark, wallclock.seconds_between, ntz, starts, ends) == [2, 3600, 1]
    assert evaluate(spark, wallclock.minutes_between, ntz, ends, starts) == [
        -1,
        -60,
        -1,
    ]
    hours = parse_timestamps("2026-01-05 10:00", "2026-03-08 02:00", "1970-01-01 00:00")
    assert evaluate(spark, wallclock.hour_start, ntz, ends) == hours
    months = [date(2026, 1, 1), date(2026, 3, 1), date(1969, 12, 1)]
    assert evaluate(spark, wallclock.month_start, ntz, starts) == months


def test_date_range_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="before it starts"):
        wallclock.explode_date_range(date(2026, 2, 1), date(2026, 1, 1))


def test_surrogate_key_uses_shortest_round_trip_format_for_doubles(spark):
    values = (10 ** np.random.default_rng(1).uniform(-3, 7, 5_000)).tolist() + [
        12.0,
        -0.004,
    ]
    expected = [hashlib.md5(repr(value).encode()).hexdigest() for value in values]
    assert evaluate(spark, surrogate_key, "double", values) == expected


def test_only_fingerprint_distinguishes_null_positions(spark):
    assert len(set(evaluate(spark, surrogate_key, "int", [7, None], [None, 7]))) == 1
    assert len(set(evaluate(spark, fingerprint, "int", [7, None], [None, 7]))) == 2


def test_yes_no_flag_requires_exact_match(spark):
    result = evaluate(
        spark, labels.yes_no, "string", ["Y", "N", "y", "Y ", "", "true", None]
    )
    assert result == [True, False, None, None, None, None, None]


def test_null_condition_is_treated_as_false(spark):
    def build_rules(value):
        return {"positive": value > 0, "even": value % 2 == 0}

    values = [2, -2, -1, None]
    first_matches = evaluate(
        spark,
        lambda value: logic.first_matching_rule(build_rules(value), "none"),
        "int",
        values,
    )
    assert first_matches == ["positive", "even", "none", "none"]
    all_matches = evaluate(
        spark, lambda value: logic.all_matching_rules(build_rules(value)), "int", values
    )
    assert all_matches == ["positive,even", "even", "", ""]
