"""Test that order-dependent operators return the same results regardless of partitioning."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from flagfall.operators.history import build_version_history
from flagfall.operators.skew import split_hot_keys
from flagfall.operators.timelines import (
    daily_peak_overlap,
    aggregate_session_buckets,
    sessionize_buckets,
)
from flagfall.sources.literal import create_literal_df
from tests.rows import column, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

MIDNIGHT = datetime(2026, 3, 8)
NOTHING_IS_HOT = 10**9
ONE_KEY_IS_HOT = 200
EVERY_KEY_IS_HOT = 1
PARAMETRIZE_SKEW_LIMITS = pytest.mark.parametrize(
    "limit", [NOTHING_IS_HOT, ONE_KEY_IS_HOT, EVERY_KEY_IS_HOT]
)


@pytest.fixture(scope="module")
def records():
    """Return skewed (key, time, number, a, b) rows with duplicates. About half have key 0."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, rng.randrange(60)]),
            rng.randrange(20),
            number,
            rng.choices([1, 2, None], [20, 1, 1])[0],
            rng.choices(["a", "A", None], [20, 1, 1])[0],
        )
        for number in range(1200)
    ]
    unchanged_rows = [(99, 5, 2000 + number, 1, None) for number in range(20)]
    return rows + rows[:100] + unchanged_rows


@pytest.fixture(scope="module")
def frame(spark, records):
    return create_literal_df(
        spark, records, "key int, time int, number int, a int, b string"
    )


def test_split_hot_keys_preserves_all_rows(frame):
    regular_df, hot_df = split_hot_keys(frame, "key", ONE_KEY_IS_HOT)
    assert set(column(hot_df, "key")) == {0}
    assert collect_sorted_tuples(regular_df.union(hot_df)) == collect_sorted_tuples(
        frame
    )


@PARAMETRIZE_SKEW_LIMITS
def test_version_history_matches_sequential_reference(frame, records, limit):
    versions, latest_values = defaultdict(list), {}
    for key, time, number, *values in sorted(set(records), key=lambda row: row[:3]):
        changed_columns = [
            name
            for name, old, new in zip("ab", latest_values.get(key, values), values)
            if old != new
        ]
        if changed_columns or key not in latest_values:
            if key_versions := versions[key]:
                key_versions[-1][4] = time
            key_versions.append(
                [
                    key,
                    len(key_versions) + 1,
                    time,
                    number,
                    None,
                    ",".join(changed_columns),
                ]
            )
        latest_values[key] = values
    history_df = build_version_history(
        frame, "key", ["time", "number"], ["a", "b"], limit
    )
    assert collect_sorted_tuples(history_df) == [
        tuple(version) for key in versions for version in versions[key]
    ]


def test_version_can_span_multiple_range_partitions_of_hot_key(spark):
    rows = [(1, time, int(time >= 990)) for time in range(1000)]
    df = create_literal_df(spark, rows, "key int, time int, a int")
    history_df = build_version_history(df, "key", ["time"], ["a"], EVERY_KEY_IS_HOT)
    assert collect_sorted_tuples(history_df) == [
        (1, 1, 0, 990, ""),
        (1, 2, 990, None, "a"),
    ]


def test_daily_peak_overlap_matches_brute_force_count(spark):
    rng = random.Random(6)
    starts = [
        MIDNIGHT + timedelta(seconds=20 * rng.randrange(-60, 60)) for _ in range(300)
    ]
    intervals = [
        (start, start + timedelta(seconds=20 * rng.randint(1, 30))) for start in starts
    ]
    three_days_later = MIDNIGHT + timedelta(days=3)
    intervals += [(MIDNIGHT, three_days_later), (MIDNIGHT, datetime(2030, 1, 1))]
    intervals += [(three_days_later, three_days_later + timedelta(microseconds=1))] * 2

    overlaps_by_day = defaultdict(list)
    for timestamp, _ in intervals:
        active_count = sum(start <= timestamp < end for start, end in intervals)
        overlaps_by_day[timestamp.date()].append((-active_count, timestamp))
    expected = [
        (day, len(overlaps), -min(overlaps)[0], min(overlaps)[1])
        for day, overlaps in overlaps_by_day.items()
    ]
    df = create_literal_df(
        spark, intervals, "opens timestamp_ntz, closes timestamp_ntz"
    )
    assert collect_sorted_tuples(daily_peak_overlap(df, "opens", "closes")) == sorted(
        expected
    )


def test_session_ends_only_when_gap_is_exceeded(spark):
    gap = timedelta(minutes=30)
    timestamps = [
        MIDNIGHT + timedelta(seconds=s) for s in (0, 0, 1800, 3600.000001, 3700, 9000)
    ]
    events_df = create_literal_df(
        spark, [(1, timestamp) for timestamp in timestamps], "key int, at timestamp_ntz"
    )
    buckets_df = aggregate_session_buckets(
        events_df, "key", "at", gap, {"events": F.count("*")}
    )
    assert collect_sorted_tuples(sessionize_buckets(buckets_df, "key", gap)) == [
        (1, timestamps[0], timestamps[2], 3),
        (1, timestamps[3], timestamps[4], 2),
        (1, timestamps[5], timestamps[5], 1),
    ]
