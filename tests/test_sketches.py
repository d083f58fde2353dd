"""Test that approximate profiles stay within their stated error bounds."""

from datetime import date

import numpy as np
import pytest

from flagfall.plans.profiles import queries
from flagfall.plans.profiles.sketches import (
    PERCENTILES,
    add_grain_summaries,
    estimate_grain,
)
from flagfall.sources.layouts import NATURAL_KEY
from tests.comparing import run_sql
from tests.rows import make_raw_df, make_trip, trips, collect_sorted_tuples


def test_approx_distinct_counts_are_within_tolerance(spark, dataset):
    exact_counts = run_sql(
        dataset,
        f"""SELECT coalesce(strftime(file_month, '%Y-%m'), 'all'), count(*) AS n,
                   count(DISTINCT ({", ".join(NATURAL_KEY)})),
                   count(DISTINCT (pulocationid, dolocationid))
            FROM yellow_trips GROUP BY ROLLUP (file_month) ORDER BY 1""",
    )
    estimates = collect_sorted_tuples(queries.approx_profile_grain(spark, dataset))
    for estimate, expected in zip(
        estimates, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_estimate_grain_returns_total_row_for_empty_table(spark, warehouse):
    summary_table = warehouse.table("summaries")
    add_grain_summaries(summary_table, make_raw_df(spark, []))
    assert collect_sorted_tuples(estimate_grain(summary_table.read())) == [
        ("all", 0, 0, 0)
    ]


def test_add_grain_summaries_is_incremental_and_idempotent(spark, warehouse):
    summary_table = warehouse.table("summaries")
    null_location_trips = [
        make_trip(pulocationid=None, dolocationid=7),
        make_trip(pulocationid=7, dolocationid=None),
    ]
    february_df = make_raw_df(spark, trips(5, file_month=date(2026, 2, 1)))
    for month_df in (
        make_raw_df(spark, trips(3) + null_location_trips),
        february_df,
        february_df,
    ):
        add_grain_summaries(summary_table, month_df)
    assert collect_sorted_tuples(estimate_grain(summary_table.read())) == [
        ("2026-01", 5, 5, 3),
        ("2026-02", 5, 5, 1),
        ("all", 10, 7, 3),
    ]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, dataset):
    exact_values = run_sql(
        dataset,
        """SELECT file_month, measure, list(value ORDER BY value)
           FROM (SELECT *, date_diff('minute', date_trunc('minute', tpep_pickup_datetime),
                           date_trunc('minute', tpep_dropoff_datetime))::DOUBLE AS minutes
                 FROM yellow_trips)
           UNPIVOT (value FOR measure IN (fare_amount, total_amount, trip_distance, minutes))
           WHERE isfinite(value) GROUP BY ALL""",
    )
    values_by_group = {
        (month, name): values
        for month, name, values in zip(*exact_values.to_pydict().values())
    }
    estimates = queries.approx_profile_quantiles(spark, dataset).collect()
    assert len(estimates) == len(values_by_group) * len(PERCENTILES)
    for month, measure, pct, count, estimate in estimates:
        values = values_by_group[month, measure]
        lower_rank, upper_rank = (
            np.searchsorted(values, estimate, side) for side in ("left", "right")
        )
        assert count == len(values) and lower_rank < upper_rank
        assert lower_rank <= (pct / 100 + 0.002) * count + 1
        assert upper_rank >= (pct / 100 - 0.002) * count - 1
