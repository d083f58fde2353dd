"""Test quantiles, subtotals and sigma clipping against brute-force reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.operators.clipping import sigma_clip
from flagfall.operators.quantiles import exact_quantiles, values_at_positions
from flagfall.operators.subtotals import cube_with_distinct
from flagfall.plans.audits.queries import speed_clipping_bounds
from flagfall.sources.literal import create_literal_df
from tests.comparing import assert_same_rows
from tests.rows import collect_sorted_tuples


def make_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_literal_df(spark, rows, "name string, value double")


@pytest.mark.parametrize(
    ("repetitive", "most_sorted"), [(False, 100_000), (True, 100_000), (True, 10)]
)
def test_quantiles_match_numpy(
    spark, many_partitions, monkeypatch, repetitive, most_sorted
):
    monkeypatch.setattr("flagfall.operators.quantiles.MAX_SORTED_VALUES", most_sorted)
    rng = np.random.default_rng(2)
    groups = {
        "wide": (
            rng.normal(size=1000) * 10.0 ** rng.integers(-300, 300, 1000)
        ).tolist(),
        "narrow": (1000 + rng.random(1001) / 1000).tolist(),
        "ties": [0.0] * 500 + [-0.0, -1.0, 5e-324] + rng.integers(-3, 4, 500).tolist(),
        "neighbours": [1 + step * math.ulp(1) for step in range(101)],
        "single": [4.5],
        None: [1.0, None, 2.0],
        "no values": [None],
    }
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles = {f"q{i}": ("value", q) for i, q in enumerate(probabilities)}
    df = make_grouped_df(spark, groups)
    result = exact_quantiles(
        df, ["name"], quantiles, {"rows": F.count("*")}, repetitive
    ).collect()

    assert len(result) == len(groups)
    for name, row_count, *actual in result:
        values = [value for value in groups[name] if value is not None]
        assert row_count == len(groups[name])
        if values:
            assert actual == pytest.approx(
                np.quantile(values, probabilities), rel=1e-12, abs=0
            )
        else:
            assert actual == [None] * len(probabilities)


def test_oversized_bucket_is_split_before_sorting(spark, monkeypatch, checkpoints):
    monkeypatch.setattr("flagfall.operators.quantiles.MAX_SORTED_VALUES", 50)
    values = [1000 + step / 10**6 for step in range(2001)]
    positions = {"middle": lambda n: F.floor(n / 2)}
    result = values_at_positions(
        make_grouped_df(spark, {"dense": values}), ["name"], "value", positions
    )
    assert collect_sorted_tuples(result) == [("dense", 2001, values[1000])]
    assert checkpoints[-1].count() <= 50


def test_nan_ranks_above_infinity(spark):
    df = make_grouped_df(spark, {"odd": [math.nan, math.inf, -math.inf, 1.0]})
    positions = {
        f"at{index}": lambda n, index=index: F.lit(index) for index in range(4)
    }
    ((_, count, *actual),) = values_at_positions(
        df, ["name"], "value", positions
    ).collect()
    assert (count, actual[:3]) == (4, [-math.inf, 1.0, math.inf]) and math.isnan(
        actual[3]
    )


def test_empty_input_returns_one_row_with_null_quantiles(spark):
    empty_df = make_grouped_df(spark, {})
    result = exact_quantiles(
        empty_df, [], {"median": ("value", 0.5)}, {"rows": F.count("*")}
    )
    assert collect_sorted_tuples(result) == [(0, None)]


def test_subtotals_match_builtin_cube(spark):
    samples = np.random.default_rng(3).integers(0, [3, 4, 60], (500, 3)).tolist()
    rows = [[value or None for value in row] for row in samples]
    df = create_literal_df(spark, rows, "a int, b int, id int")
    expected = df.cube("a", "b").agg(
        F.grouping_id().cast("int").alias("summed_over"),
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    result = cube_with_distinct(df, ["a", "b"], {"rows": F.count("*")}, "id")
    assert_same_rows(result, expected.select(*result.columns))


def expected_clipped_stats(values):
    finite = [
        Fraction(value)
        for value in values
        if value is not None and math.isfinite(value)
    ]
    inliers, previous_count = finite, None
    while len(inliers) != previous_count:
        previous_count, mean = len(inliers), sum(inliers) / len(inliers)
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        inliers = [value for value in inliers if (value - mean) ** 2 <= 9 * variance]
    return pytest.approx(
        [len(finite), len(inliers), *map(float, (mean, min(inliers), max(inliers)))]
    )


def test_clipping_matches_exact_arithmetic(spark):
    rng = np.random.default_rng(4)
    groups = {
        "tail": [*rng.lognormal(2, 0.6, 500).tolist(), 1e15, math.inf, math.nan, None],
        "far from zero": [*(1e9 + rng.normal(size=300)).tolist(), 1e9 + 8, 1e9 - 50],
        "on the limit": [0.1] * 9 + [0.7],
        "past the limit": [0.1] * 10 + [0.7],
        "huge": [*rng.normal(size=99).tolist(), 0.0, 1e160, -1.7e308, 1.7e308, 5e-324],
        None: [0.3] * 7,
    }
    result = sigma_clip(
        make_grouped_df(spark, {**groups, "none": [math.inf]}), "name", "value"
    )
    actual = {name: stats for name, *stats in result.collect()}
    assert actual == {
        name: expected_clipped_stats(values) for name, values in groups.items()
    }


def test_clipping_handles_high_cardinality_group_key(spark):
    value = F.when(F.col("id") < 110_000, 100.0).otherwise(1.0).alias("value")
    df = spark.range(110_000 * 11).select((F.col("id") % 110_000).alias("name"), value)
    clipped = sigma_clip(df, "name", "value")
    assert clipped.filter("values = 11 AND kept = 10 AND mean = 1").count() == 110_000
