"""Test statistical models for exact fits, held-out accuracy and absence of target leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flagfall.operators.clustering import k_means
from flagfall.operators.regression import fit_probability, fit_grouped_ols
from flagfall.plans.learning import queries, trip_models
from flagfall.plans.learning.anomalies import score_anomalies
from flagfall.plans.learning.demand import forecast_week
from flagfall.plans.models.marts import build_trip_fact
from flagfall.sources.literal import create_literal_df
from tests.comparing import run_sql
from tests.rows import column, make_raw_df, make_trip, trips, collect_sorted_tuples

MAY_PICKUP_TIME = "2026-05-10 09:00"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fact(data_dir):
    fact_pdf = run_sql(data_dir, "${fct_yellow_trips}").to_pandas()
    return fact_pdf.astype({"fare_amount": float, "tip_amount": float})


def test_grouped_ols_fits_exactly_or_returns_null_when_rank_deficient(spark):
    rows = [("exact", 3 + 2 * a - b, a, b) for a in (0.0, 1.0, 5.0) for b in (1.0, 2.0)]
    rows += [("collinear", a * a, a / 10, a * 3 + 1) for a in (1.0, 2.0, 4.0, 7.0)]
    rows += [("constant", a, a, 0.1) for a in (1.0, 2.0, 4.0)]
    df = create_literal_df(spark, rows, "name string, y double, a double, b double")
    assert collect_sorted_tuples(fit_grouped_ols(df, ["name"], "y", "a", "b")) == [
        ("collinear", 4, None, None, None, None),
        ("constant", 3, None, None, None, None),
        pytest.approx(("exact", 6, 3, 2, -1, 0), abs=1e-6),
    ]


@pytest.mark.parametrize(
    ("model", "prediction", "secret"),
    [
        (
            trip_models.predict_durations,
            "predicted_minutes",
            {"seconds": 900, "fare_amount": 99.0},
        ),
        (
            trip_models.estimate_tips,
            "predicted_tip",
            {"tip_amount": 9.0, "total_amount": 99.0},
        ),
        (
            trip_models.impute_cash_payments,
            "cash_probability",
            {"payment_type": 2, "extra": 9.0},
        ),
    ],
)
def test_models_avoid_target_leakage_and_handle_outliers(
    spark, zones, model, prediction, secret
):
    def predict(records):
        fact = build_trip_fact(make_raw_df(spark, records), zones)
        scored = model(fact.withColumn("trip_id", F.col("passenger_count")))
        return column(scored.orderBy("trip_id"), prediction)

    holdout = [
        make_trip(MAY_PICKUP_TIME, passenger_count=1),
        make_trip(MAY_PICKUP_TIME, passenger_count=2, **secret),
    ]
    outlier = make_trip(
        MAY_PICKUP_TIME,
        passenger_count=3,
        pulocationid=None,
        dolocationid=999,
        trip_distance=0.001,
    )
    assert predict(holdout) == [None, None]

    baseline_pred, perturbed_pred, outlier_pred = predict(
        [*holdout, {**outlier, "vendorid": None}, *trips(5)]
    )
    assert baseline_pred == perturbed_pred
    assert math.isfinite(outlier_pred) and outlier_pred >= 0


def test_forecasts_weekly_seasonality_from_history_only(spark, zones):
    sunday_trips = [make_trip(f"2026-01-{day:02d} 23:30") for day in (4, 11, 18)]
    fact = build_trip_fact(
        make_raw_df(spark, [*sunday_trips, *trips(9, "2026-01-19 00:00")]), zones
    )
    forecast = forecast_week(fact, zones, date(2026, 1, 19))
    assert collect_sorted_tuples(
        forecast.where("actual_pickups + predicted_pickups > 0")
    ) == [
        (1, pd.Timestamp("2026-01-19 00:00"), 9, 0.0),
        (1, pd.Timestamp("2026-01-25 23:00"), 0, 1.0),
    ]


@pytest.mark.parametrize("count", [0, 5])
def test_cluster_count_does_not_exceed_distinct_points(spark, count):
    rows = [(i, [i % 2 / 3, 0.1]) for i in range(count)]
    points = create_literal_df(spark, rows, "id int, at array<double>").withColumn(
        "trust", F.lit(1)
    )
    clustered = k_means(points, "id", "at", "trust", k=4)
    assert collect_sorted_tuples(clustered.select("id", "cluster_id")) == [
        (n, n % 2) for n in range(count)
    ]


def test_anomalies_rank_first_and_report_most_anomalous_feature(spark, zones):
    outliers = [
        make_trip(fare_amount=900.0, tip_amount=180.0, total_amount=1080.5),
        make_trip(seconds=0.5),
        make_trip("2026-01-05 08:04", seconds=0.5),
    ]
    scored = score_anomalies(
        build_trip_fact(make_raw_df(spark, [*trips(50), *outliers]), zones)
    )
    ranked = collect_sorted_tuples(scored.select("anomaly_rank", "oddest_aspect"))
    assert ranked == [(1, "fare"), (2, "speed"), (2, "speed"), *[(4, None)] * 50]


def test_all_trips_are_ranked_by_anomaly_score(spark, dataset):
    scored = queries.trip_anomaly_scores(spark, dataset).toPandas()
    expected_ids = run_sql(dataset, "${int_yellow_trips}")["trip_id"].to_pylist()
    assert sorted(scored.trip_id) == sorted(expected_ids)
    expected_ranks = scored.anomaly_score.rank(method="min", ascending=False)
    assert list(scored.anomaly_rank) == list(expected_ranks)


@pytest.mark.parametrize(
    "query",
    [queries.trip_duration_model, queries.tip_model, queries.payment_type_imputation],
)
def test_predictions_are_finite_and_non_negative(spark, dataset, query):
    scored = query(spark, dataset)
    assert all(0 <= value < math.inf for value in column(scored, scored.columns[-1]))


def test_fit_probability_handles_high_cardinality_feature(spark):
    df = spark.range(500_000)
    category = F.col("id") % 5000
    probability = fit_probability(df, [category], category % 2 == 0)
    assert spark.range(5000).where((probability > 0.5) != (category % 2 == 0)).isEmpty()
