"""Test reports and audits on small trip datasets against hand-calculated results."""

import math
from datetime import date

import pytest
from flagfall.operators.profiling import compare_keys
from flagfall.plans.audits import amounts, feeds, repeats
from flagfall.plans.models.marts import build_trip_fact
from flagfall.plans.models.staging import stage_trips
from flagfall.plans.profiles import source
from flagfall.plans.quality.casts import FATAL_ROWS, check_casts
from flagfall.plans.quality.queries import check_failures_by_file
from flagfall.plans.reports.revenue import airport_traffic
from flagfall.plans.reports.zone_activity import zone_scorecard
from flagfall.plans.warehouse.queries import file_manifest
from flagfall.plans.warehouse.samples import sample_dirty_tail
from tests.datasets import write_empty
from tests.rows import (
    column,
    make_delivery,
    make_delivery_df,
    make_lookup_df,
    make_raw_df,
    make_trip,
    trips,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY, APRIL = (date(2026, month, 1) for month in (1, 2, 4))


def test_airport_traffic_counts_airport_to_airport_trip_in_both_directions(
    spark, zones
):
    records = [
        make_trip(pulocationid=3, dolocationid=3, airport_fee=1.75),
        make_trip(pulocationid=3, dolocationid=999, airport_fee=None),
        make_trip(),
    ]
    assert collect_sorted_tuples(
        airport_traffic(build_trip_fact(make_raw_df(spark, records), zones))
    ) == [
        (3, "from", JANUARY, "Queens", 1, 0, 12.5, 1.75),
        (3, "from", JANUARY, None, 1, 1, 12.5, 0),
        (3, "to", JANUARY, "Queens", 1, 0, 12.5, 1.75),
    ]


def test_zone_scorecard_includes_all_zones_and_ranks_ties_equally(spark, zones):
    records = [
        make_trip(dolocationid=dropoff_id) for dropoff_id in (1, 2, 2, 999, None)
    ]
    fact_df = build_trip_fact(make_raw_df(spark, records), zones)
    assert collect_sorted_tuples(
        zone_scorecard(fact_df, zones).drop("borough", "zone_name")
    ) == [
        (1, 5, 1, 3, 62.5, 1),
        (2, 0, 2, 0, 0, 2),
        *((inactive_zone_id, 0, 0, 0, 0, 1) for inactive_zone_id in (3, 4, 264, 265)),
    ]


def test_code_drift_does_not_count_reappearing_code_as_new(spark):
    monthly_codes = {JANUARY: (1, 2), FEBRUARY: (2, 2, 2, None), APRIL: (1,)}
    records = [
        make_trip(vendorid=code, file_month=month)
        for month in monthly_codes
        for code in monthly_codes[month]
    ]
    drift_df = source.code_drift(make_raw_df(spark, records)).filter(
        "column_name = 'vendorid'"
    )
    assert collect_sorted_tuples(drift_df.drop("column_name")) == [
        (FEBRUARY, JANUARY, 1, 1, 0.5),
        (APRIL, FEBRUARY, 0, 2, 1.0),
    ]


def test_vendor_volume_classifies_each_day_against_trailing_week(spark):
    volumes = enumerate([4] * 7 + [0, 9, 1, 8, 2], start=1)
    records = [record for day, n in volumes for record in trips(n, f"2026-01-{day:02}")]
    daily_volume_df = feeds.vendor_volume(
        make_raw_df(spark, records), JANUARY, date(2026, 1, 12)
    )
    assert [row[3:] for row in collect_sorted_tuples(daily_volume_df)] == [
        (None, "unknown")
    ] * 7 + [(4, status) for status in ("silent", "high", "low", "normal", "normal")]


def test_each_charge_matches_at_most_one_refund(spark):
    totals = (12.5, -12.5, -12.501, -12.5, -7.0, 8.0, -0.004)
    staged_df = stage_trips(
        make_raw_df(spark, [make_trip(vendorid=None, total_amount=x) for x in totals])
    )
    matches = collect_sorted_tuples(amounts.match_refunds(staged_df))
    assert [row[5:] for row in matches] == [(7, 1, 0, 0, 7), (12.5, 3, 1, 1, 25)]


def test_duplicate_trip_ids_are_classified_by_most_severe_cause(spark):
    records = [
        *[make_trip()] * 3,
        *(make_trip(vendorid=1, file_month=month) for month in (JANUARY, FEBRUARY)),
        *(make_trip(vendorid=6, passenger_count=n) for n in (1, 1, 2)),
        make_trip(pulocationid=None, dolocationid=7),
        make_trip(pulocationid=7, dolocationid=None),
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            repeats.repeat_causes(make_raw_df(spark, records))
        )
    ] == [
        ("copy_in_other_file", 1, 1, 2),
        ("copy_in_same_file", 1, 2, 3),
        ("different_details", 1, 2, 3),
        ("different_keys", 1, 1, 2),
    ]


def test_double_counted_ride_overstatement_excludes_highest_total(spark):
    corrections = [
        make_delivery(n, "2026-02-01", make_trip(total_amount=x))
        for n, x in enumerate((15, 1, -1))
    ]
    raw_df = make_raw_df(spark, [make_trip()] * 2)
    double_counted_df = repeats.double_counted_rides(
        raw_df, make_delivery_df(spark, corrections)
    )
    assert collect_sorted_tuples(double_counted_df) == [(2, JANUARY, 1, 2, 13.5)]


def test_delivery_lag_deduplicates_deliveries(spark):
    deliveries = [
        make_delivery(n, f"2026-01-05 {10 + n}:13", make_trip())
        for n in (0, 0, 0, 1, 2)
    ]
    (row,) = feeds.delivery_lag(make_delivery_df(spark, deliveries)).collect()
    assert (row.deliveries, row.median_hours, row.longest_hours) == (3, 3, 4)
    assert row.p90_hours == pytest.approx(3.8)


def test_anomaly_sample_has_one_row_per_sampled_trip_and_trait(spark):
    records = [
        make_trip(),
        *trips(3, trip_distance=0.0),
        make_trip(vendorid=9, total_amount=-1.0),
    ]
    traits = sorted(
        column(sample_dirty_tail(make_raw_df(spark, records), size=2), "trait")
    )
    assert traits == [
        "negative_total",
        "unlisted_vendor",
        "zero_distance",
        "zero_distance",
    ]


def test_check_failures_are_grouped_by_file_and_vendor(spark, tmp_path):
    invalid_trip = make_trip(
        vendorid=1, file_month=FEBRUARY, pulocationid=None, seconds=0
    )
    raw_df = make_raw_df(
        spark, [make_trip(), *trips(2, dolocationid=999), invalid_trip]
    )
    raw_df.write.parquet(f"{tmp_path}/yellow_trips.parquet")
    make_lookup_df(spark).write.parquet(f"{tmp_path}/taxi_zones.parquet")
    assert collect_sorted_tuples(
        check_failures_by_file(spark, str(tmp_path)).drop("example_trip_id")
    ) == [
        (JANUARY, 2, "relationships", "dropoff_location_id", 2),
        (FEBRUARY, 1, "not_null", "pickup_location_id", 1),
        (FEBRUARY, 1, "plausible", "", 1),
    ]


def test_categorical_codes_and_null_structure_are_sorted(spark, many_partitions):
    records = [make_trip(vendorid=1), *trips(3, airport_fee=None)]
    records += trips(2, vendorid=7, ratecodeid=None)
    code_rows = source.categorical_codes(make_raw_df(spark, records)).collect()
    assert code_rows == sorted(code_rows, key=lambda row: (row.column_name, -row.trips))
    assert [row.code for row in code_rows[-3:]] == ["2", "7", "1"]
    column_names = column(
        source.null_structure(make_raw_df(spark, records)), "column_name"
    )
    assert column_names == ["airport_fee", "rate_code_id", *sorted(column_names[2:])]


def test_only_trip_id_key_distinguishes_signed_zeros(spark):
    records = [
        make_trip(total_amount=0.0),
        make_trip(total_amount=-0.0),
        *[make_trip(total_amount=math.nan)] * 3,
    ]
    key_stats = {
        row[0]: row[1:4]
        for row in collect_sorted_tuples(
            source.candidate_keys(make_raw_df(spark, records))
        )
    }
    assert key_stats.pop("trip_id") == (3, 2, 3) and key_stats.pop(
        "without_total_amount"
    ) == (1, 4, 5)
    assert list(key_stats.values()) == [(2, 3, 3)] * 7


def test_compare_keys_handles_skew_in_shared_key_column(spark):
    counts_df = spark.range(90_000).selectExpr(
        "greatest(id, 59999) a", "id b", "id % 2 c", "1L rows"
    )
    key_stats_df = compare_keys(counts_df, {"ab": ["a", "b"], "ac": ["a", "c"]})
    assert collect_sorted_tuples(key_stats_df) == [
        ("ab", 90_000, 0, 1, True),
        ("ac", 30_002, 59_998, 30_000, False),
    ]


def test_check_casts_classifies_boundary_values(spark, warehouse):
    fares = (
        99_999_999.99,
        99_999_999.996,
        -1e300,
        math.inf,
        math.nan,
        1.005,
        -0.0,
        None,
    )
    records = [make_trip(fare_amount=fare) for fare in fares] + [
        make_trip(trip_distance=math.inf)
    ]
    records += [make_trip(passenger_count=n) for n in (2**31 - 1, 2**31, -(2**31))]
    result = check_casts(warehouse, {"june": make_raw_df(spark, records)})
    assert result.failed and warehouse.table(f"{FATAL_ROWS}/june").read().count() == 4
    assert [row[2:] for row in collect_sorted_tuples(result.report)] == [
        ("fare_amount", "infinite", 1, True),
        ("fare_amount", "nan", 1, False),
        ("fare_amount", "rounded", 1, False),
        ("fare_amount", "too_large", 2, True),
        ("passenger_count", "too_large", 1, True),
        ("trip_distance", "infinite", 1, False),
    ]


def test_file_manifest_returns_only_total_row_for_empty_tables(
    spark, data_root, tmp_path
):
    write_empty(data_root / "sf0.001", tmp_path)
    assert collect_sorted_tuples(file_manifest(spark, str(tmp_path))) == [
        ("total", 0, 0)
    ]
