"""Test the models on individual trips with hand-computed expected results."""

import hashlib
import math
from decimal import Decimal

import pytest

from flagfall.operators.suite import ChecksFailed
from flagfall.plans.models import queries
from flagfall.plans.models.lineage import upstream
from flagfall.plans.models.marts import (
    DIMENSION,
    FACT_COLUMNS,
    FACT_ZONE_COLUMNS,
    build_trip_fact,
)
from flagfall.plans.models.staging import stage_trips, stage_zones
from flagfall.sources.layouts import NATURAL_KEY
from tests.rows import (
    column,
    make_lookup_df,
    make_raw_df,
    make_trip,
    collect_sorted_tuples,
)


def test_valid_trip_produces_complete_fact_row(spark, zones):
    fact = build_trip_fact(
        make_raw_df(spark, [make_trip(seconds=600.25, dolocationid=265)]), zones
    )
    (row,) = fact.collect()
    natural_key = "2|2026-01-05 08:03:00|2026-01-05 08:13:00.25|1|265|2.0|12.5"
    assert tuple(fact.columns) == FACT_COLUMNS and len(FACT_COLUMNS) == 34
    assert row.trip_id == hashlib.md5(natural_key.encode()).hexdigest()
    assert (row.payment_type_desc, row.rate_code_desc) == (
        "Credit card",
        "Standard rate",
    )
    assert (row.total_amount, row.is_store_and_forward) == (Decimal("12.50"), False)
    assert (row.pickup_zone_name, row.pickup_is_known_zone) == ("Harbour", True)
    assert (row.dropoff_borough, row.dropoff_is_known_zone) == ("Unknown", False)
    assert (row.trip_duration_minutes, row.average_speed_mph, row.tip_percentage) == (
        10,
        12,
        20,
    )


def test_all_null_natural_key_hashes_as_empty_string(spark):
    staged = stage_trips(make_raw_df(spark, [make_trip(**dict.fromkeys(NATURAL_KEY))]))
    assert column(staged, "trip_id") == [hashlib.md5(b"").hexdigest()]


def test_trip_id_is_stable_across_source_schemas(spark):
    raw = make_raw_df(spark, [make_trip()])
    widened = raw.withColumn("pulocationid", raw.pulocationid.cast("double")).drop(
        "airport_fee"
    )
    assert column(stage_trips(widened), "trip_id") == column(
        stage_trips(raw), "trip_id"
    )


@pytest.mark.parametrize(
    ("changes", "is_kept"),
    [
        ({"seconds": 0}, False),
        ({"seconds": 0.000001}, True),
        ({"total_amount": -0.01}, False),
        ({"total_amount": -0.004}, True),
        ({"total_amount": math.nan}, False),
        ({"trip_distance": 0.0}, False),
        ({"trip_distance": None}, False),
        ({"trip_distance": math.nan}, True),
        ({"pickup": "2008-12-31 23:59:59"}, False),
        ({"pickup": "2009-01-01 00:00:00"}, True),
        ({"pickup": "2090-01-01 00:00:00"}, True),
        ({"vendorid": None, "pulocationid": None, "fare_amount": 0.0}, True),
    ],
)
def test_plausibility_filter_edge_cases(spark, zones, changes, is_kept):
    assert (
        len(
            build_trip_fact(make_raw_df(spark, [make_trip(**changes)]), zones).collect()
        )
        == is_kept
    )


def test_undocumented_codes_are_labelled_unknown_and_kept(spark):
    records = [make_trip(payment_type=code, ratecodeid=code) for code in (0, 99, None)]
    staged = stage_trips(make_raw_df(spark, records))
    labelled = staged.select("payment_type_id", "payment_type_desc", "rate_code_desc")
    assert collect_sorted_tuples(labelled) == [
        (code, "Unknown", "Unknown") for code in (0, 99, None)
    ]


def test_unmatched_pickup_location_nulls_only_pickup_zone_columns(spark, zones):
    fact = build_trip_fact(make_raw_df(spark, [make_trip(pulocationid=999)]), zones)
    expected = (None, None, None, None, "Manhattan", "Market", "Yellow Zone", True)
    assert collect_sorted_tuples(fact.select(*FACT_ZONE_COLUMNS)) == [expected]


def test_only_exact_placeholder_is_relabelled(spark):
    staged = stage_zones(
        make_lookup_df(spark, [(7, "N/A", "n/a", None), (264, " N/A", "", "EWR")])
    )
    assert collect_sorted_tuples(staged) == [
        (7, "Unknown", "n/a", None, True),
        (264, " N/A", "", "EWR", False),
    ]


def test_trips_are_not_upstream_of_dimension():
    assert upstream(DIMENSION) == {"stg_taxi_zones", "zone_lookup"}


def test_mart_with_schema_mismatch_is_not_published(warehouse, zones):
    with pytest.raises(ChecksFailed):
        warehouse.publish_dimension(zones.drop("borough"))
    assert not warehouse.dimension.exists()
