"""Test which models are built or skipped when a data quality check fails."""

import pytest
from pyspark.sql import functions as F

from flagfall.operators.suite import run_checks
from flagfall.plans.models import lineage
from flagfall.plans.models.marts import DIMENSION, FACT
from flagfall.plans.quality.trip_checks import trip_checks
from flagfall.plans.warehouse.build import RUN_REPORT, run_all_checks, run_build
from flagfall.plans.warehouse.quarantine import QUARANTINE, publish_with_quarantine
from flagfall.sources.layouts import RAW_TRIP_TYPES
from tests.rows import (
    ZONE_ROWS,
    column,
    make_lookup_df,
    make_raw_df,
    make_trip,
    trips,
    collect_sorted_tuples,
    write_file,
    write_zone_csv,
)

ENRICHMENT_AND_DOWNSTREAM = {lineage.ENRICHED_TRIPS, lineage.TRIPS_WITH_METRICS, FACT}
FILTER_AND_DOWNSTREAM = {lineage.PLAUSIBLE_TRIPS, *ENRICHMENT_AND_DOWNSTREAM}


@pytest.fixture
def build(spark, warehouse, tmp_path):
    def run(month, records, types=RAW_TRIP_TYPES, zone_rows=ZONE_ROWS):
        write_file(tmp_path / f"trips_{month}.parquet", records, types)
        zones_path = write_zone_csv(tmp_path / f"zones_{month}.csv", zone_rows)
        return run_build(spark, f"{tmp_path}/*.parquet", zones_path, warehouse.folder)

    return run


def skipped_models(result):
    return set(
        column(
            result.report.filter("item = 'build' AND status = 'skipped'"), "relation"
        )
    )


def test_warnings_allow_build_but_duplicate_trips_block_fact_update(
    spark, build, warehouse
):
    first_run = build("2026-01", [*trips(3, vendorid=9), make_trip(seconds=-1)])
    assert not first_run.failed and skipped_models(first_run) == set()
    assert first_run.report.filter("status = 'warn'").count() == 2
    assert spark.table(lineage.TRIPS_WITH_METRICS).count() == 3
    published_rows = collect_sorted_tuples(warehouse.fact.read())

    new_zone = (5, "Bronx", "Park", "Boro Zone")
    second_run = build(
        "2026-02", trips(4, vendorid=9), zone_rows=[*ZONE_ROWS, new_zone]
    )
    assert second_run.failed and skipped_models(second_run) == FILTER_AND_DOWNSTREAM
    assert collect_sorted_tuples(warehouse.fact.read()) == published_rows
    assert warehouse.dimension.read().count() == len(ZONE_ROWS) + 1
    assert collect_sorted_tuples(
        warehouse.table(RUN_REPORT).read()
    ) == collect_sorted_tuples(second_run.report)


def test_unmatched_location_skips_only_enriched_models(build, warehouse):
    assert (
        skipped_models(build("2026-01", [make_trip(dolocationid=999)]))
        == ENRICHMENT_AND_DOWNSTREAM
    )
    assert not warehouse.fact.exists()


def test_duplicate_zone_skips_both_marts(build):
    result = build("2026-01", [make_trip()], zone_rows=[*ZONE_ROWS, ZONE_ROWS[0]])
    assert skipped_models(result) == {DIMENSION, *ENRICHMENT_AND_DOWNSTREAM}


def test_source_schema_mismatch_skips_staging(build):
    result = build(
        "2026-01", [make_trip()], types={"vendorid": "int", "surprise": "string"}
    )
    assert skipped_models(result) == {lineage.STAGED_TRIPS, *FILTER_AND_DOWNSTREAM}
    assert result.report.count() == 54


def test_duplicate_zone_causes_fan_out_only_in_enriched_models(spark, warehouse):
    raw = make_raw_df(
        spark,
        [*trips(2), make_trip(seconds=0), make_trip(vendorid=None, dolocationid=1)],
    )
    lookup = make_lookup_df(spark, [*ZONE_ROWS, (1, "Atlantis", None, "EWR")])
    report = run_all_checks(warehouse, raw, lookup).report
    duplicates = report.filter(
        "check_name = 'unique' AND column_name = 'trip_id' AND failures > 0"
    )
    assert dict(
        collect_sorted_tuples(duplicates.select("relation", "failures"))
    ) == dict.fromkeys(ENRICHMENT_AND_DOWNSTREAM, 3)
    models = lineage.derive_models(raw.drop("file_month"), lookup)
    assert collect_sorted_tuples(report) == collect_sorted_tuples(
        run_checks(spark, models, trip_checks()).report(spark)
    )


def test_detects_broken_plausibility_filter(build, monkeypatch):
    incomplete_filter = F.col("trip_distance_miles") > 0
    monkeypatch.setattr(
        "flagfall.plans.models.intermediate._is_plausible", lambda: incomplete_filter
    )
    result = build(
        "2026-01", [make_trip(), make_trip(seconds=-1), make_trip(trip_distance=0.0)]
    )
    failures = result.report.filter("status = 'fail'").select(
        "relation", "item", "row_count"
    )
    assert collect_sorted_tuples(failures) == [
        (lineage.PLAUSIBLE_TRIPS, "plausible", 1)
    ]
    assert skipped_models(result) == ENRICHMENT_AND_DOWNSTREAM


def test_each_row_is_published_or_quarantined(spark, warehouse, zones):
    records = [
        make_trip(passenger_count=1),
        make_trip(passenger_count=2),
        make_trip(passenger_count=3, vendorid=None, pulocationid=999),
        make_trip(passenger_count=4, pulocationid=999, seconds=0),
        make_trip(passenger_count=5, total_amount=None),
    ]
    publish_with_quarantine(warehouse, make_raw_df(spark, records), zones)
    assert column(warehouse.fact.read(), "passenger_count") == [1]
    assert collect_sorted_tuples(
        warehouse.table(QUARANTINE).read().select("passenger_count", "outcome")
    ) == [
        (2, "duplicate"),
        (3, "null_key"),
        (4, "unlisted_location"),
        (5, "implausible"),
    ]
