"""Test the CLI end to end, from monthly source files to reports."""

import inspect
import shutil

import pyarrow.parquet as pq
import pytest

from flagfall.catalog import PROFILES, REPORTS
from flagfall.cli import main
from flagfall.plans.models.lineage import derive_models
from flagfall.plans.warehouse.layers import LAYERS
from flagfall.sources.layouts import (
    DELIVERY_TYPES,
    LEGACY_TYPES,
    MIXED_CASE_COLUMNS,
    RAW_TRIP_TYPES,
)
from flagfall.streaming import records, totals
from tests.comparing import assert_same_rows
from tests.rows import (
    column,
    make_delivery,
    make_trip,
    trips,
    collect_sorted_tuples,
    write_file,
    write_zone_csv,
)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner that fills in default test paths for bare options such as --source."""
    default_paths = {
        "--source": f"{tmp_path}/raw/*.parquet",
        "--deliveries": f"{tmp_path}/late/*.parquet",
        "--zones": write_zone_csv(tmp_path / "zones.csv"),
        "--warehouse": warehouse.folder,
        "--folder": f"{tmp_path}/samples",
        "--save": f"{tmp_path}/saved",
    }

    def run_command(command):
        return main(
            [
                f"{arg}={default_paths[arg]}" if arg in default_paths else arg
                for arg in command.split()
            ],
            spark,
        )

    return run_command


def test_builds_mixed_case_files_and_reports_updated_zones(
    spark, run, tmp_path, warehouse
):
    schema = dict(zip(MIXED_CASE_COLUMNS, RAW_TRIP_TYPES.values())) | {
        "PULocationID": "int"
    }
    write_file(
        tmp_path / "raw/t_2026-01.parquet", trips(2) + trips(1, dolocationid=3), schema
    )
    assert run("build --source --zones --warehouse") == 1
    assert run("build --source --zones --warehouse --mixed-case") == 0

    write_zone_csv(
        tmp_path / "zones.csv", [(2, "Manhattan", "New Market", "Yellow Zone")]
    )
    assert run("merge-zones --zones --warehouse") == 0
    assert run("report top_routes --warehouse --places 1 --save") == 0
    assert column(spark.read.parquet(f"{tmp_path}/saved"), "dropoff_zone_name") == [
        "New Market"
    ]


def test_files_are_profiled_sampled_and_loaded(spark, run, tmp_path, warehouse, capsys):
    write_file(tmp_path / "raw/t_2026-01.parquet", trips(4))
    assert (
        run("profile ranges_and_anomalies --source --after-coverage 2026-01-01 --save")
        == 0
    )
    assert column(spark.read.parquet(f"{tmp_path}/saved"), "post_coverage_pickups") == [
        4
    ]
    assert run("profile reconcile --source") == run("manifest --source") == 0
    assert "kept" in capsys.readouterr().out
    assert run("sample --source --folder --rows 3") == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 3
    assert run("load --source --zones --warehouse") == 0
    assert warehouse.fact.read().count() == 4


def test_redeliveries_are_merged_and_streamed(run, tmp_path, warehouse):
    write_file(tmp_path / "raw/t_2026-01.parquet", [make_trip(), make_trip()])
    redeliveries = [make_delivery(1, "2026-02-01 00:00", make_trip(passenger_count=6))]
    write_file(tmp_path / "late/1.parquet", redeliveries, DELIVERY_TYPES)
    assert run("merge-deliveries --source --deliveries --zones --warehouse") == 0
    assert column(warehouse.fact.read(), "passenger_count") == [6]
    assert run("stream-deliveries --source --deliveries --warehouse") == 0
    assert warehouse.table(records.DISTINCT_TRIPS).read().count() == 1
    assert run("stream --source --zones --warehouse") == 0
    assert column(totals.read_pickup_sessions(warehouse), "trips") == [2]


@pytest.mark.parametrize(
    ("jobs", "inputs"), [(PROFILES, {"raw", "staged"}), (REPORTS, {"fact", "zones"})]
)
def test_registered_jobs_require_only_inputs_supplied_by_command(jobs, inputs):
    for job in jobs.values():
        parameters = inspect.signature(job).parameters.values()
        assert {
            param.name for param in parameters if param.default is param.empty
        } <= inputs


def test_dirty_files_fail_checks_but_publish_with_quarantine(run, tmp_path, capsys):
    write_file(tmp_path / "raw/t_2026-01.parquet", [make_trip(), make_trip()])
    assert run("check --source --zones --warehouse") == 1
    assert run("quarantine --source --zones --warehouse") == 0
    assert run("drift --source") == run("compact --warehouse") == 0
    assert "duplicate" in capsys.readouterr().out
    assert run("folders --warehouse") == 0
    assert pq.read_table(capsys.readouterr().out.strip()).num_rows == 1


def test_published_fact_stays_in_sync_across_commands(
    spark, run, tmp_path, warehouse, capsys
):
    def read_passenger_counts():
        fact = spark.newSession().table("cab_marts.fct_yellow_trips")
        assert fact.dtypes == warehouse.fact.read().dtypes
        return sorted(column(fact, "passenger_count"))

    write_file(tmp_path / "raw/t 1_2026-01.parquet", [make_trip()])
    assert run("publish --warehouse --database cab_marts") == 0
    assert run("build --source --zones --warehouse") == 0
    assert read_passenger_counts() == [1]

    late_trip = make_trip("2026-01-31 10:00", passenger_count=2)
    write_file(
        tmp_path / "raw/t_2026-02.parquet",
        [late_trip, make_trip("2026-02-02", passenger_count=3)],
    )
    capsys.readouterr()
    assert run("load --source --zones --warehouse") == 0
    assert capsys.readouterr().out.count(
        ".parquet"
    ) == 1 and read_passenger_counts() == [1, 2, 3]

    legacy_trips = [make_trip("2020-11-02 10:00", passenger_count=4.0)]
    legacy_schema = dict(
        zip(MIXED_CASE_COLUMNS[:-2], (RAW_TRIP_TYPES | LEGACY_TYPES).values())
    )
    write_file(tmp_path / "raw/t_2020-11.parquet", legacy_trips, legacy_schema)
    assert run("stream --source --zones --warehouse") == 0
    assert read_passenger_counts() == [1, 2, 3, 4]

    corrections = [
        make_delivery(1, "2026-03-01 00:00", late_trip | {"passenger_count": 5})
    ]
    write_file(tmp_path / "late/1.parquet", corrections, DELIVERY_TYPES)
    assert run("merge-deliveries --source --deliveries --zones --warehouse") == 0
    assert read_passenger_counts() == [1, 3, 4, 5]

    write_zone_csv(tmp_path / "zones.csv", [(1, "Queens", "Harbour", "Boro Zone")])
    assert run("merge-zones --zones --warehouse") == 0
    assert (
        run("load --source --zones --warehouse --force")
        == run("settle --warehouse")
        == 0
    )
    assert read_passenger_counts() == [1, 3, 4, 5]
    assert run("report monthly_borough_totals --warehouse --month 2026-01 --save") == 0
    report = spark.read.parquet(f"{tmp_path}/saved").drop("pickup_month")
    assert collect_sorted_tuples(report) == [("Queens", 2, 6, 25)]


def test_long_manifest_is_not_truncated(run, tmp_path, capsys):
    for i in range(110):
        write_file(
            tmp_path / f"raw/t_{2010 + i // 12}-{i % 12 + 1:02}.parquet", [make_trip()]
        )
    assert run("manifest --source") == 0
    _, *lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 111 and lines[-1].startswith("total\t110\t")


def test_validates_column_casing_and_casts_per_file(spark, run, tmp_path, capsys):
    schema = dict(zip(MIXED_CASE_COLUMNS, RAW_TRIP_TYPES.values()))
    write_file(tmp_path / "raw/t_2026-01.parquet", [make_trip()], schema)
    assert run("drift --source --mixed-case") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1
    assert (
        run("check-files --source --mixed-case")
        == run("check-casts --source --warehouse")
        == 0
    )

    schema["airport_fee"] = schema.pop("Airport_fee")
    write_file(tmp_path / "raw/t_2026-02.parquet", [make_trip(extra=1e8)], schema)
    assert run("check-casts --source --warehouse") == 1
    assert run("check-files --source --mixed-case --save") == 1
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/saved").drop("file_month")
    ) == [
        ("t", "", "", "", "pass"),
        ("t", "Airport_fee", "airport_fee", "Airport_fee", "fail"),
    ]


def test_published_layer_views_match_models(spark, run, tmp_path, dataset):
    (tmp_path / "raw").mkdir()
    source_path = shutil.copy(
        f"{dataset}/yellow_trips.parquet", tmp_path / "raw/t_2026-01.parquet"
    )
    zones_path = f"{dataset}/taxi_zones.parquet"
    assert (
        run(f"publish-layers --source --zones={zones_path} --warehouse --prefix cab_")
        == 0
    )
    models = derive_models(
        spark.read.parquet(str(source_path)), spark.read.parquet(zones_path)
    )
    for layer in ("staging", "intermediate"):
        for model in LAYERS[layer]:
            view = spark.newSession().table(f"cab_{layer}.{model.name}")
            assert_same_rows(view, models[model.name])
