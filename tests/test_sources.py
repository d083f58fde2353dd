"""Test monthly file I/O, CSV lookups and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from flagfall.plans.quality.layouts import report_schema_drift
from flagfall.plans.warehouse import queries
from flagfall.sources import monthly
from flagfall.sources.layouts import RAW_TRIP_TYPES
from flagfall.sources.literal import collect_bounded
from flagfall.sources.lookup import read_zone_lookup
from flagfall.sources.scratch import get_shared_folder
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    ZONE_ROWS,
    make_raw_df,
    make_trip,
    trips,
    collect_sorted_tuples,
    write_file,
    write_zone_csv,
)


def test_read_aligns_drifted_schemas_by_name_and_widens_types(spark, tmp_path):
    old_schema = {"passenger_count": "double", "VendorID": "bigint", "note": "string"}
    write_file(
        tmp_path / "t_2020-11.parquet",
        [make_trip(passenger_count=1.5, note="é\n")],
        old_schema,
    )
    new_schema = {
        "vendorid": "int",
        "passenger_count": "bigint",
        "airport_fee": "double",
    }
    write_file(
        tmp_path / "t_2026-01.parquet" / "part-0.parquet",
        [make_trip(vendorid=7)] * 2,
        new_schema,
    )

    df = monthly.read_monthly_files(spark, f"{tmp_path}/t_*.parquet")

    assert df.dtypes[:2] == [("vendorid", "bigint"), ("passenger_count", "double")]
    assert collect_sorted_tuples(df) == [
        (2, 1.5, None, "é\n", date(2020, 11, 1)),
        *[(7, 1.0, 0.0, None, date(2026, 1, 1))] * 2,
    ]


def test_read_raises_when_pattern_matches_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        monthly.read_monthly_files(spark, f"{tmp_path}/*.parquet")


def test_download_round_trips_through_monthly_files(spark, tmp_path):
    download_df = make_raw_df(
        spark, [*trips(3), *trips(2, file_month=date(2025, 12, 1))]
    )
    output_dir = tmp_path / "from 1999-09 on"
    paths = monthly.write_monthly_files(download_df, str(output_dir), "cabs")
    assert [Path(path).name for path in paths] == [
        "cabs_2025-12.parquet",
        "cabs_2026-01.parquet",
    ]
    assert_same_rows(
        monthly.read_monthly_files(spark, f"{output_dir}/*.parquet"), download_df
    )


def test_manifest_handles_empty_files_and_special_characters_in_names(spark, tmp_path):
    file_sizes = [
        Path(write_file(tmp_path / f"{name}.parquet", trips(count))).stat().st_size
        for name, count in [("a b+é_2026-01", 3), ("empty", 0)]
    ]
    assert collect_sorted_tuples(monthly.file_manifest(spark, f"{tmp_path}/*")) == [
        ("a b+é_2026-01", 3, file_sizes[0]),
        ("empty", 0, file_sizes[1]),
        ("total", 3, sum(file_sizes)),
    ]


def test_manifest_totals_reconcile_with_dataset(spark, dataset):
    manifest = {
        row.file_name: row for row in queries.file_manifest(spark, dataset).collect()
    }
    total = manifest.pop("total")
    assert total.row_count == run_sql(dataset, "${scan_union_by_name}").num_rows
    assert total.row_count == sum(row.row_count for row in manifest.values())
    assert total.size_bytes == sum(row.size_bytes for row in manifest.values())
    assert all(row.size_bytes > 0 for row in manifest.values())


def test_zone_lookup_preserves_placeholder_strings(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            read_zone_lookup(spark, write_zone_csv(tmp_path / "zones.csv"))
        )
        == ZONE_ROWS
    )


def test_zone_lookup_raises_on_malformed_record(spark, tmp_path):
    path = write_zone_csv(
        tmp_path / "zones.csv", [("one", "Queens", "Hill", "Boro Zone")]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_zone_lookup(spark, path).collect()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_get_shared_folder_prefers_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///elsewhere"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_schema_drift_reports_column_missing_from_latest_file(spark, tmp_path):
    write_file(tmp_path / "t_2026-01.parquet", [make_trip()])
    drifted_schema = {
        name: dtype for name, dtype in RAW_TRIP_TYPES.items() if name != "extra"
    }
    write_file(tmp_path / "t_2026-02.parquet", [make_trip()], drifted_schema)
    drift_df = report_schema_drift(spark, f"{tmp_path}/*").filter("drift <> 'same'")
    assert collect_sorted_tuples(drift_df) == [
        ("t_2026-02", "extra", None, None, "missing")
    ]
