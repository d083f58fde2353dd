"""Test deterministic sampling."""

import hashlib
from datetime import date
from pathlib import Path

import pytest

from flagfall.operators.sampling import sample_bottom_k
from flagfall.plans.warehouse.samples import (
    current_samples,
    write_download_samples,
    write_samples,
)
from flagfall.sources.layouts import RAW_TRIP_TYPES
from flagfall.sources.literal import create_literal_df
from flagfall.sources.monthly import read_monthly_files, write_monthly_files
from tests.comparing import assert_same_rows
from tests.rows import make_raw_df, trips, collect_sorted_tuples, write_file


def generate_md5_hashes(count):
    return [hashlib.md5(str(number).encode()).hexdigest() for number in range(count)]


@pytest.mark.parametrize("partitions", [1, 9])
def test_sample_bottom_k_keeps_lowest_digests_per_group(spark, partitions):
    digests_by_group = {
        "even": generate_md5_hashes(3000),
        "small": generate_md5_hashes(7),
        "copies below the cut": ["0" * 32] * 1000 + generate_md5_hashes(2000),
        "copies above the cut": ["f" * 32] * 3000 + generate_md5_hashes(5),
        None: generate_md5_hashes(200),
    }
    rows = [
        (group, digest)
        for group, digests in digests_by_group.items()
        for digest in digests
    ]
    df = create_literal_df(spark, rows, "name string, digest string").repartition(
        partitions
    )
    sampled_rows = sample_bottom_k(df, "name", "digest", 20).collect()
    for group, digests in digests_by_group.items():
        assert (
            sorted(row.digest for row in sampled_rows if row.name == group)
            == sorted(digests)[:20]
        )


def test_sample_bottom_k_handles_high_cardinality_group_key(spark, nothing_is_small):
    df = spark.range(630_000).selectExpr(
        "id % 210000 AS name", "md5(string(id)) AS digest"
    )
    assert sample_bottom_k(df, "name", "digest", 1).count() == 210_000


def test_write_samples_preserves_schemas_and_overwrites_previous_samples(
    spark, tmp_path
):
    old_schema = {
        "note": "string",
        "tpep_pickup_datetime": "timestamp_ntz",
        "VendorID": "bigint",
    }
    files = {
        "a b+é_2020-11": write_file(
            tmp_path / "raw/a b+é_2020-11.parquet", trips(30), old_schema
        ),
        "t_2026-01": write_file(
            tmp_path / "raw/t_2026-01.parquet", trips(30), RAW_TRIP_TYPES
        ),
        "t_2026-02": write_file(tmp_path / "raw/t_2026-02.parquet", [], RAW_TRIP_TYPES),
    }
    samples_dir = str(tmp_path / "samples")
    first_pattern = write_samples(spark, files["t_2026-01"], samples_dir, size=5)
    single_file_rows = collect_sorted_tuples(read_monthly_files(spark, first_pattern))

    pattern = write_samples(spark, f"{tmp_path}/raw/*.parquet", samples_dir, size=5)

    assert current_samples(samples_dir) == first_pattern == pattern
    for name, path in files.items():
        sample_df = spark.read.parquet(f"{Path(pattern).parent}/{name}_ci.parquet")
        source_df = spark.read.parquet(path)
        assert sample_df.dtypes == source_df.dtypes
        assert sample_df.count() == min(5, source_df.count())
        assert set(sample_df.collect()) <= set(source_df.collect())
    january_df = read_monthly_files(spark, pattern).filter("file_month = '2026-01-01'")
    assert (
        collect_sorted_tuples(january_df.select(*RAW_TRIP_TYPES, "file_month"))
        == single_file_rows
    )

    write_samples(spark, files["t_2026-01"], samples_dir, size=2)
    assert read_monthly_files(spark, first_pattern).count() == 2


def test_download_samples_match_monthly_file_samples(spark, tmp_path):
    download_df = make_raw_df(
        spark, [*trips(30), *trips(3, file_month=date(2026, 2, 1))]
    )
    write_monthly_files(download_df, f"{tmp_path}/raw", "t")
    monthly_pattern = write_samples(spark, f"{tmp_path}/raw/*", f"{tmp_path}/a", size=5)
    download_pattern = write_download_samples(
        spark, {"t": download_df}, f"{tmp_path}/b", size=5
    )
    assert_same_rows(
        *(
            read_monthly_files(spark, pattern, with_name=True)
            for pattern in (download_pattern, monthly_pattern)
        )
    )
