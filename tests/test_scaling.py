"""Test that shuffles, in-task sorts and rewrites stay bounded relative to the input."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flagfall.operators.checks import Unique
from flagfall.operators.suite import SharedScan, run_checks
from flagfall.plans.loading.monthly import MonthlyLoader
from flagfall.plans.profiles.source import candidate_keys
from flagfall.plans.quality.layouts import check_file_schemas
from flagfall.plans.warehouse.quarantine import classify_trips
from flagfall.sizing import with_small_tasks
from flagfall.sources.layouts import MIXED_CASE_COLUMNS
from flagfall.sources.literal import create_literal_df
from flagfall.sources.monthly import (
    file_manifest,
    read_monthly_files,
    write_monthly_files,
)
from flagfall.streaming import records, totals
from flagfall.streaming.feeds import read_trip_stream
from flagfall.streaming.replay import replay
from tests.comparing import assert_same_rows
from tests.rows import (
    column,
    make_raw_df,
    make_trip,
    trips,
    collect_sorted_tuples,
    write_file,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
LARGE_COUNT = 200


@pytest.fixture
def writes(configure, monkeypatch):
    """Capture DataFrames written during a test, with the session using default sort-based writes."""
    configure(MAX_FILE_WRITERS_KEY, "0")
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture
def shuffled(configure, monkeypatch, writes, checkpoints):
    """Return a function counting shuffled rows with a given column across writes, checkpoints and results."""
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr("flagfall.sources.stored._GATHERED_BYTES", 0, raising=False)

    def sum_shuffle_records(plan_node, column_name):
        children = plan_node.children()
        row_count = sum(
            sum_shuffle_records(children.apply(i), column_name)
            for i in range(children.size())
        )
        if (
            plan_node.nodeName() == "Exchange"
            and column_name in plan_node.schema().catalogString()
        ):
            row_count += plan_node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    def count_shuffled_rows(column_name, *result_dfs):
        dfs = [df.select("*") for df in (*writes, *checkpoints, *result_dfs)]
        for df in dfs:
            df.collect()
        return sum(
            sum_shuffle_records(df._jdf.queryExecution().executedPlan(), column_name)
            for df in dfs
        )

    return count_shuffled_rows


@pytest.fixture
def plain_rebalance(spark, monkeypatch):
    """Replace rebalance hints with a repartition, since Spark skips their shuffle without AQE."""
    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "hint", lambda df, _, *columns: df.repartition(2, *columns)
    )


def test_with_small_tasks_preserves_caller_config_and_cache(spark, configure):
    configure(MAX_PARTITION_BYTES_KEY, "1g")
    cached_df = spark.range(3).cache()
    small_tasks_df = with_small_tasks(cached_df)
    assert (
        column(small_tasks_df, "id") == [0, 1, 2]
        and with_small_tasks(small_tasks_df) is small_tasks_df
    )
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
        and cached_df.storageLevel.useMemory
    )
    cached_df.unpersist()


def test_candidate_keys_groups_only_potential_duplicates(spark, shuffled):
    signed_zero_trips = [
        make_trip("2026-02-01", total_amount=zero) for zero in (0.0, -0.0)
    ]
    keys_df = candidate_keys(
        make_raw_df(
            spark,
            [
                *trips(LARGE_COUNT),
                *signed_zero_trips,
                make_trip(),
                make_trip(vendorid=None),
            ],
        )
    )
    stats_by_key = {name: tuple(stats) for name, *stats in keys_df.collect()}
    assert stats_by_key["trip_id"] == (LARGE_COUNT + 3, 1, 2, False)
    assert stats_by_key["natural_key"] == (LARGE_COUNT + 2, 2, 2, False)
    assert stats_by_key["without_vendorid"] == (LARGE_COUNT + 1, 3, 3, False)
    assert 0 < shuffled("tpep_pickup_datetime", keys_df) < 20


def assert_writes_skip_sort(writes):
    """Assert partitioned writes allow enough concurrent writers to skip sorting a month of daily partitions."""
    partitioned_dfs = [
        df for df in writes if df.columns[-1] in ("month", "partition", "output_file")
    ]
    assert partitioned_dfs and all(
        int(df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY)) > 31
        for df in partitioned_dfs
    )


def test_classify_trips_ranks_only_duplicates(spark, zones, shuffled):
    classified_df = classify_trips(
        make_raw_df(spark, [*trips(LARGE_COUNT), make_trip(passenger_count=2)]), zones
    )
    outcomes_df = classified_df.groupBy("outcome", "passenger_count").count()
    assert collect_sorted_tuples(outcomes_df) == [
        ("duplicate", 2, 1),
        ("published", 1, LARGE_COUNT),
    ]
    assert shuffled("fare_amount", classified_df) == 2


def test_uniqueness_checks_use_small_input_splits(spark, monkeypatch):
    input_df = create_literal_df(spark, [(1,), (1,), (2,)], "key int")
    split_sizes = []
    original_collect = type(input_df).collect

    def record_split_size(df):
        split_sizes.append(df.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY))
        return original_collect(df)

    monkeypatch.setattr(type(input_df), "collect", record_split_size)
    checks = [Unique("a", "key"), Unique("b", "key")]
    shared_scan = SharedScan(input_df, {"b": F.lit(True)})
    suite = run_checks(spark, {"a": input_df, "b": input_df}, checks, [shared_scan])
    assert [result.failures for result in suite.results] == [1, 1]
    assert split_sizes == [str(32 * 2**20)] * 2


def test_reloading_file_with_late_trip_does_not_rewrite_earlier_files(
    warehouse, zones, tmp_path
):
    loader = MonthlyLoader(warehouse, zones)
    loader.load(write_file(tmp_path / "t_2026-01.parquet", trips(3)))
    january_dirs = set(warehouse.fact.folders())
    february_path = write_file(
        tmp_path / "t_2026-02.parquet",
        [make_trip("2026-02-02"), make_trip("2026-01-31")],
    )
    for _ in range(2):
        loader.load(february_path, force=True)
    assert (
        january_dirs < set(warehouse.fact.folders())
        and warehouse.fact.read().count() == 5
    )


def test_micro_batch_write_skips_sort(spark, warehouse, zones, writes, tmp_path):
    write_file(
        tmp_path / "files" / "t_2026-01.parquet", [make_trip(), make_trip("2025-12-31")]
    )
    trip_stream = read_trip_stream(spark, f"{tmp_path}/files/*.parquet")
    records.ingest_fact(trip_stream, zones, warehouse).awaitTermination()
    assert warehouse.fact.read().count() == 2
    assert_writes_skip_sort(writes)


def test_unsorted_monthly_write_preserves_column_name_case(spark, writes, tmp_path):
    mixed_case_df = make_raw_df(spark, [make_trip()]).toDF(
        *MIXED_CASE_COLUMNS, "file_month"
    )
    write_monthly_files(mixed_case_df, str(tmp_path), "t")
    assert not check_file_schemas(
        spark, f"{tmp_path}/*.parquet", MIXED_CASE_COLUMNS
    ).failed
    assert_writes_skip_sort(writes)


def test_large_monthly_file_has_multiple_row_groups(spark, tmp_path):
    note_col = F.sha2(F.col("id").cast("string"), 512)
    month_col = F.lit(date(2026, 1, 1))
    df = (
        spark.range(200_000, numPartitions=1)
        .select(note_col, month_col)
        .toDF("note", "file_month")
    )
    write_monthly_files(df, str(tmp_path), "t")
    (part_file,) = tmp_path.glob("t_2026-01.parquet/*.parquet")
    assert pq.read_metadata(part_file).num_row_groups > 1
    assert (
        column(file_manifest(spark, f"{tmp_path}/*.parquet"), "row_count")
        == [200_000] * 2
    )


def test_write_preserves_rows_when_months_exceed_writer_limit(spark, writes, tmp_path):
    months = [date(2020 + n // 12, 1 + n % 12, 1) for n in range(42)]
    df = create_literal_df(
        spark, list(enumerate(months * 2)), "code int, file_month date"
    )
    assert len(write_monthly_files(df.coalesce(1), str(tmp_path), "t")) == len(months)
    assert_same_rows(read_monthly_files(spark, f"{tmp_path}/*.parquet"), df)
    assert_writes_skip_sort(writes)


def test_hourly_demand_replay_does_not_sort_trips(spark, warehouse, zones, writes):
    replay(
        lambda pattern: totals.count_hourly_demand(
            read_trip_stream(spark, pattern), zones, warehouse
        ),
        make_raw_df(spark, trips(3)),
    )
    assert column(warehouse.table(totals.HOURLY_DEMAND).read(), "trips") == [3]
    assert_writes_skip_sort(writes)


def test_quality_monitor_replay_does_not_sort_trips(spark, warehouse, zones, writes):
    replay(
        lambda pattern: totals.monitor_quality(
            read_trip_stream(spark, pattern), zones, warehouse
        ),
        make_raw_df(spark, trips(3)),
    )
    assert column(warehouse.table(totals.FEED_QUALITY).read(), "records") == [3]
    assert_writes_skip_sort(writes)


def test_pickup_sessions_replay_does_not_sort_trips(spark, warehouse, writes):
    replay(
        lambda pattern: totals.track_pickup_sessions(
            read_trip_stream(spark, pattern), warehouse
        ),
        make_raw_df(spark, trips(3)),
    )
    assert column(totals.read_pickup_sessions(warehouse), "trips") == [3]
    assert_writes_skip_sort(writes)


def test_streamed_file_is_split_across_tasks_regardless_of_session_config(
    spark, warehouse, zones, configure, monkeypatch, tmp_path
):
    configure(MAX_PARTITION_BYTES_KEY, "1g")
    monkeypatch.setattr("flagfall.sizing._AT_MOST", {MAX_PARTITION_BYTES_KEY: 1024})
    path = write_file(tmp_path / "files" / "t_2026-01.parquet", trips(LARGE_COUNT))
    pq.write_table(pq.read_table(path), path, row_group_size=LARGE_COUNT // 4)
    trip_stream = read_trip_stream(spark, f"{tmp_path}/files/*.parquet")
    records.ingest_fact(trip_stream, zones, warehouse).awaitTermination()
    part_files = Path(warehouse.fact.path).rglob("*.parquet")
    assert [pq.read_metadata(part_file).num_rows for part_file in part_files] == [
        LARGE_COUNT // 4
    ] * 4
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
