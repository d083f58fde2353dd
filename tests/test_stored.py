"""Test reading, writing and compacting stored tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from flagfall.sources.literal import create_literal_df
from flagfall.sources.stored import by_month_of
from tests.rows import collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2026, month, 9) for month in (1, 2, 3))
INITIAL_ROWS = [(JANUARY, 1), (FEBRUARY, 1), (None, 1)]


@pytest.fixture
def frame(spark):
    return lambda rows: create_literal_df(spark, rows, "day date, value int")


@pytest.fixture
def table(warehouse, frame):
    stored_table = warehouse.table("days", by_month_of("day"))
    stored_table.replace(frame(INITIAL_ROWS))
    return stored_table


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_replace_overwrites_all_rows_and_preserves_reader_snapshot(table, frame):
    snapshot_df = table.read()
    old_dirs = table.folders()
    assert collect_sorted_tuples(table.replace(frame([(MARCH, 2)]))) == [(MARCH, 2)]
    assert collect_sorted_tuples(snapshot_df) == INITIAL_ROWS
    assert table.superseded_folders() == [old_dirs[0].rpartition("/")[0]]


def test_empty_table_preserves_schema(table, frame):
    stored_df = table.replace(frame([]))
    assert (stored_df.dtypes, stored_df.count()) == (frame([]).dtypes, 0)


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    value_col = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(0)
    failing_df = (
        spark.range(100, numPartitions=10)
        .select(F.lit(MARCH), value_col)
        .toDF("day", "value")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    assert len(table.superseded_folders()) == 1
    assert collect_sorted_tuples(table.replace(frame([(MARCH, 2)]))) == [(MARCH, 2)]


def test_interrupt_between_write_and_commit_leaves_table_unchanged(
    table, frame, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr("flagfall.sources.filesystem.FileSystem.move", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.append(frame([(MARCH, 2)]))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_compact_merges_appended_directories_and_preserves_rows(
    warehouse, table, frame
):
    table.append(frame([(JANUARY, 2), (None, 2)]))
    expected_rows = collect_sorted_tuples(table.read())
    old_dirs = set(table.folders())
    warehouse.table("days").compact()
    assert (
        collect_sorted_tuples(table.read()) == expected_rows
        and len(table.folders()) == 3
    )
    (unchanged_dir,) = old_dirs & set(table.folders())
    superseded_dirs = tuple(table.superseded_folders())
    assert all(path.startswith(superseded_dirs) for path in old_dirs - {unchanged_dir})
    assert not any(path.startswith(superseded_dirs) for path in table.folders())


def test_append_rejects_schema_or_partitioning_mismatch(warehouse, table, frame):
    with pytest.raises(ValueError, match="columns and types"):
        table.append(frame(INITIAL_ROWS).withColumn("value", F.lit("text")))
    with pytest.raises(ValueError, match="is split by month of day"):
        warehouse.table("days").append(frame(INITIAL_ROWS))


def test_catalog_view_reflects_every_write(spark, warehouse, table, frame):
    other_session = spark.newSession()
    warehouse.table("days").publish_as("default.days")
    table.append(frame([(JANUARY, 1)]))
    assert collect_sorted_tuples(other_session.table("days")) == [
        (JANUARY, 1),
        *INITIAL_ROWS,
    ]
    table.replace(frame([]).withColumn("_note", F.lit("hidden")))
    assert other_session.table("days").dtypes == frame([]).dtypes
    assert other_session.table("days").isEmpty()
