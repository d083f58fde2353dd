"""Test the query plan properties that determine performance at scale."""

import re

import pytest

from flagfall.catalog import QUERIES
from flagfall.plans.models import inputs
from flagfall.sources.stored import by_month_of
from flagfall.statements import load_statement
from tests.comparing import assert_same_rows, run_sql

# Methods above this bytecode size are interpreted by the JVM instead of JIT-compiled.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "5000")

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_trip_scans(plan):
    return re.findall(r"FileScan parquet .*/yellow_trips\.parquet.*", plan)


def test_fact_plan_has_single_filtered_scan_and_no_shuffle(spark, dataset, plan_of):
    plan = plan_of(inputs.fact(spark, dataset))
    (scan,) = find_trip_scans(plan)
    assert "GreaterThan(trip_distance,0.0)" in scan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in scan
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange ", plan)


def test_fact_codegen_stays_below_jit_limit(spark, dataset, plan_of):
    fact_df = inputs.fact(spark, dataset)
    output_df = fact_df.select("*", by_month_of("pickup_datetime").value)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(output_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "name", ["refund_matching", "trip_outliers", "hour_of_week_profile"]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, dataset, nothing_is_small, name
):
    assert_same_rows(
        QUERIES[name](spark, dataset), run_sql(dataset, load_statement(name))
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("profile_grain", 1),
        ("profile_categorical_codes", 1),
        ("profile_null_structure", 1),
        ("profile_ranges_and_anomalies", 2),
        ("check_not_null", 1),
        ("check_relationships", 2),
        ("refund_matching", 2),
        ("airport_traffic", 1),
        ("zone_scorecard", 1),
        ("zone_daily_trend", 1),
        ("zone_hourly_net_flow", 1),
        ("zone_pair_matrix", 3),
        ("hour_of_week_profile", 3),
        ("trip_outliers", 2),
        ("code_drift", 1),
        ("approx_heavy_routes", 1),
        ("zone_demand_clusters", 1),
        ("trips_in_progress", 1),
        ("zone_demand_forecast", 1),
    ],
)
def test_query_has_expected_scan_count_and_no_expensive_operators(
    spark, dataset, plan_of, checkpoints, name, scans
):
    result_df = QUERIES[name](spark, dataset)
    plan = "".join(map(plan_of, [*checkpoints, result_df]))
    assert len(find_trip_scans(plan)) == scans
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|percentile", plan)


def test_report_prunes_unused_columns_and_hashes(spark, dataset, plan_of):
    plan = plan_of(QUERIES["trips_in_progress"](spark, dataset))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert len(read_schema.split(",")) == 4 and "md5" not in plan
