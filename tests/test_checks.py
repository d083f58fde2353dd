"""Test that each check type detects violations and reports a matching failure count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.operators.checks import (
    AcceptedValues,
    ExpectedColumns,
    NotNull,
    QueryCheck,
    Relationship,
    RuleCheck,
    Severity,
    Unique,
)
from flagfall.operators.suite import ChecksFailed, run_checks, find_violating_rows
from flagfall.plans.quality.trip_checks import trip_checks
from flagfall.sources.literal import create_literal_df
from tests.rows import collect_sorted_tuples


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, "a"),
        (1, "A"),
        (1, "A"),
        (9, ""),
        (9, None),
        (None, "a"),
        (None, "a"),
    ]
    return {
        "child": create_literal_df(spark, child_rows, "id int, kind string"),
        "parent": create_literal_df(spark, [(1,), (1,), (None,)], "key bigint"),
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_failure_counts_match_violations(request, spark, tables, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    expected = {
        Unique("child", "id"): [(1, 3), (9, 2)],
        NotNull("child", "kind"): [(9, None)],
        AcceptedValues("child", "kind", ["a"]): [("", 1), ("A", 2)],
        AcceptedValues("child", "id", [1, 9]): [],
        Relationship("child", "id", "parent", "key"): [(9, ""), (9, None)],
        RuleCheck("child", "small", F.col("id") > 5): [(9, ""), (9, None)],
        ExpectedColumns("child", ["z", "kind", "ID"]): [("z, ID", "id")],
        ExpectedColumns("child", ["kind", "id"]): [],
        QueryCheck(
            "child", "few", lambda df: df.groupBy().count().filter("count > 5")
        ): [(7,)],
    }
    suite = run_checks(spark, tables, list(expected))
    assert suite.row_counts == {"child": 7}
    for result, violations in zip(suite.results, expected.values(), strict=True):
        assert collect_sorted_tuples(result.check.violations(tables)) == violations
        assert result.failures == len(violations)


@pytest.mark.parametrize("is_large", [False, True])
def test_row_is_reported_once_per_failed_check(request, tables, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    checks = [NotNull("child", "kind"), Relationship("child", "id", "parent", "key")]
    assert collect_sorted_tuples(find_violating_rows(tables, checks)) == [
        (9, "", "child", "relationships", "id"),
        (9, None, "child", "not_null", "kind"),
        (9, None, "child", "relationships", "id"),
    ]


def test_only_error_severity_fails_suite(spark, tables):
    warning_check = Unique("child", "id", severity=Severity.WARN)
    suite = run_checks(
        spark, tables, [warning_check, ExpectedColumns("parent", ["key"])]
    )
    assert [result.status for result in suite.results] == ["warn", "pass"]
    suite.raise_if_failed()
    with pytest.raises(ChecksFailed, match="child not_null id: 2"):
        run_checks(
            spark, tables, [warning_check, NotNull("child", "id")]
        ).raise_if_failed()


def test_trip_suite_has_expected_checks(spark):
    checks = trip_checks()
    assert len({check.identity for check in checks}) == 47
    assert Counter(check.check_name for check in checks) == {
        "unique": 7,
        "not_null": 26,
        "accepted_values": 5,
        "relationships": 4,
        "columns": 3,
        "plausible": 2,
    }
