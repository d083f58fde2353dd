"""Batched execution of data quality checks to minimize table scans.

A table's row checks, accepted-values checks and foreign key checks against small parents run in a
single pass. Only checks that need their own shuffle, such as uniqueness, get a separate scan, which
reads just the checked column. Views of the same files can share those scans too; see `SharedScan`.
"""

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.logic import any_of
from flagfall.operators.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    Severity,
    Tables,
    Unique,
)
from flagfall.operators.joins import fits_broadcast, flag_orphans, build_key_set
from flagfall.operators.reshape import alias_columns, stack_rows, union_by_name
from flagfall.sizing import with_small_tasks
from flagfall.sources.literal import create_literal_df

_CHECK_KEY_COLUMNS = ("relation", "check_name", "column_name")
_REPORT_SCHEMA = (
    "relation string, check_name string, column_name string, "
    "severity string, failures bigint, status string"
)


class ChecksFailed(Exception):
    """Raised when an error-severity check fails."""


@dataclass(frozen=True)
class CheckResult:
    """A check and its violation count."""

    check: Check
    failures: int

    @property
    def failed(self) -> bool:
        return self.failures > 0 and self.check.severity == Severity.ERROR

    @property
    def status(self) -> str:
        if self.failed:
            return "fail"
        return "warn" if self.failures else "pass"

    def __str__(self) -> str:
        return f"{' '.join(self.check.identity).strip()}: {self.failures:,}"


@dataclass(frozen=True)
class SuiteResult:
    """Check results in input order, and row counts for the tables with single-pass checks."""

    results: Sequence[CheckResult]
    row_counts: Mapping[str, int]

    @property
    def failed(self) -> bool:
        return any(result.failed for result in self.results)

    def raise_if_failed(self) -> None:
        """Raise `ChecksFailed`, naming the failed checks, if there are any."""
        if self.failed:
            raise ChecksFailed(
                "; ".join(str(result) for result in self.results if result.failed)
            )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its severity, failure count and status."""
        rows = [
            (
                *result.check.identity,
                str(result.check.severity),
                result.failures,
                result.status,
            )
            for result in self.results
        ]
        return create_literal_df(spark, rows, _REPORT_SCHEMA)


@dataclass(frozen=True)
class Outcome:
    """A run's report, and whether any error-severity check failed."""

    report: DataFrame
    failed: bool


@dataclass(frozen=True, eq=False)
class SharedScan:
    """A scan shared by several relations, each defined by a filter condition on `rows`."""

    rows: DataFrame
    conditions: Mapping[str, Column]


def run_checks(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[Check],
    shared_scans: Sequence[SharedScan] = (),
) -> SuiteResult:
    """Run all checks and count the violations of each."""
    scans = {name: SharedScan(df, {name: F.lit(True)}) for name, df in tables.items()}
    shared_by_relation = {
        name: scan for scan in shared_scans for name in scan.conditions
    }
    broadcast_keys = _get_broadcast_parent_keys(tables, checks)
    by_scan = defaultdict(list)
    by_key = defaultdict(list)
    standalone = []
    for check in checks:
        scan = shared_by_relation.get(check.relation, scans[check.relation])
        if isinstance(check, (RowCheck, AcceptedValues)) or check in broadcast_keys:
            by_scan[scan].append(check)
        elif isinstance(check, Unique) and check.relation in shared_by_relation:
            by_key[scan, check.column].append(check)
        else:
            standalone.append(check)

    jobs = [partial(_count_duplicates, *key, group) for key, group in by_key.items()]
    jobs += [
        partial(_count_in_one_pass, *item, broadcast_keys) for item in by_scan.items()
    ]
    counts = ChainMap(
        *run_concurrently(
            spark, [*jobs, partial(_count_failures_in_one_query, tables, standalone)]
        )
    )
    row_counts = {name: counts[name] for name in tables if name in counts}
    return SuiteResult(
        [CheckResult(check, counts[check]) for check in checks], row_counts
    )


def find_violating_rows(
    tables: Tables, checks: Sequence[RowCheck | Relationship]
) -> DataFrame:
    """Return each row once per check it violates, with `relation`, `check_name` and `column_name`.

    Each table is scanned once, regardless of the number of checks.
    """
    by_relation, parents = defaultdict(list), {}
    for check in checks:
        by_relation[check.relation].append(check)
    for group in _group_by_parent(checks):
        parents.update(
            dict.fromkeys(group, build_key_set(group[0].parent_keys(tables)))
        )

    result_dfs = []
    for relation, group in by_relation.items():
        df, conditions = _build_violation_conditions(tables[relation], group, parents)
        check_results = [
            {
                **dict(zip(_CHECK_KEY_COLUMNS, map(F.lit, check.identity))),
                "_is_broken": is_violated,
            }
            for check, is_violated in conditions.items()
        ]
        invalid_df = df.filter(any_of(conditions.values()))
        result_dfs.append(
            stack_rows(invalid_df, *check_results, keep=tables[relation].columns)
        )
    return union_by_name(result_dfs).filter("_is_broken").drop("_is_broken")


def _group_by_parent(checks: Sequence[Check]) -> list[list[Relationship]]:
    """Group foreign key checks by parent column, so that each parent is sized only once."""
    groups = defaultdict(list)
    for check in checks:
        if isinstance(check, Relationship):
            groups[check.parent, check.parent_column].append(check)
    return list(groups.values())


def _get_broadcast_parent_keys(
    tables: Tables, checks: Sequence[Check]
) -> dict[Check, DataFrame]:
    """Return the parent keys for each foreign key check whose parent is small enough to broadcast."""
    broadcast_keys = {}
    for group in _group_by_parent(checks):
        keys = group[0].parent_keys(tables)
        if fits_broadcast(keys):
            broadcast_keys.update(dict.fromkeys(group, F.broadcast(keys.distinct())))
    return broadcast_keys


def _count_failures_in_one_query(
    tables: Tables, checks: Sequence[Check]
) -> dict[Check, int]:
    """Count each check's failures in a single query, so that Spark reuses identical shuffles."""
    count_dfs = [
        check.tally(tables).withColumn("number", F.lit(i))
        for i, check in enumerate(checks)
    ]
    rows = with_small_tasks(union_by_name(count_dfs)).collect() if count_dfs else []
    return {checks[row.number]: row.failures for row in rows}


def _build_violation_conditions(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[Check, DataFrame]
) -> tuple[DataFrame, dict[Check, Column]]:
    """Return `df` joined to its parents, and each row or foreign key check's violation condition."""
    conditions = {}
    for i, check in enumerate(checks):
        if isinstance(check, RowCheck):
            conditions[check] = check.is_broken()
        elif isinstance(check, Relationship):
            flag = f"_is_orphan_{i}"
            df = flag_orphans(df, parents[check], {flag: check.column})
            conditions[check] = F.col(flag)
    return df, conditions


def _count_duplicates(
    scan: SharedScan, column: str, checks: Sequence[Check]
) -> dict[Check, int]:
    """Count the duplicated values of `column` in each relation, using one shared shuffle."""
    counts = {
        f"_in_{i}": F.count_if(scan.conditions[c.relation])
        for i, c in enumerate(checks)
    }
    non_null_df = with_small_tasks(scan.rows.filter(F.isnotnull(column)))
    value_counts = non_null_df.groupBy(column).agg(*alias_columns(counts))
    (row,) = value_counts.agg(
        *(F.count_if(F.col(name) > 1) for name in counts)
    ).collect()
    return dict(zip(checks, row))


def _count_in_one_pass(
    scan: SharedScan, checks: Sequence[Check], parents: Mapping[Check, DataFrame]
) -> dict[str | Check, int]:
    """Return row counts keyed by relation name and failure counts keyed by check.

    Rows are grouped by their values that fail accepted-values checks, so partial aggregation
    collapses all valid rows before the shuffle and distinct invalid values can be counted after it.
    """
    df, violations = _build_violation_conditions(scan.rows, checks, parents)
    conditions = dict(scan.conditions)
    invalid_values = {}
    for check in checks:
        in_relation = scan.conditions[check.relation]
        if check in violations:
            conditions[check] = in_relation & violations[check]
        else:
            invalid_values[check] = F.when(
                in_relation & check.is_unlisted(), F.col(check.column)
            )
    counts = {
        f"_count_{i}": F.count_if(condition)
        for i, condition in enumerate(conditions.values())
    }
    values = {f"_value_{i}": value for i, value in enumerate(invalid_values.values())}
    groups = df.groupBy(*alias_columns(values)).agg(*alias_columns(counts))
    (row,) = groups.agg(*map(F.sum, counts), *map(F.count_distinct, values)).collect()
    return {key: total or 0 for key, total in zip([*conditions, *invalid_values], row)}
