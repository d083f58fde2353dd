"""Pre-build detection of raw numeric values that staging casts would reject, nullify or round."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of, first_matching_rule
from flagfall.functions.numbers import is_finite, round_to_hundredths
from flagfall.operators.checks import Tables
from flagfall.operators.reshape import stack_rows, union_by_name
from flagfall.operators.suite import Outcome
from flagfall.plans.models.marts import Warehouse
from flagfall.plans.models.rules import RAW_RULES
from flagfall.plans.models.staging import AMOUNTS
from flagfall.sources.monthly import FILE_MONTH
from flagfall.sources.scratch import truncate_lineage

CAST_REPORT = "cast_report"
FATAL_ROWS = "fatal_rows"

_CODES = ("vendorid", "ratecodeid", "payment_type", "passenger_count")

# Amounts at or above this threshold round to eleven digits of cents and overflow.
_OVERFLOW_THRESHOLD_CENTS = 10**10 - 0.5


def check_casts(warehouse: Warehouse, sources: Tables) -> Outcome:
    """Count each source's 'nan', 'infinite', 'too_large' and 'rounded' values by file and column.

    The outcome fails if any value would fail a build. Rows with such values are written unchanged
    to `fatal_rows/<source>`. Each source is read once, and bad values never make this job raise.
    """
    issue_dfs = []
    for name, raw in sources.items():
        conditions = _cast_issue_conditions(raw)
        flagged_rows = truncate_lineage(
            raw.filter(any_of(c["finding"].isNotNull() for c in conditions))
        )
        is_fatal = any_of(c["stops_build"] for c in conditions)
        warehouse.table(f"{FATAL_ROWS}/{name}").replace(flagged_rows.filter(is_fatal))
        issues = stack_rows(flagged_rows, *conditions, keep=[FILE_MONTH]).filter(
            "finding IS NOT NULL"
        )
        issue_dfs.append(issues.withColumn("source_table", F.lit(name)))

    group_columns = ["source_table", FILE_MONTH, "column_name", "finding"]
    aggregates = F.count("*").alias("n_values"), F.bool_or("stops_build").alias(
        "stops_build"
    )
    report = warehouse.publish_report(
        CAST_REPORT, union_by_name(issue_dfs).groupBy(*group_columns).agg(*aggregates)
    )
    return Outcome(report, failed=not report.filter("stops_build").isEmpty())


def fatal_columns(raw: DataFrame) -> Column:
    """Return an array of the column names that staging cannot cast in each row; usually empty."""
    names = (
        F.when(c["stops_build"], c["column_name"]) for c in _cast_issue_conditions(raw)
    )
    return F.array_compact(F.array(*names))


def _cast_issue_conditions(raw: DataFrame) -> list[dict[str, Column]]:
    source_columns = {name.lower() for name in raw.columns}
    conditions = []
    for name in filter(
        source_columns.__contains__, (*AMOUNTS.values(), RAW_RULES.distance, *_CODES)
    ):
        value = F.col(name).cast("double")
        rules = {"nan": F.isnan(value), "infinite": ~is_finite(value)}
        if name in _CODES:
            rules["too_large"] = ~F.rint(value).between(-(2**31), 2**31 - 1)
            rules["rounded"] = F.rint(value) != value
        elif name != RAW_RULES.distance:
            rules["too_large"] = F.abs(value * 100) >= _OVERFLOW_THRESHOLD_CENTS
            rules["rounded"] = round_to_hundredths(value) != value
        finding = first_matching_rule(rules)
        is_fatal = finding.isin("infinite", "too_large") & F.lit(
            name != RAW_RULES.distance
        )
        conditions.append(
            {"column_name": F.lit(name), "finding": finding, "stops_build": is_fatal}
        )
    return conditions
