"""Detection of schema drift that goes unnoticed when columns are resolved by name on read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.checks import ExpectedColumns, Tables
from flagfall.operators.profiling import compare_layouts
from flagfall.operators.suite import Outcome
from flagfall.sources.layouts import RAW_COLUMNS, RAW_TRIP_TYPES, as_ddl
from flagfall.sources.literal import create_literal_df
from flagfall.sources.monthly import (
    FILE_MONTH,
    file_month,
    file_prefix,
    file_stem,
    find_schema_groups,
)


def find_schema_differences(
    sources: Tables, expected: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return the missing and extra columns of each source that differs from the expected schema."""
    tables = {name: source.drop(FILE_MONTH) for name, source in sources.items()}
    rows = [
        (name, *difference)
        for name in tables
        for difference in ExpectedColumns(name, expected).differences(tables)
    ]
    schema = "relation string, missing_columns string, extra_columns string"
    return create_literal_df(next(iter(tables.values())).sparkSession, rows, schema)


def report_schema_drift(
    spark: SparkSession, pattern: str, column_names: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Every monthly file's columns and types, and how they drift from the declared layout.

    A build checks all files as one source, in which a column that only some files lack is still
    present. This looks at each file, and reads only footers.
    """
    empty_dfs = {
        file_stem(file): create_literal_df(spark, [], group.schema)
        for group in find_schema_groups(spark, pattern)
        for file in group.files
    }
    declared_types = dict(zip(column_names, RAW_TRIP_TYPES.values(), strict=True))
    return compare_layouts(
        empty_dfs, create_literal_df(spark, [], as_ddl(declared_types))
    )


def check_file_schemas(
    spark: SparkSession, pattern: str, expected: Sequence[str]
) -> Outcome:
    """Check that each monthly file has exactly the expected column names, reading only footers.

    `hidden_columns` lists missing columns that exist in another file, which a build won't detect.
    """
    schema_groups, rows = find_schema_groups(spark, pattern), []
    all_columns = {name for group in schema_groups for name in group.schema.names}
    for group in schema_groups:
        missing = [name for name in expected if name not in group.schema.names]
        extra = [name for name in group.schema.names if name not in expected]
        differences = missing, extra, [name for name in missing if name in all_columns]
        findings = *map(", ".join, differences), "fail" if missing or extra else "pass"
        rows += [
            (file_prefix(file), file_month(file), *findings) for file in group.files
        ]
    schema = (
        "source_table string, file_month date, missing_columns string, extra_columns string, "
        "hidden_columns string, status string"
    )
    return Outcome(
        create_literal_df(spark, rows, schema), any(row[-1] == "fail" for row in rows)
    )
