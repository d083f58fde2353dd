"""Data profiling for any table: schema, grain, categorical codes, nulls and column statistics."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flagfall.functions.keys import fingerprint
from flagfall.functions.logic import all_matching_rules, any_of, null_as_false
from flagfall.functions.numbers import is_finite, percent_share, round_to_hundredths
from flagfall.operators.reshape import (
    alias_columns,
    stack_columns,
    stack_rows,
    union_by_name,
)
from flagfall.operators.sieves import split_off_repeats
from flagfall.operators.skew import split_hot_keys
from flagfall.sizing import with_small_tasks
from flagfall.sources.literal import create_literal_df
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet


@dataclass(frozen=True)
class CodedColumn:
    """A categorical column and the codes that the data dictionary defines for it."""

    column: str
    documented: Collection[object]


def compare_layouts(
    tables: Mapping[str, DataFrame], reference_df: DataFrame
) -> DataFrame:
    """Report each table's columns, positions, types and schema drift from `reference_df`.

    `drift` is 'missing', 'extra', 'retyped' or 'same'. No data is scanned.
    """
    expected_types = dict(reference_df.dtypes)

    def classify_drift(name: str, data_type: str) -> str:
        if name not in expected_types:
            return "extra"
        return "same" if data_type == expected_types[name] else "retyped"

    rows = []
    for table, df in tables.items():
        for position, (name, data_type) in enumerate(df.dtypes, start=1):
            rows.append(
                (table, name, position, data_type, classify_drift(name, data_type))
            )
        missing_cols = [name for name in expected_types if name not in df.columns]
        rows += [(table, name, None, None, "missing") for name in missing_cols]
    schema = (
        "source_table string, column_name string, column_position int, "
        "data_type string, drift string"
    )
    return create_literal_df(reference_df.sparkSession, rows, schema)


def profile_key(
    df: DataFrame, key: Sequence[str], key_aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row with `total_rows`, `distinct_keys` and `duplicate_rows`. Nulls compare equal.

    `key_aggregates` are extra duplicate-insensitive aggregates of key columns, such as a minimum.
    """
    key_counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    total_rows = F.coalesce(F.sum("_rows"), F.lit(0))
    return key_counts.agg(
        total_rows.alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        (total_rows - F.count("*")).alias("duplicate_rows"),
        *alias_columns(key_aggregates),
    )


def compare_keys(
    df: DataFrame, *candidate_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the distinct count, duplicate count and largest group size of each candidate key.

    Each candidate set shuffles a hash of the columns its keys share. A row with a unique hash is
    unique under every candidate, so only the remaining rows are grouped by value: in one shuffle
    for the whole set, or in one per candidate for hot hashes.
    """
    df, group_size_dfs = with_small_tasks(df), []
    for candidates in candidate_sets:
        columns = list(
            dict.fromkeys(name for key in candidates.values() for name in key)
        )
        common_cols = [
            name for name in columns if all(name in key for key in candidates.values())
        ]
        projections = [
            {
                "candidate": F.lit(name),
                **{c: F.when(F.lit(c in key), F.col(c)) for c in columns},
            }
            for name, key in candidates.items()
        ]
        common_hash = fingerprint(*map(F.col, common_cols))
        _, possible_duplicates = split_off_repeats(df.select(*columns), common_hash)
        counts = possible_duplicates.groupBy(*columns).agg(F.count("*").alias("rows"))
        hashed_counts = materialize_to_parquet(counts).withColumn(
            "_common", common_hash
        )
        regular_df, hot_df = split_hot_keys(hashed_counts, "_common")
        for subset in [regular_df.repartition("_common")] + (
            [] if hot_df is None else [hot_df]
        ):
            stacked = stack_rows(subset, *projections, keep=["_common", "rows"])
            sizes = stacked.groupBy("_common", "candidate", *columns).agg(
                F.sum("rows").alias("n")
            )
            group_size_dfs.append(sizes.select("candidate", "n"))

    total_rows = df.count()
    placeholder_rows = [
        (name, None) for candidates in candidate_sets for name in candidates
    ]
    placeholder_df = create_literal_df(
        df.sparkSession, placeholder_rows, "candidate string, n bigint"
    )
    duplicate_count = F.zeroifnull(F.sum(F.col("n") - 1))
    summaries = (
        union_by_name([placeholder_df, *group_size_dfs])
        .groupBy("candidate")
        .agg(
            (total_rows - duplicate_count).alias("distinct_keys"),
            duplicate_count.alias("duplicate_rows"),
            F.coalesce(F.max("n"), F.lit(min(total_rows, 1))).alias("largest_group"),
        )
    )
    return summaries.withColumn("is_unique", F.col("duplicate_rows") == 0)


def profile_codes(df: DataFrame, columns: Mapping[str, CodedColumn]) -> DataFrame:
    """Return each code's row count, percentage and whether it is documented, per labelled column.

    Null counts as a separate code, shown as '<null>'. The table is scanned once.
    """
    stacked = stack_columns(df, {label: spec.column for label, spec in columns.items()})
    counts = stacked.groupBy("column_name", "code").agg(F.count("*").alias("rows"))
    total_rows = F.sum("rows").over(Window.partitionBy("column_name"))
    is_documented = any_of(
        (F.col("column_name") == label) & F.col("code").isin(*map(str, spec.documented))
        for label, spec in columns.items()
    )
    return counts.select(
        "column_name",
        F.coalesce("code", F.lit("<null>")).alias("code"),
        "rows",
        round_to_hundredths(percent_share(F.col("rows"), total_rows)).alias(
            "pct_of_column"
        ),
        null_as_false(is_documented).alias("is_documented"),
    ).orderBy("column_name", F.desc("rows"), "code")


def profile_code_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Measure period-over-period drift in each column's codes, omitting the first period.

    `new_codes` counts codes in no earlier period; `vanished_codes` counts those lost since the
    previous one. `share_shift` is the total variation distance between the two distributions.
    """
    stacked = stack_columns(df, {name: name for name in columns}, keep=[period])
    counts = truncate_lineage(stacked.groupBy(period, "column_name", "code").count())

    column_window = Window.partitionBy("column_name").orderBy(period)
    period_totals = (
        counts.groupBy(period, "column_name")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("codes"))
        .withColumn("previous_period", F.lag(period).over(column_window))
        .withColumn("previous_codes", F.lag("codes").over(column_window))
    )

    code_window = Window.partitionBy("column_name", "code").orderBy(period)
    share = F.col("count") / F.col("rows")
    codes = counts.join(period_totals, [period, "column_name"]).withColumns(
        {
            "last_seen": F.lag(period).over(code_window),
            "last_share": F.lag(share).over(code_window),
        }
    )
    is_retained = F.col("last_seen") == F.col("previous_period")
    # Shares sum to 1 in both periods, so the increases alone are half the total absolute change.
    increase = F.greatest(
        share - F.when(is_retained, F.col("last_share")).otherwise(0.0), F.lit(0.0)
    )
    return (
        codes.filter(F.col("previous_period").isNotNull())
        .groupBy(period, "column_name", "previous_period")
        .agg(
            F.count_if(F.col("last_seen").isNull()).alias("new_codes"),
            (F.max("previous_codes") - F.count_if(is_retained)).alias("vanished_codes"),
            F.least(F.sum(increase), F.lit(1.0)).alias("share_shift"),
        )
    )


def profile_nulls(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count nulls in each labelled column and flag columns that share a non-zero null count.

    Randomly missing values give different counts, so equal counts suggest a common cause.
    """
    null_counts = {
        label: F.count_if(F.col(name).isNull()) for label, name in columns.items()
    }
    counts = df.agg(F.count("*").alias("_rows"), *alias_columns(null_counts)).unpivot(
        "_rows", list(columns), "column_name", "null_rows"
    )
    null_rows = F.col("null_rows")
    num_matching_cols = F.count("*").over(Window.partitionBy("null_rows"))
    return counts.select(
        "column_name",
        "null_rows",
        round_to_hundredths(percent_share(null_rows, F.col("_rows"))).alias("pct_null"),
        ((null_rows > 0) & (num_matching_cols > 1)).alias("shares_null_count"),
    ).orderBy(null_rows.desc(), "column_name")


def profile_null_patterns(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by group and `null_columns`, the names of the columns that are null in a row."""
    null_flags = {f"_{name}_is_null": F.col(name).isNull() for name in columns}
    patterns = df.groupBy(*by, *alias_columns(null_flags)).agg(
        *alias_columns(aggregates)
    )
    null_columns = all_matching_rules(
        {name: F.col(flag) for name, flag in zip(columns, null_flags)}
    )
    return patterns.select(*by, null_columns.alias("null_columns"), *aggregates)


def profile_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min, max and mean, per group and column.

    Min, max and mean cover finite numeric values only. Columns of the same type are unpivoted and
    counted together, so each is read once and keeps its type.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)

    value_counts = []
    for data_type, names in columns_by_type.items():
        number = F.col("_value") if isinstance(data_type, NumericType) else F.lit(None)
        number = number.cast("double")
        value_counts.append(
            df.unpivot(list(by), names, "column_name", "_value")
            .groupBy(*by, "column_name", "_value")
            .agg(
                F.count("*").alias("_rows"),
                F.col("_value").isNull().alias("_is_null"),
                F.when(is_finite(number), number).alias("_number"),
            )
            .drop("_value")
        )

    row_count = F.col("_rows")
    is_null = F.col("_is_null")
    number = F.col("_number")
    return (
        union_by_name(value_counts)
        .groupBy(*by, "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (
                F.sum(number * row_count) / F.sum(F.when(number.isNotNull(), row_count))
            ).alias("mean_value"),
        )
    )
