"""DataFrame reshaping operations that do not require a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numbers import round_half_even

_FLOAT_TYPES = ("float", "double")
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and widening types."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Conform columns to the name casing and types in `target_types`, leaving others unchanged.

    Missing columns are added as null. Floating-point columns cast to an integer type are rounded
    rather than truncated.
    """
    source_types = dict(df.dtypes)
    types_by_lower_name = {
        name.lower(): data_type for name, data_type in source_types.items()
    }

    def resolve_column(name: str) -> Column:
        if name.lower() not in types_by_lower_name:
            return F.lit(None)
        if (
            types_by_lower_name[name.lower()] in _FLOAT_TYPES
            and target_types[name] in _INTEGER_TYPES
        ):
            return round_half_even(F.col(name))
        return F.col(name)

    casts = {
        name: resolve_column(name).cast(data_type)
        for name, data_type in target_types.items()
        if source_types.get(name) != data_type
    }
    return df.withColumns(casts) if casts else df


def stack_columns(
    df: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns, keyed by label, into `column_name` and a string `code`, preserving nulls."""
    string_cols = [
        F.col(name).cast("string").alias(label) for label, name in columns.items()
    ]
    return df.unpivot(list(keep), string_cols, "column_name", "code")


def stack_rows(
    df: DataFrame, *projections: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per projection in one scan. Projections must share a schema."""
    structs = [F.struct(*alias_columns(projection)) for projection in projections]
    return df.select(*keep, F.inline(F.array(*structs)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
