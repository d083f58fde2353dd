"""Helpers for joining a large table to one that is usually small enough to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import all_of
from flagfall.sources.scratch import materialize_to_parquet

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether the rows take at most `MAX_BROADCAST_BYTES`.

    This runs the frame, so one that is costly to compute should be checkpointed first.
    """
    row_bytes = F.lit(_BYTES_PER_FIELD * (1 + len(df.columns))).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    ((total_bytes,),) = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the limit.

    Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner, left, semi and anti."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join the lookup's non-key columns; they are null for null or unmatched join keys."""
    value_cols = [name for name in lookup.columns if name not in on]
    return df.join(broadcast_if_small(lookup), list(on), "left").select(
        *df.columns, *value_cols
    )


def join_roles(
    df: DataFrame, dimension: DataFrame, key: str, roles: Sequence[str]
) -> DataFrame:
    """Left-join a role-playing dimension once per role.

    The role `pickup` joins on `pickup_<key>` and adds every attribute as `pickup_<attribute>`.
    """
    dimension = broadcast_if_small(dimension)
    attributes = [name for name in dimension.columns if name != key]
    for role in roles:
        aliases = {key: "_key", **{name: f"{role}_{name}" for name in attributes}}
        join_condition = F.col(f"{role}_{key}") == F.col("_key")
        df = df.join(
            dimension.withColumnsRenamed(aliases), join_condition, "left"
        ).drop("_key")
    return df


def build_key_set(keys: DataFrame) -> DataFrame:
    """Deduplicate a single-column DataFrame; broadcast it if small, otherwise materialize it."""
    return (
        F.broadcast(keys.distinct())
        if fits_broadcast(keys)
        else materialize_to_parquet(keys.distinct())
    )


def flag_orphans(
    df: DataFrame, parent_keys: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Flag non-null foreign keys missing from `parent_keys`, the output of `build_key_set`."""
    parent_keys = parent_keys.toDF("_parent")
    for flag, foreign_key in flags.items():
        df = (
            df.join(parent_keys, F.col(foreign_key) == F.col("_parent"), "left")
            .withColumn(
                flag, F.col(foreign_key).isNotNull() & F.col("_parent").isNull()
            )
            .drop("_parent")
        )
    return df
