"""DataFrame helpers that let operators work on narrow rows and avoid shuffling document text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.bloom import flag_possible_members
from flagfall.operators.joins import broadcast_if_small, fits_broadcast, join_null_safe
from flagfall.operators.skew import HOT_KEY_ROWS, split_hot_keys
from flagfall.sources.scratch import materialize_to_parquet

_FINGERPRINT_FIELDS = ["high", "low"]


def column(name: str) -> Column:
    """Return a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = column(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids."""
    return F.struct(
        column(id_column).alias("id"), F.xxhash64(utf8_bytes(text_column)).alias("hash")
    )


def row_key(df: DataFrame) -> Column:
    """Build a 128-bit fingerprint of all columns, so that only duplicate rows share a key."""
    values = []
    for name, data_type in df.dtypes:
        is_nested = data_type.startswith(("array", "map", "struct", "variant"))
        values += [
            F.to_json(column(name)) if is_nested else column(name),
            column(name).isNull(),
        ]
    return F.struct(
        *(
            F.xxhash64(F.lit(field), *values).alias(field)
            for field in _FINGERPRINT_FIELDS
        )
    )


def unpack_row(
    packed: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct and append `result_columns`, replacing fields with the same name.

    Operators nest the caller's columns in `row` to avoid name collisions with temporary columns.
    """
    result_columns = result_columns or {}
    replaced = {name.lower() for name in result_columns}
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    fields = (F.col("row").getField(name).alias(name) for name in names)
    result_struct = F.struct(
        *(value.alias(name) for name, value in result_columns.items())
    )
    return packed.select("row", result_struct.alias("added")).select(*fields, "added.*")


def join_source_rows(
    decisions: DataFrame,
    df: DataFrame,
    result_columns: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return each decision's source row and `result_columns`, joining `key` to `row_key(df)`.

    Source rows are shuffled once, with map-side deduplication. Rows with roughly `hot_key_rows` or
    more decisions use a separate lookup join, so that no single task writes all their copies.
    """
    keyed = df.select(row_key(df), F.struct("*")).toDF("key", "row")
    decisions = materialize_to_parquet(decisions.select("key", *result_columns))
    non_skewed, skewed = split_hot_keys(decisions, "key", hot_key_rows)
    # Joining on top-level columns instead of a struct reuses the deduplication shuffle.
    distinct = keyed.select("key.*", "row").dropDuplicates(_FINGERPRINT_FIELDS)
    joined = (
        non_skewed.select("key.*", *result_columns)
        .join(distinct, _FINGERPRINT_FIELDS)
        .drop(*_FINGERPRINT_FIELDS)
    )
    if skewed is not None:
        hot_rows = join_decisions(
            keyed, skewed.select("key").distinct(), "key", "left_semi"
        )
        hot_lookup = materialize_lookup(hot_rows.dropDuplicates(["key"]))
        repartitioned = skewed.repartition(skewed.count() // hot_key_rows + 1)
        joined = joined.unionByName(repartitioned.join(hot_lookup, "key").drop("key"))
    return unpack_row(joined, {name: F.col(name) for name in result_columns})


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize_to_parquet(df))


def join_decisions(
    df: DataFrame, decisions: DataFrame, key: str, how: str
) -> DataFrame:
    """Join wide rows to decisions for a subset of them, avoiding a shuffle of unmatched rows.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. `decisions` is broadcast if it is small
    enough. Otherwise, a Bloom filter on its join keys selects the rows to shuffle. The filter has a
    fixed size, so false positives increase with the key count; above about 100 million keys, every
    row passes.
    """
    decisions = materialize_to_parquet(decisions)
    if fits_broadcast(decisions):
        return df.join(F.broadcast(decisions), key, how)
    key_hash = F.xxhash64(key)
    may_match = F.col("_may_match")
    hashes = decisions.select(key_hash.alias("hash"))
    flagged = flag_possible_members(df, key_hash, hashes, "_may_match")
    joined = flagged.filter(may_match).drop(may_match).join(decisions, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.filter(~may_match).drop(may_match), allowMissingColumns=True
    )


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of `sum_exprs`, per `by` group in `order_by` order.

    Rows are range-partitioned, so a group of any size is distributed across tasks. Only a group
    that continues from the previous partition needs an offset, so at most one row per partition
    is broadcast.
    """
    partitioned = materialize_to_parquet(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = ["_range", *by]
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = Window.partitionBy(*by).orderBy("_range").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*partition_keys).orderBy(*order_by).rowsBetween(*frame)
    )

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items())
    )
    offsets = subtotals.select(
        *partition_keys, *(F.sum(n).over(preceding_ranges).alias(n) for n in sum_exprs)
    )
    offsets = F.broadcast(offsets.dropna(how="all", subset=list(sum_exprs)))
    prefix_sums = {
        name: F.zeroifnull(name)
        + F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        for name, value in sum_exprs.items()
    }
    return (
        join_null_safe(partitioned, offsets, partition_keys, "left")
        .withColumns(prefix_sums)
        .drop("_range")
    )
