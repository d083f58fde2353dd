"""Sharding by consistent hashing with bounded loads, using only built-in Spark functions.

Each shard owns many virtual nodes on a 64-bit hash ring, and a row is assigned to the first node
clockwise from its key's hash. If that shard is full, the row overflows to the next shard with spare
capacity. Rows are assigned in parallel, in rounds. Each round fills at least one shard, usually
about half of those remaining, and only the overflow rows enter the next round.

A key whose load exceeds a shard's capacity would overflow as a unit and fill only one shard per
round. To avoid this, rows that do not fit in its first shard are salted across the ring.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.llm.rows import (
    join_source_rows,
    materialize_lookup,
    row_key,
    unpack_row,
    with_prefix_sums,
)
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet

_RING_START, _RING_END = -(2**63), 2**63 - 1

# A prime larger than any row count, so multiplying by it modulo that count is a permutation.
_SLOT_STRIDE = 2**61 - 1

# Assignment priority: groups that fit in one shard, then oversized groups, then single rows.
_ARRIVAL_ORDER = ("is_alone", "is_oversized", "turn", "fingerprint", "serial")


def assign_shards(
    rows: DataFrame,
    key: Column,
    n_shards: int,
    weight: Column | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous index in pseudorandom order within each shard.

    A shard accepts rows while its load is below `1 + slack` times the mean, so it can exceed that
    limit by less than one row. Load is the sum of `weight` and defaults to the row count, in which
    case counts differ by at most one with no slack. More slack means fewer rows are reassigned
    when `n_shards` changes.

    Rows that share a key, including null, are assigned first and co-located unless such groups
    alone exceed the shard's capacity; load balancing takes priority. Duplicate rows get separate
    slots. Null weights and weights below 1 count as 1. The result is deterministic for given rows.

    All columns are shuffled in each round, so use `shard_documents` for wide rows. Only the ring,
    with `n_shards * virtual_nodes` nodes, is sorted in a single task and broadcast.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    weight = F.lit(1) if weight is None else weight
    entries = materialize_to_parquet(
        rows.select(
            F.struct("*").alias("row"),
            F.xxhash64(key).alias("position"),
            F.greatest(weight.cast("bigint"), F.lit(1)).alias("weight"),
            row_key(rows).alias("fingerprint"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    total_load = entries.agg(F.sum("weight")).first()[0] or 0
    total_capacity = total_load + math.ceil(total_load * slack)
    shard_state = _init_shard_state(rows.sparkSession, n_shards, total_capacity)
    pending = _with_arrival_order(
        entries, capacity=math.ceil(total_capacity / n_shards)
    )
    assigned_dfs = []
    sum_exprs = {"load_ahead": F.col("weight"), "rows_ahead": F.lit(1)}
    has_capacity = F.col("load_ahead") < F.col("room")
    while not assigned_dfs or not pending.isEmpty():
        routed = _go_clockwise(
            pending, shard_state.filter("room > 0"), n_shards, virtual_nodes
        )
        queue = materialize_to_parquet(
            with_prefix_sums(routed, _ARRIVAL_ORDER, sum_exprs, by=["shard"])
        )
        arrival_idx = (F.col("n_rows") + F.col("rows_ahead")).alias("arrival")
        assigned_dfs.append(
            queue.filter(has_capacity).select("row", "shard", "weight", arrival_idx)
        )
        shard_state = _update_shard_state(shard_state, assigned_dfs[-1])
        pending = _salt_oversized(queue.filter(~has_capacity)).select(*pending.columns)

    # Rows with the same key are assigned consecutively; permute slots to spread them out for readers.
    slot = F.col("arrival").cast("decimal(18,0)") * _SLOT_STRIDE % F.col("n_rows")
    assignments = reduce(DataFrame.union, assigned_dfs).join(
        F.broadcast(shard_state), "shard"
    )
    return unpack_row(
        assignments, {"shard": F.col("shard"), "slot": slot.cast("bigint")}
    )


def shard_documents(
    docs: DataFrame,
    key: Column,
    n_shards: int,
    weight: Column | None = None,
    **ring_options
) -> DataFrame:
    """Run `assign_shards` on row fingerprints and join back, shuffling the full rows only once."""
    fingerprints = docs.select(
        row_key(docs).alias("key"),
        F.xxhash64(key).alias("key_hash"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    )
    assignments = assign_shards(
        fingerprints, F.col("key_hash"), n_shards, F.col("weight"), **ring_options
    )
    return join_source_rows(assignments, docs, ["shard", "slot"])


def write_shards(df: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by `shard`, with file names in `slot` order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _init_shard_state(spark: SparkSession, n_shards: int, room: int) -> DataFrame:
    base_capacity, remainder = divmod(room, n_shards)
    return spark.range(0, n_shards, numPartitions=1).select(
        F.col("id").cast("int").alias("shard"),
        ((F.col("id") < remainder).cast("bigint") + base_capacity).alias("room"),
        F.lit(0).cast("bigint").alias("n_rows"),
    )


def _update_shard_state(shard_state: DataFrame, assignments: DataFrame) -> DataFrame:
    state_with_deltas = shard_state.union(
        assignments.select("shard", -F.col("weight"), F.lit(1))
    )
    sums = (F.sum(name).alias(name) for name in ("room", "n_rows"))
    return truncate_lineage(state_with_deltas.groupBy("shard").agg(*sums).coalesce(1))


def _with_arrival_order(entries: DataFrame, capacity: int) -> DataFrame:
    key_stats = entries.groupBy("position").agg(
        F.count("*").alias("n"), F.sum("weight").alias("load")
    )
    group_loads = materialize_lookup(key_stats.filter("n > 1").drop("n"))
    sort_columns = {
        "is_alone": F.col("load").isNull(),
        "is_oversized": F.zeroifnull("load") > capacity,
        "turn": F.xxhash64("position"),
    }
    return (
        entries.join(group_loads, "position", "left")
        .withColumns(sort_columns)
        .drop("load")
    )


def _salt_oversized(overflow: DataFrame) -> DataFrame:
    """Split oversized groups into single rows, using queue position as a deterministic salt."""
    is_oversized = F.col("is_oversized")
    position = F.col("position")
    salted = F.when(is_oversized, F.xxhash64(position, "rows_ahead")).otherwise(
        position
    )
    is_singleton = F.col("is_alone") | is_oversized
    return overflow.withColumns(
        {"position": salted, "is_alone": is_singleton, "is_oversized": F.lit(False)}
    )


def _go_clockwise(
    entries: DataFrame, open_shards: DataFrame, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Join each entry to the shard that owns the first node at or after its ring position.

    The ring is divided into equal-width bins and each node's hash range is exploded into the bins
    it overlaps, which turns the range lookup into a hash join.
    """
    nodes = open_shards.select(
        F.struct("*").alias("owner"),
        F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("replica"),
    ).select("owner", F.xxhash64("owner.shard", "replica").alias("last"))
    # Positions after the last node wrap around to the first node.
    wraparound = nodes.agg(F.min_by("owner", "last"), F.lit(_RING_END))
    previous_end = F.lag("last").over(Window.orderBy("last", "owner"))
    hash_ranges = nodes.union(wraparound).withColumn(
        "first", F.coalesce(previous_end + 1, F.lit(_RING_START))
    )

    shift = 64 - (n_shards * virtual_nodes).bit_length()
    bins = F.sequence(F.shiftright("first", shift), F.shiftright("last", shift))
    position = F.col("position")
    is_in_range = position.between(F.col("first"), F.col("last"))
    return entries.join(
        F.broadcast(hash_ranges.withColumn("cell", F.explode(bins))),
        (F.shiftright(position, shift) == F.col("cell")) & is_in_range,
    ).select(*entries.columns, "owner.*")
