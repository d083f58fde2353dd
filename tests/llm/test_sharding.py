from bisect import bisect_left
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flagfall.llm import sharding
from flagfall.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and sum(
        map(len, slots)
    ) == len(rows)


def test_rows_skip_only_full_shards_on_hash_ring(spark, many_partitions):
    df = spark.range(600).withColumn("at", F.xxhash64("id"))
    assignments = assign_shards(
        df, F.col("id"), 5, slack=0.1, virtual_nodes=3
    ).collect()
    nodes_df = make_df(
        spark, [(s, r) for s in range(5) for r in (1, 2, 3)], "shard int, replica int"
    )
    ring = sorted(nodes_df.select(F.xxhash64("shard", "replica"), "shard").collect())
    loads = Counter(row.shard for row in assignments)
    n_skipped = 0
    assert max(loads.values()) == 132
    for row in assignments:
        node = bisect_left(ring, (row.at,))
        while (owner := ring[node % len(ring)].shard) != row.shard:
            assert loads[owner] == 132
            node, n_skipped = node + 1, n_skipped + 1
    assert n_skipped > 0


def test_adding_shard_moves_few_rows_and_equal_keys_are_colocated(spark):
    df = spark.range(4000)
    key = F.when(F.col("id") < 500, F.col("id") % 100).otherwise(F.col("id"))
    before, after = (assign_shards(df, key, n).orderBy("id").collect() for n in (4, 5))
    assert_shards_balanced_and_contiguous(before, 4)
    assert sum(a.shard != b.shard for a, b in zip(before, after)) < 0.3 * 4000
    shards_by_key = defaultdict(set)
    for row in before[:500]:
        shards_by_key[row.id % 100].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_hot_key_and_edge_case_rows_are_distributed_evenly(
    spark, tmp_path, nothing_is_small
):
    rows = [
        *[(1, "copy")] * 60,
        *((None, text) for text in EDGE_CASE_TEXTS),
        (2, generate_text(0, 300_000)),
    ]
    sharded_df = shard_documents(
        with_conflicting_columns(make_df(spark, rows), "shard", "weight"),
        F.col("text"),
        3,
    )
    assignments = sharded_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in assignments) == sort_rows(rows)
    assert_shards_balanced_and_contiguous(assignments, 3)
    assert_conflicting_columns_preserved(assignments[0])

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [s for f in files for s in pq.read_table(f)["slot"].to_pylist()] == list(
        range(23)
    )


def test_hot_key_does_not_require_one_pass_per_shard(spark):
    df = spark.range(2400).select(F.greatest("id", F.lit(800)).alias("id"))
    with patch.object(
        sharding, "_go_clockwise", wraps=sharding._go_clockwise
    ) as pass_spy:
        assignments = assign_shards(df, F.col("id"), 16).collect()
    assert_shards_balanced_and_contiguous(assignments, 16)
    assert pass_spy.call_count <= 8


def test_weighted_loads_are_bounded_and_deterministic(spark):
    df = spark.range(500).withColumn("size", F.nullif(F.col("id") % 40, F.lit(7)))
    sharded_df = assign_shards(df, F.col("id"), 3, F.col("size"))
    loads = [load for _, load in sharded_df.groupBy("shard").sum("size").collect()]
    assert max(loads) < sum(loads) / 3 + 50
    assert sort_rows(
        assign_shards(df.repartition(3), F.col("id"), 3, F.col("size"))
    ) == sort_rows(sharded_df)


def test_fewer_rows_than_shards(spark):
    assert shard_documents(make_df(spark, []), F.col("text"), 8).isEmpty()
    assert_shards_balanced_and_contiguous(
        assign_shards(spark.range(2), F.lit(None), 8).collect(), 8
    )
