"""Find connected components within and across groups without materializing all pairs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.arrays import find_runs, mix64, flatten_lists
from flagfall.llm.rows import materialize_lookup
from flagfall.llm.tasks import Batches, map_batches
from flagfall.sources.scratch import materialize_to_parquet

# Given a member index and candidate indices, returns a mask of the candidates linked to it.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

# Builds a LinkPredicate from the members' payloads, given as flat values and offsets.
LinkPredicateFactory = Callable[[np.ndarray, np.ndarray], LinkPredicate]

LINKS_PER_TASK = 500_000

_NUM_PIVOTS = 8
_MEMBER_KEY = ["group", "node"]


def link_within_groups(
    members: DataFrame, make_predicate: LinkPredicateFactory, block_weight: int
) -> DataFrame:
    """Return (`node`, `root`) links with the same connectivity as testing all pairs in each group.

    `members` has the columns `group`, `node`, `weight` and `payload`, a list of integers. A group
    whose total weight exceeds `block_weight` is split into blocks, with a few pivots replicated to
    every block. Members that reach the leader pivot are already connected. Only the unresolved
    members are compared against every block, so a group of near-duplicates takes linear work, and
    any other group is still searched exhaustively.
    """
    members = materialize_to_parquet(members)
    size = F.count("*")
    n_blocks = F.least(
        F.ceil(F.sum("weight") / block_weight), F.ceil(size / _NUM_PIVOTS)
    )
    large_groups = members.groupBy("group").agg(
        n_blocks.alias("n_blocks"),
        size.alias("size"),
        F.min("node").alias("sure_pivot"),
    )
    large_groups = materialize_lookup(large_groups.filter("n_blocks > 1"))
    members = members.join(large_groups, "group", "left").fillna({"n_blocks": 1})

    is_pivot = (_hash_bucket("pivot", F.col("size")) < _NUM_PIVOTS) | (
        F.col("node") == F.col("sure_pivot")
    )
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    primary_block = _hash_bucket("block", F.col("n_blocks"))
    tiles = F.when(is_pivot, all_blocks).otherwise(F.array(primary_block))
    roots = materialize_to_parquet(_link_tiles(members, tiles, make_predicate))
    links = roots.select("node", "root")
    if large_groups.isEmpty():
        return links

    # Roots are local to each tile; only the pivots identify components across tiles.
    component_window = Window.partitionBy("group", "tile", "root")
    pivots = F.collect_set(F.when(is_pivot, F.col("node"))).over(component_window)
    tiled = roots.join(large_groups, "group").withColumn("pivots", pivots)
    primary_rows = tiled.filter(F.col("tile") == primary_block)
    unresolved_groups = materialize_lookup(_find_unresolved_groups(primary_rows))
    if unresolved_groups.isEmpty():
        return links
    candidates = members.join(unresolved_groups, "group").join(
        primary_rows.select(*_MEMBER_KEY, "pivots"), _MEMBER_KEY
    )
    n_unresolved_blocks = F.col("n_stray_blocks")
    member_tiles = F.sequence(
        primary_block * n_unresolved_blocks,
        (primary_block + 1) * n_unresolved_blocks - 1,
    )
    unresolved_block = _hash_bucket("stray", n_unresolved_blocks)
    unresolved_tiles = F.transform(
        all_blocks, lambda block: block * n_unresolved_blocks + unresolved_block
    )
    is_unresolved = ~F.array_contains("pivots", F.col("leader"))
    tiles = F.when(
        is_unresolved, F.array_union(member_tiles, unresolved_tiles)
    ).otherwise(member_tiles)
    return links.union(
        _link_tiles(candidates, tiles, make_predicate).select("node", "root")
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for each linked node in a two-column edge list.

    A component is identified by one of its nodes. Each task contracts its partition of the links
    to stars. A node that appears in several stars links their roots, and the next round processes
    only those links. Roots are chosen by hash, so even a long path shrinks by a constant factor in
    every round.
    """
    links = materialize_to_parquet(links.toDF("node", "other").filter("node != other"))
    merges = []
    while (n_links := links.count()) or not merges:
        partitioned = links.repartition(n_links // links_per_task + 1)
        stars = materialize_to_parquet(
            map_batches(
                partitioned,
                partial(_contract_to_stars, len(merges)),
                "node bigint, root bigint",
            )
        )
        merges.append(stars.groupBy("node").agg(F.min("root").alias("component")))
        root_conflicts = stars.join(merges[-1], "node").filter("root != component")
        links = materialize_to_parquet(
            root_conflicts.select("root", "component").toDF("node", "other")
        )

    labels = merges.pop()
    for merge in reversed(merges):
        joined = merge.join(labels.toDF("component", "last"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("last", "component").alias("component")
        )
    return labels


def label_components(n_members: int, is_linked: LinkPredicate) -> np.ndarray:
    """Label each member with the lowest index in its component, never retesting visited members."""
    roots = np.arange(n_members)
    unvisited = roots.copy()
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            neighbors = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), n_buckets)


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups in which some members are not connected to the leader pivot.

    `leader` is the pivot that the most members reach. `n_stray_blocks` is the number of blocks
    needed for the unresolved members.
    """
    member_pivots = members.withColumn("pivot", F.explode("pivots"))
    pivot_counts = member_pivots.groupBy("group", "n_blocks", "size", "pivot").count()
    unresolved_fraction = 1 - F.max("count") / F.max("size")
    groups = pivot_counts.groupBy("group").agg(
        F.max(F.struct("count", "pivot"))["pivot"].alias("leader"),
        F.ceil(unresolved_fraction * F.max("n_blocks")).alias("n_stray_blocks"),
    )
    return groups.filter("n_stray_blocks > 0")


def _contract_to_stars(seed: int, batches: Batches) -> Batches:
    """Map each node in a partition's links to the root of its partition-local component."""
    if not (endpoints := [np.array(batch.columns) for batch in batches]):
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    order = np.argsort(mix64(nodes.view(np.uint64) + np.uint64(seed << 32)))
    nodes, edges, parents = (
        nodes[order],
        np.argsort(order)[edges],
        np.arange(len(nodes)),
    )
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})


def _link_tiles(
    members: DataFrame, tiles: Column, make_predicate: LinkPredicateFactory
) -> DataFrame:
    """Replicate each member to its tiles and find the smallest node it is connected to in each."""

    def link_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            group, tile, node = (
                batch[name].to_numpy() for name in ("group", "tile", "node")
            )
            values, offsets = flatten_lists(batch["payload"])
            root = node.copy()
            for start, size in zip(*find_runs(group, tile)):
                bounds = offsets[start : start + size + 1]
                is_linked = make_predicate(
                    values[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                root[start : start + size] = node[
                    start + label_components(size, is_linked)
                ]
            yield pa.record_batch(
                {"group": group, "tile": tile, "node": node, "root": root}
            )

    tiled = members.select("group", F.explode(tiles).alias("tile"), "node", "payload")
    ordered = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return map_batches(
        ordered, link_partition, "group bigint, tile bigint, node bigint, root bigint"
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts, _ = find_runs(batch["group"].to_numpy(), batch["tile"].to_numpy())
        yield batch[: starts[-1]]
        pending = [batch[starts[-1] :]]
    yield from pending
