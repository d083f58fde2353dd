"""PageRank and shortest paths on a weighted edge list directed from `source` to `target`.

Both algorithms use iterative joins and aggregations. They resume from reliable checkpoints, so
losing an executor recomputes a few iterations rather than the whole loop.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.reshape import stack_rows, union_by_name
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet

_STEPS_PER_CHECKPOINT = 10


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each non-null `node` with its `out_weight` and weighted PageRank `score`.

    The random walk follows an edge, chosen by `weight`, with probability `damping`. Otherwise, and
    always at a dangling node, it teleports to a random node. The scores sum to 1, and their total
    error is at most about `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    edges = truncate_lineage(edges)
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    nodes = truncate_lineage(
        nodes.join(out_weights, "node", "left").fillna({"out_weight": 0})
    )
    node_count = max(nodes.count(), 1)
    transitions = broadcast_if_small(
        materialize_to_parquet(_build_transitions(nodes, edges, damping, node_count))
    )

    join_condition = F.col("node").eqNullSafe(F.col("source"))
    target_node = F.col("target").alias("node")
    new_score = F.sum(F.col("score") * F.col("chance")).alias("score")
    is_self_loop = F.col("source").eqNullSafe(F.col("target"))
    previous_score = F.max(F.when(is_self_loop, F.col("score"))).alias("before")

    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    error = math.inf
    while error > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = (
                scores.join(transitions, join_condition)
                .groupBy(target_node)
                .agg(new_score, previous_score)
            )
        scores = truncate_lineage(scores)
        ((l1_delta,),) = scores.agg(
            F.sum(F.abs(F.col("score") - F.col("before")))
        ).collect()
        error = (l1_delta or 0.0) * damping / (1 - damping)

    total_score = scores.filter(F.col("node").isNotNull()).agg(F.sum("score")).scalar()
    return nodes.join(
        scores.select("node", (F.col("score") / total_score).alias("score")), "node"
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the random walk's transition table, with probabilities in `chance`.

    Teleports go through a virtual hub, the null node, so they need two transitions per node rather
    than one per pair. A self-loop on the hub prevents oscillation. Excluding time spent in the hub
    gives exactly the original walk. Each node also has a zero-probability self-loop, which exposes
    its previous score to each iteration.
    """
    node = F.col("node")
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    edge_transitions = edges.join(
        broadcast_if_small(nodes), F.col("source") == node
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    teleport_prob = F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    hub_loop_prob = min(1 - damping, 0.5)
    hub_transitions = stack_rows(
        nodes,
        {"source": node, "target": node, "chance": F.lit(0.0)},
        {"source": node, "target": hub, "chance": teleport_prob},
        {
            "source": hub,
            "target": node,
            "chance": F.lit((1 - hub_loop_prob) / node_count),
        },
        {"source": hub, "target": hub, "chance": F.lit(hub_loop_prob / node_count)},
    )
    return edge_transitions.unionByName(hub_transitions)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the `shortest` total `length` for every reachable pair of distinct nodes.

    Lengths must be non-negative. `direct` is the length of the pair's direct edge, if any.
    Each iteration extends only the paths improved by the previous one, until none improves.
    """
    edges = truncate_lineage(edges.filter(F.col("source") != F.col("target")))
    next_hops = broadcast_if_small(
        edges.select(
            F.col("source").alias("via"), F.col("target").alias("next"), "length"
        )
    )
    paths = edges.select(
        "source",
        "target",
        F.col("length").alias("shortest"),
        F.col("length").alias("direct"),
    )
    frontier = paths
    while not frontier.isEmpty():
        extended_paths = (
            frontier.join(next_hops, F.col("target") == F.col("via"))
            .filter(F.col("source") != F.col("next"))
            .select(
                "source",
                F.col("next").alias("target"),
                (F.col("shortest") + F.col("length")).alias("shortest"),
            )
        )
        best_paths = truncate_lineage(
            union_by_name(
                [paths.withColumn("known", F.col("shortest")), extended_paths]
            )
            .groupBy("source", "target")
            .agg(*(F.min(name).alias(name) for name in ("shortest", "direct", "known")))
        )
        frontier = best_paths.filter(~F.col("shortest").eqNullSafe(F.col("known")))
        paths = best_paths.drop("known")
    return paths
