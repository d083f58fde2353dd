"""Communities of an undirected weighted graph, by raising its modularity.

The method is that of Blondel et al., "Fast unfolding of communities in large networks" (2008):
nodes move to better communities, then whole communities merge. Links and labels are DataFrames
throughout, and many nodes move in each step.
"""

from dataclasses import dataclass, replace
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.joins import fits_broadcast, join_null_safe
from flagfall.operators.reshape import stack_rows
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet

# Later steps on the full graph only move small groups node by node, which merging does at once.
_STEPS_BEFORE_FIRST_MERGE = 3


def find_communities(edges: DataFrame, rival: DataFrame | None = None) -> DataFrame:
    """Each linked `node` with its `degree` and its `community`, named by its lowest node.

    `edges` holds `source`, `target` and `weight`, all whole numbers; direction and loops are
    ignored. No single move can raise the result's modularity, and every run gives the same result.
    If a `rival` grouping (`node`, `group`) is given, the result is at least as good.
    """
    source, target = F.col("source"), F.col("target")
    ways = {"node": source, "neighbour": target}, {"node": target, "neighbour": source}
    links = _aggregate_edges(stack_rows(edges, *ways, keep=["weight"]))
    alone = truncate_lineage(
        _init_singleton_communities(links.groupBy("node").agg(F.sum("weight")))
    )
    ((total,),) = alone.agg(F.sum("degree")).collect()
    if not total:
        return alone.drop("size")

    graph = _Graph(links, total, fits_broadcast(alone))
    labels = graph.optimise(alone)
    if rival is not None:
        groups = rival.groupBy("node").agg(F.min("group").alias("community"))
        grouped = alone.select("node", "degree").join(groups, "node", "left")
        rival_labels = _with_community_sizes(_relabel_by_min_node(grouped))
        if graph.modularity(rival_labels) > graph.modularity(labels):
            labels = graph.optimise(rival_labels)
    return _relabel_by_min_node(labels)


@dataclass(frozen=True)
class _Graph:
    """Every link as `node`, `neighbour` and `weight` from both of its ends, and their `total`.

    Labels are rows of `node`, `degree`, `community` and `size`, the community's sum of degrees.
    """

    links: DataFrame
    total: int
    has_few_nodes: bool

    def optimise(self, labels: DataFrame) -> DataFrame:
        """Alternate between moving nodes and merging communities until neither helps."""
        labels = self._merge(self._settle(labels, _STEPS_BEFORE_FIRST_MERGE))
        while True:
            settled = self._settle(labels)
            if (labels := self._merge(settled)) is settled:
                return labels

    def modularity(self, labels: DataFrame) -> float:
        """The share of weight within communities, less the share expected by chance."""
        within = self._between_communities(labels).filter("node = neighbour")
        expected = F.col("degree") / self.total * F.col("size")
        shares = within.select("weight").union(labels.select(-expected))
        return shares.agg(F.sum("weight")).first()[0] / self.total

    def _settle(self, labels: DataFrame, steps: int | None = None) -> DataFrame:
        """Move nodes until no move helps, or for some steps. Without moves, returns its input."""
        for _ in islice(count(), steps):
            moves = truncate_lineage(self._compatible(self._best_moves(labels)))
            if moves.isEmpty():
                break
            moved = labels.join(self._as_lookup(moves), "node", "left")
            labels = _with_community_sizes(
                moved.withColumn("community", F.coalesce("target", "community"))
            )
        return labels

    def _best_moves(self, labels: DataFrame) -> DataFrame:
        """Each node's best `target`, if moving there alone has a positive `gain`.

        The gain is the weight that the move brings inside, less what chance would have brought,
        times the total, so that it is a whole number.
        """
        others = self._as_lookup(labels).toDF(
            "neighbour", "_degree", "target", "target_size"
        )
        pulls = (
            self.links.join(others, "neighbour")
            .groupBy("node", "target", "target_size")
            .agg(F.sum("weight").alias("weight"))
            .join(self._as_lookup(labels), "node")
        )
        is_home = F.col("target") == F.col("community")
        weight = _as_decimal("weight") * self.total
        growth = F.col("target_size") - F.col("size") + F.col("degree")
        offer = F.struct(
            (weight - _as_decimal("degree") * growth).alias("pull"), "target"
        )
        best = pulls.groupBy("node", "degree", "community").agg(
            F.max(F.when(~is_home, offer)).alias("offer"),
            F.max(F.when(is_home, weight).otherwise(0)).alias("at_home"),
        )
        gain = (F.col("offer.pull") - F.col("at_home")).alias("gain")
        return best.select("node", "degree", "community", "offer.target", gain).filter(
            "gain > 0"
        )

    def _compatible(self, moves: DataFrame) -> DataFrame:
        """The `node` and `target` of moves that cannot undo each other, the best among them.

        In one step a community only gives or only takes, as its best move does. A move must still
        gain if all the better ones at both of its ends are made as well.
        """
        ends = stack_rows(
            moves,
            {"end": F.col("community"), "takes": F.lit(False)},
            {"end": F.col("target"), "takes": F.lit(True)},
            keep=["node", "degree", "target", "gain"],
        )
        best_first = Window.partitionBy("end").orderBy(F.desc("gain"), "node")
        ahead = best_first.rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.withColumn(
            "fits", F.col("takes") == F.first("takes").over(best_first)
        )
        moved_ahead = F.sum(F.when(F.col("fits"), F.col("degree"))).over(ahead)
        checked = (
            ends.withColumn("moved_ahead", F.zeroifnull(moved_ahead))
            .groupBy("node", "degree", "target", "gain")
            .agg(
                F.bool_and("fits").alias("fits"),
                F.sum("moved_ahead").alias("moved_ahead"),
            )
        )
        still_gains = F.col("gain") > _as_decimal("degree") * F.col("moved_ahead")
        return checked.filter(F.col("fits") & still_gains).select("node", "target")

    def _merge(self, labels: DataFrame) -> DataFrame:
        """Settle the graph with a node for each community. Without merges, returns its input."""
        coarse = replace(
            self, links=_aggregate_edges(self._between_communities(labels))
        )
        apart = _init_singleton_communities(
            labels.select("community", "size").distinct()
        )
        if (merged := coarse._settle(apart)) is apart:
            return labels
        merged = merged.select(F.col("node").alias("part"), "community", "size")
        parts = labels.select("node", "degree", F.col("community").alias("part"))
        return materialize_to_parquet(
            parts.join(self._as_lookup(merged), "part").drop("part")
        )

    def _between_communities(self, labels: DataFrame) -> DataFrame:
        names = self._as_lookup(labels.select("node", "community"))
        named = self.links.join(names, "node").join(
            names.toDF("neighbour", "other"), "neighbour"
        )
        return named.select("community", "other", "weight").toDF(
            "node", "neighbour", "weight"
        )

    def _as_lookup(self, per_node: DataFrame) -> DataFrame:
        return F.broadcast(per_node) if self.has_few_nodes else per_node


def _as_decimal(name: str) -> Column:
    """A whole number whose products with others cannot overflow."""
    return F.col(name).cast("decimal(16,0)")


def _init_singleton_communities(degrees: DataFrame) -> DataFrame:
    return degrees.select(*degrees.columns * 2).toDF(
        "node", "degree", "community", "size"
    )


def _with_community_sizes(labels: DataFrame) -> DataFrame:
    """Written as a table: checkpoints keep size estimates, which each step would multiply."""
    size = F.sum("degree").over(Window.partitionBy("community"))
    return materialize_to_parquet(
        labels.select("node", "degree", "community", size.alias("size"))
    )


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    names = labels.groupBy("community").agg(F.min("node").alias("lowest"))
    named = join_null_safe(labels, names, ["community"], "inner")
    return named.select("node", "degree", F.col("lowest").alias("community"))


def _aggregate_edges(links: DataFrame) -> DataFrame:
    between = links.filter(F.col("node") != F.col("neighbour"))
    return truncate_lineage(
        between.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )
