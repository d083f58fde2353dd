"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Each source is a queue of its shuffled documents, one epoch after another. A document's virtual
finish time is its source's words up to and including it, divided by the source's target. Sorting
all queues by that time interleaves them in the target proportions, and the mix is the longest
beginning of that order that fits the budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.rows import (
    join_source_rows,
    column,
    materialize_lookup,
    row_key,
    with_prefix_sums,
)
from flagfall.operators.joins import join_null_safe
from flagfall.sources.scratch import materialize_to_parquet

# Adds the column `weight` to a frame with one row for each `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weights by source name, where `None` names the null source."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(default)))

    return weigh


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Deals the weights in turn to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("is_null", F.col("source").isNull())
        ranked = with_prefix_sums(sources, ["is_null", "source"], {"rank": F.lit(1)})
        return ranked.withColumn(
            "weight", F.lit(list(cycle))[F.col("rank") % len(cycle)]
        )

    return weigh


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `queue` has a row for each time that a document is taken."""

    docs: DataFrame
    sizes: DataFrame
    queue: DataFrame

    def documents(self, numbered: bool = True) -> DataFrame:
        """The taken documents, once per use; if numbered, with `epoch` and `position`."""
        numbers = ["epoch", "position"] if numbered else []
        return join_source_rows(self.queue.select("key", *numbers), self.docs, numbers)

    def usage(self) -> DataFrame:
        """For each input row: `id`, `source`, `size`, `source_size`, `target` and `uses`."""
        uses = self.queue.groupBy("serial").agg(F.count("*").alias("uses"))
        return self.sizes.join(uses, "serial", "left").select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            F.zeroifnull("uses").alias("uses"),
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of `budget_share` times all sizes, which by default are the words of `text`.

    Sources share the budget by weight. No target exceeds `max_epochs` times its source's size; the
    excess is shared again among the others. Documents are taken whole, so a source misses its
    target by less than its largest document. The result depends on the rows and the seed only.

    Null is a source like any other, and one without a positive weight gets nothing. Documents of
    size 0 or null are never taken. Each copy of a repeated row is a document of its own. Equal
    finish times are ordered by the shuffle.
    """
    size = word_count(F.col("text")) if size is None else size
    sizes = materialize_to_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("serial"),
            row_key(docs).alias("key"),
            column(id_column).alias("id"),
            column(source_column).alias("source"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    sources = weighting(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = materialize_lookup(_targets(sources, budget, max_epochs))
    sizes = join_null_safe(sizes, targets, ["source"], "inner")
    return MixPlan(docs, sizes, _build_fair_queue(sizes, budget, seed))


def _targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Each source's weight times a common level, or its limit if that is less.

    Sources reach their limits in the order of limit per weight. Supposing that just those ahead of
    some source are at theirs gives a level that is never too high, and for one source it is right.
    """
    sources = materialize_to_parquet(
        sources.select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * max_epochs).alias("limit"),
        )
    )
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    all_weight = weighted.agg(F.sum("weight")).first()[0] or 0.0
    ahead = {"limits_ahead": F.col("limit"), "weight_ahead": F.col("weight")}
    weight_left = F.greatest(all_weight - F.col("weight_ahead"), F.col("weight"))
    levels = with_prefix_sums(weighted, ["full_at", "source"], ahead)
    level = (
        levels.agg(F.max((budget - F.col("limits_ahead")) / weight_left)).first()[0]
        or 0.0
    )
    target = F.least(F.col("limit").cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _build_fair_queue(sizes: DataFrame, budget: float, seed: int) -> DataFrame:
    size, target = F.col("size"), F.col("target")
    last_epoch = F.ceil(target / F.col("source_size")).cast("int") - 1
    shuffled = (
        sizes.filter((size > 0) & (target > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
        .drop("id", "source_size")
    )
    order = ["epoch", "draw", "serial"]
    timed = (
        with_prefix_sums(shuffled, order, {"source_ahead": size}, by=["source"])
        .filter(F.col("source_ahead") < target)
        .select(
            *order,
            "key",
            "size",
            ((F.col("source_ahead") + size) / target).alias("finish")
        )
    )
    merged = with_prefix_sums(
        timed, ["finish", *order], {"ahead": size, "position": F.lit(1)}
    )
    return merged.filter(F.col("ahead") + size <= budget)
