"""K-means that gives the same clusters on every run and every cluster.

MLlib seeds its centres from a sample of each partition, so its result changes with the way the
input is split. Here seeding is greedy and sums are exact.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.sources.scratch import truncate_lineage

Centroid = tuple[float, ...]

_EXACT_DECIMAL = "decimal(28,15)"

# A squared distance this small is only the rounding of a centre to those decimals.
_SQUARED_DISTANCE_TOLERANCE = 1e-24


def k_means(
    points: DataFrame, identity: str, vector: str, trust: str, k: int
) -> DataFrame:
    """Add `cluster_id`, the lowest `identity` in the point's cluster, and `centre_distance`.

    There are `k` non-empty clusters, or as many as there are different vectors. A centre is the
    plain mean of its points, and no point is nearer to another centre. Seeding prefers points of
    high, positive `trust`, so that a noisy point does not get a cluster to itself.
    """
    points = truncate_lineage(points)
    names, centres, tried = [], [], set()
    while True:
        start = list(centres)
        while len(start) < k and (
            seed := _select_next_seed(points, identity, vector, trust, start)
        ):
            start.append(seed)
        if not start or tuple(start) in tried:
            break
        tried.add(tuple(start))
        names, centres = _compute_centroids(points, identity, vector, start)

    return (
        points.withColumn("_distances", _squared_distances(vector, centres))
        .withColumn(
            "cluster_id", F.element_at(F.lit(names), _nearest(F.col("_distances")))
        )
        .withColumn(
            "cluster_id", F.col("cluster_id").cast(points.schema[identity].dataType)
        )
        .withColumn("centre_distance", F.sqrt(F.array_min("_distances")))
        .drop("_distances")
    )


def _select_next_seed(
    points: DataFrame, identity: str, vector: str, trust: str, centres: list[Centroid]
) -> Centroid | None:
    """The point that the centres serve worst, weighted by trust; None if every point is one."""
    gap = F.array_min(_squared_distances(vector, centres)) if centres else F.lit(1.0)
    worst = (
        points.filter(gap > _SQUARED_DISTANCE_TOLERANCE)
        .orderBy((gap * F.col(trust)).desc(), identity)
        .first()
    )
    return tuple(worst[vector]) if worst else None


def _compute_centroids(
    points: DataFrame, identity: str, vector: str, centres: list[Centroid]
) -> tuple[list, list[Centroid]]:
    """The lowest identity and the mean of each centre's points. An empty cluster drops out."""
    nearest = _nearest(_squared_distances(vector, centres)).alias("cluster")
    means = (
        points.select(nearest, identity, vector)
        .select("cluster", identity, F.posexplode(vector).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(
            F.min(identity),
            F.sum(F.col("value").cast(_EXACT_DECIMAL)).cast("double") / F.count("*"),
        )
    )
    clusters = {}
    for _, _, name, mean in sorted(means.collect()):
        clusters.setdefault(name, []).append(mean)
    return list(clusters), [tuple(centre) for centre in clusters.values()]


def _squared_distances(vector: str, centres: list[Centroid]) -> Column:
    def to_centre(centre: Column) -> Column:
        squares = F.zip_with(vector, centre, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    return F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"), to_centre
    )


def _nearest(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int")
