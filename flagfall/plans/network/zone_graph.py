"""Graph analyses of the zones. Trips are scanned once and aggregated to one edge per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.communities import find_communities
from flagfall.operators.graphs import page_rank, shortest_paths
from flagfall.operators.quantiles import values_at_positions
from flagfall.plans.models.rules import is_between_known_zones

MIN_LINK_TRIPS = 5

_EDGE_COLUMN_MAP = {"pickup_location_id": "source", "dropoff_location_id": "target"}


def flow_rank(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each known zone's PageRank, with edges weighted by trip count."""
    ranks = page_rank(_nodes(zones).select("node"), _weighted_edges(fact))
    return ranks.toDF("location_id", "trips_out", "score")


def travel_times(fact: DataFrame, min_trips: int = MIN_LINK_TRIPS) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighted by median trip duration.

    Only routes with at least `min_trips` trips are used as edges.
    """
    interzone_trips = _trips_as_edges(fact).filter(F.col("source") != F.col("target"))
    median_positions = {
        "low": lambda n: F.floor((n - 1) / 2),
        "high": lambda n: F.floor(n / 2),
    }
    edges = (
        values_at_positions(
            interzone_trips,
            ["source", "target"],
            "trip_duration_minutes",
            median_positions,
        )
        .filter(F.col("n_values") >= min_trips)
        .select(
            "source", "target", ((F.col("low") + F.col("high")) / 2).alias("length")
        )
    )
    paths = shortest_paths(edges)
    return paths.toDF(
        "from_location_id", "to_location_id", "shortest_minutes", "direct_minutes"
    )


def service_areas(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect zone communities that fit trip flows at least as well as the borough baseline."""
    boroughs = _nodes(zones).select("node", F.col("borough").alias("group"))
    communities = find_communities(_weighted_edges(fact), rival=boroughs)
    return communities.toDF("location_id", "linked_trips", "community_id")


def _nodes(zones: DataFrame) -> DataFrame:
    return zones.filter("is_known_zone").withColumnRenamed("location_id", "node")


def _trips_as_edges(fact: DataFrame) -> DataFrame:
    return fact.filter(is_between_known_zones()).withColumnsRenamed(_EDGE_COLUMN_MAP)


def _weighted_edges(fact: DataFrame) -> DataFrame:
    return (
        _trips_as_edges(fact)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
