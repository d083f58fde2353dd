"""Network analysis queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.models.inputs import fact, zones
from flagfall.plans.network import zone_graph


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known zone's PageRank, weighted by trip count."""
    return zone_graph.flow_rank(fact(spark, data_dir), zones(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between connected zones, including pairs with no direct trip."""
    return zone_graph.travel_times(fact(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas based on trip flows rather than borough boundaries."""
    return zone_graph.service_areas(fact(spark, data_dir), zones(spark, data_dir))
