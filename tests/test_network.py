"""Test graph algorithms against dense linear algebra reference implementations."""

import numpy as np
import pytest

from flagfall.operators.communities import find_communities
from flagfall.operators.graphs import page_rank, shortest_paths
from flagfall.plans.network import queries
from flagfall.sources.literal import create_literal_df
from tests.comparing import run_sql
from tests.rows import collect_sorted_tuples

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def build_adjacency_matrix(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    node_index = {n: i for i, n in enumerate(nodes)}
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    return weights


def compute_expected_pagerank(weights):
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )


def modularity(weights, labels):
    degrees = weights.sum(axis=1)
    total_weight = max(weights.sum(), 1)
    same_community = labels[:, None] == labels[None, :]
    return (
        (weights - np.outer(degrees, degrees) / total_weight) * same_community
    ).sum() / total_weight


@pytest.fixture(scope="module")
def zone_flows(dataset):
    zones = run_sql(
        dataset, "FROM (${dim_taxi_zones}) WHERE is_known_zone ORDER BY 1"
    ).to_pandas()
    flows = run_sql(
        dataset,
        "SELECT pickup_location_id, dropoff_location_id, count(*) FROM (${fct_yellow_trips})"
        " WHERE pickup_is_known_zone AND dropoff_is_known_zone GROUP BY ALL",
    )
    return zones, build_adjacency_matrix(
        zones.location_id, zip(*flows.to_pydict().values())
    )


def test_page_rank_handles_self_loops_dangling_and_isolated_nodes(spark):
    nodes = [1, 2, 3, 4, 5]
    edges = [(1, 2, 3), (1, 3, 1), (2, 2, 1), (2, 1, 1), (4, 1, 7)]
    nodes_df = create_literal_df(spark, zip(nodes), "node bigint")
    ranks = collect_sorted_tuples(
        page_rank(nodes_df, create_literal_df(spark, edges, EDGE_SCHEMA))
    )
    assert [row[:2] for row in ranks] == [(1, 4), (2, 2), (3, 0), (4, 7), (5, 0)]
    assert [row[2] for row in ranks] == pytest.approx(
        compute_expected_pagerank(build_adjacency_matrix(nodes, edges)), abs=1e-9
    )


def test_shortest_paths_handles_multi_hop_paths_and_zero_length_edges(spark):
    edges = [
        (1, 2, 1.0),
        (2, 3, 0.0),
        (3, 2, 0.0),
        (3, 4, 2.0),
        (1, 4, 9.0),
        (5, 5, 1.0),
    ]
    paths_df = shortest_paths(
        create_literal_df(spark, edges, "source int, target int, length double")
    )
    assert collect_sorted_tuples(paths_df) == [
        (1, 2, 1.0, 1.0),
        (1, 3, 1.0, None),
        (1, 4, 3.0, 9.0),
        (2, 3, 0.0, 0.0),
        (2, 4, 2.0, None),
        (3, 2, 0.0, 0.0),
        (3, 4, 2.0, 2.0),
    ]


def test_find_communities_separates_dense_clusters(spark):
    clusters = [range(0, 5), range(10, 14), range(20, 26)]
    edges = [
        (a, b, 5) for cluster in clusters for a in cluster for b in cluster if a < b
    ]
    edges += [(0, 10, 1), (13, 20, 1), (30, 30, 9), (40, 41, 1)]
    communities_df = find_communities(create_literal_df(spark, edges, EDGE_SCHEMA))
    expected = [
        (node, cluster[0]) for cluster in (*clusters, [40, 41]) for node in cluster
    ]
    assert collect_sorted_tuples(communities_df.select("node", "community")) == expected


def test_find_communities_starts_from_baseline_with_higher_modularity(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "flagfall.operators.communities._Graph.optimise", lambda _, labels: labels
    )
    edges_df = create_literal_df(spark, [(1, 2, 5), (3, 4, 5), (2, 3, 1)], EDGE_SCHEMA)
    baseline_groups = [(1, "east"), (2, "east"), (3, None), (4, None)]
    communities_df = find_communities(
        edges_df,
        create_literal_df(spark, baseline_groups, "node bigint, `group` string"),
    )
    assert collect_sorted_tuples(communities_df) == [
        (1, 5, 1),
        (2, 6, 1),
        (3, 6, 3),
        (4, 5, 3),
    ]
