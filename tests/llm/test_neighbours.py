import math

import numpy as np
import pytest

from flagfall.llm.multi_index import Codebooks
from flagfall.llm.neighbours import build_index
from tests.llm.corpora import sort_rows, make_df, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 5)), 7)
    query = rng.normal(size=5)
    centroids = np.array(
        [np.r_[a, b] for a in codebooks.first for b in codebooks.second]
    )
    expected = np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    assert list(codebooks.traverse(query)) == expected
    assert codebooks.cells(query[None]).tolist() == expected[:1]


def test_recall_with_skewed_cell(spark, many_partitions):
    vectors = np.random.default_rng(1).normal(size=(6000, 8))
    vectors[::3] = vectors[0]
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings_df, sample_rows=1500)
    assert max(n for _, n in index.entries.groupBy("shard").count().collect()) < 1800
    assert index.entries.count() == 6000 and index.candidates_for_recall(10) < 3000

    neighbours = index.search(embeddings_df.filter("vec_id % 50 = 0"), 10).collect()
    n_correct = 0
    assert len(neighbours) == 1200
    for row in neighbours:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        assert row.distance == pytest.approx(distances[row.id], abs=1e-12)
        distances[row.query_id] = math.inf
        n_correct += row.id in np.argsort(distances, kind="stable")[:10]
    assert n_correct >= 0.95 * 1200


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, small_batches):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    valid = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0])]
    embeddings_df = make_df(
        spark, [*enumerate(invalid, 10), (None, [1.0, 0.0]), *valid], SCHEMA
    )
    embeddings_df = with_conflicting_columns(embeddings_df, "id", "cell", "vector")
    result_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id != 3"), 10
    )
    assert sort_rows(result_df) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (2, 1, 1, 2),
        (2, 2, 1, 2),
        (2, 3, 3, 4),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    query_df = make_df(spark, [(1, [2.0])], SCHEMA)
    assert (
        build_index(make_df(spark, rows, SCHEMA)).search(query_df, 10).collect() == []
    )
