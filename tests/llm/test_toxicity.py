import random

import numpy as np
import pytest

from flagfall.llm.arrays import lengths_to_offsets
from flagfall.llm.block_max import BlockMaxIndex, SparseVectors
from flagfall.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Made-up words that stand in for toxic terms.
INSULTS = ("grobnik", "grobnika", "snarf", "blerghead", "vexwit")


def make_document(seed: int) -> str:
    insults = random.Random(seed).choices(INSULTS, k=2) if seed % 5 == 0 else []
    return " ".join([generate_text(seed, 60), *insults])


def build_index(matrix: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(matrix)
    vectors = SparseVectors(
        terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(axis=1))
    )
    return BlockMaxIndex(vectors, matrix.shape[1], block_size=8)


def test_index_matches_full_scan_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    # Integer weights make ties exact and frequent.
    matrix = rng.integers(1, 5, (900, 40)) ** 2 * (rng.random((900, 40)) < 0.06) * 1.0
    index, scored = build_index(matrix), []
    score_fn = index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: scored.append(score_fn(*args)) or scored[-1]
    )
    for query in matrix[:200]:
        ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], 5)
        all_scores = matrix @ query
        expected = [
            i for i in np.argsort(-all_scores, kind="stable")[:5] if all_scores[i] > 0
        ]
        assert (
            ids.tolist() == expected
            and scores.tolist() == all_scores[expected].tolist()
        )
    assert sum(len(ids) for ids, _ in scored) < 0.5 * np.count_nonzero(
        matrix[:200] @ matrix.T
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_text = f"{generate_text(-1, 200)} snarf vexwit"
    rows = [(i, make_document(i)) for i in range(600)]
    rows += [(1000 + i, perturb_text(toxic_text, i, 1)) for i in range(40)]
    labels = [(i, int(i % 5 == 0 or i >= 1000)) for i, _ in rows]
    rows += [
        rows[1],
        (2, "a second text"),
        (None, "snarf"),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    labels += [
        (None, 1),
        (3, None),
        (5, 0),
        (4, 7),
        (9999, 1),
        *((2000 + i, 0) for i in range(8)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows), "id", "label", "toxic")
    return fit_toxicity(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), ToxicitySettings(5, 300)
    )


def test_classifies_unseen_documents_by_nearest_neighbours(spark, model):
    scored_df = score_toxicity(
        make_df(spark, [(i, make_document(i)) for i in range(600, 900)]), model
    )
    for row in scored_df.collect():
        if row.doc_id % 5:
            assert row.score < 0.05
        else:
            cosines = [neighbour.cosine for neighbour in row.neighbours]
            assert row.score > 0.9 and cosines == sorted(cosines, reverse=True)
            assert [neighbour.label for neighbour in row.neighbours] == [1] * 5


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words(spark, model):
    assert (
        score_toxicity(make_df(spark, [(1, generate_text(-1, 200))]), model)
        .first()
        .score
        < 0.05
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model, small_batches):
    long_text = generate_text(1, 150_000) + " SNARF, grobnik!" * 2000
    rows = [*((None, text) for text in EDGE_CASE_TEXTS * 2), (1, long_text)]
    docs_df = with_conflicting_columns(make_df(spark, rows), "verdict", "score")
    non_toxic_df = drop_toxic(docs_df, model, 0.7)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in non_toxic_df.collect()] == [None] * 16
    assert_conflicting_columns_preserved(non_toxic_df.first())
    assert score_toxicity(non_toxic_df, model).select("score").distinct().count() == 1


@pytest.mark.parametrize("n_clean, low, high", [(0, 0.5, 0.5), (30, 0.01, 0.1)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, n_clean, low, high):
    docs_df = make_df(spark, [(i, generate_text(i, 9)) for i in range(n_clean)])
    model = fit_toxicity(
        docs_df, make_df(spark, [(i, 0) for i in range(n_clean)], LABEL_SCHEMA)
    )
    assert score_toxicity(docs_df, model).count() == n_clean
    assert (
        low
        <= score_toxicity(make_df(spark, [(1, "snarf")]), model).first().score
        <= high
    )
