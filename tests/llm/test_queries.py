"""End-to-end tests of the queries and the pipeline on a full dataset."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from flagfall.llm import queries
from flagfall.sources.dataset import read_table
from flagfall.sources.scratch import materialize_to_parquet
from flagfall.statements import load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def larger(data_root):
    return str(data_root / "sf0.01")


def texts_of(df):
    return df.select(df.columns[0], "text").collect()


@pytest.mark.parametrize("query", [queries.archived_pages, queries.url_verdicts])
def test_query_matches_reference_sql(spark, larger, query):
    assert_same_rows(
        query(spark, larger), run_sql(larger, load_statement(query.__name__))
    )


def test_near_duplicate_groups(spark, small):
    docs = texts_of(read_table(spark, small, "documents"))
    expected = brute_force.near_duplicates(docs, 3, "0.85")
    assert sort_rows(queries.near_duplicate_groups(spark, small)) == sort_rows(expected)


def test_benchmark_overlap(spark, larger):
    docs, items = (
        texts_of(read_table(spark, larger, t)) for t in ("documents", "benchmark")
    )
    assert sort_rows(queries.benchmark_overlap(spark, larger)) == sort_rows(
        (*counts, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *counts, ids, contaminated in brute_force.contamination(docs, items, 13)
    )


def test_repeated_passages(spark, small):
    docs = texts_of(read_table(spark, small, "documents"))
    sizes = (len(text.encode()) for _, text in docs)
    assert sort_rows(queries.repeated_passages(spark, small)) == sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            sizes, brute_force.repeats(docs, 200)
        )
    )


def test_toxicity_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    scores_pdf = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert scores_pdf.predicted[scores_pdf.toxic == 1].mean() > 0.85
    assert scores_pdf.predicted[scores_pdf.toxic == 0].mean() < 0.01
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.toxic.mean(), abs=0.02)


def test_nearest_embeddings_meet_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table(spark, data_dir, "embeddings").collect()
    ids = np.array([r.vec_id for r in rows])
    vectors = np.array([r.embedding for r in rows])
    expected = {
        (query_id, neighbour_id)
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        ]
    }
    actual = sort_rows(
        queries.nearest_embeddings(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.document_shards, queries.token_counts]
)
def test_query_returns_one_row_per_document(spark, small, query):
    ids_df = read_table(spark, small, "documents").select("doc_id")
    assert sort_rows(query(spark, small).select("doc_id")) == sort_rows(ids_df)


def test_each_pipeline_stage_produces_expected_output(spark, larger):
    edge_case_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(-1, generate_text(0, 100_000))] * 2,
    ]
    docs_df = read_table(spark, larger, "documents").where("doc_id < 500")
    outputs = [
        with_conflicting_columns(
            docs_df.unionByName(
                make_df(spark, edge_case_rows), allowMissingColumns=True
            ),
            "score",
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == outputs[0].dtypes
        outputs.append(materialize_to_parquet(stage(spark, outputs[-1], larger)))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = map(
        texts_of, outputs
    )

    labels = dict(
        read_table(spark, larger, "labels").select("doc_id", "toxic").collect()
    )
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id, _ in set(raw) - set(non_toxic)
    )
    assert dropped_by_label[1] > 10 and dropped_by_label[0] <= 1
    groups = zip(non_toxic, brute_force.near_duplicates(non_toxic, 5, "0.8"))
    canonical_docs = {
        doc
        for doc, (doc_id, *_, is_canonical) in groups
        if is_canonical and doc_id is not None
    }
    assert sort_rows(
        doc for doc in deduplicated if doc.doc_id is not None
    ) == sort_rows(canonical_docs)
    items = texts_of(read_table(spark, larger, "benchmark"))
    contamination = brute_force.contamination(deduplicated, items, 13)
    assert sort_rows(row[:1] for row in decontaminated) == sort_rows(
        row[:1] for row in contamination if not row[-1]
    )
    assert not any(
        n_hit
        for _, _, n_hit, *_ in brute_force.contamination(decontaminated, items, 13)
    )
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert sort_rows(sharded) == sort_rows(mixed)
    assert_conflicting_columns_preserved(outputs[-1].first())


def test_pipeline_runs_on_empty_tables(spark, small, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, small, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
