import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.minimizers import Stretches
from flagfall.llm.repeats import remove_repeated_spans
from flagfall.llm.suffix_sort import DIFFERENCE_COVERS, SuffixSorter
from flagfall.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)

RUNS = st.tuples(
    st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abcab "]), st.integers(1, 150)
)
REPETITIVE_BYTES = st.lists(RUNS, max_size=8).map(
    lambda runs: b"".join(unit * n for unit, n in runs)
)


def results(df):
    rows = df.collect()
    return sort_rows(
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes)) for r in rows
    )


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([2, 3, 9, 40, 128, 200, 333]))
def test_sorts_suffixes_and_detects_ties(text, depth):
    text += b"z" * depth
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth)
    suffixes, differs_from_prev = np.hstack(
        list(sorter.buckets(np.arange(len(text) - depth + 1), 50))
    )
    windows = [text[i : i + depth] for i in suffixes]
    assert windows == sorted(text[i : i + depth] for i in range(len(text) - depth + 1))
    assert differs_from_prev.tolist() == [
        a != b for a, b in zip([None, *windows], windows)
    ]


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.sampled_from([(2, 1), (9, 4), (200, 128)]),
)
def test_equal_windows_have_same_minimizer(texts, window_params):
    window, n_grams = window_params
    stretches = Stretches.of(Texts.of(pa.array(texts)), window, n_grams)
    data = b"".join(texts)
    minimizers, seen = {}, []
    records = zip(
        stretches.first, stretches.n_windows, stretches.minimizer, stretches.is_periodic
    )
    for start, n, minimizer, is_periodic in records:
        windows = [data[i : i + window] for i in range(start, start + n)]
        assert all(
            minimizers.setdefault(content, minimizer) == minimizer
            for content in windows
        )
        assert is_periodic or len(set(windows)) == n
        seen += windows
    assert seen == [
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    ]


def test_removes_only_repeated_spans_of_at_least_200_bytes(spark):
    span_200 = generate_text(1, 99)[:200]
    span_199 = generate_text(2, 99)[:199]
    passage = generate_text(3, 60)
    long_text = generate_text(4, 100_000)
    texts = [
        f"<{span_200}>",
        f"({span_200})",
        f"<{span_199}>",
        f"({span_199})",
        f"{passage}|{passage}",
        "y" * 201,
    ]
    texts += [
        "z" * 200,
        long_text,
        long_text[-300:],
        passage[:150],
        passage[150:300],
        f"é{span_200}è",
        f"ũ{span_200}é",
    ]
    rows = [
        *enumerate(texts),
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(1, generate_text(5, 50))] * 2,
    ]
    result_df = remove_repeated_spans(
        with_conflicting_columns(make_df(spark, rows), "spans", "kept_bytes")
    )
    assert results(result_df) == sort_rows(brute_force.repeats(rows, 200))
    assert_conflicting_columns_preserved(result_df.first())


@pytest.mark.parametrize("min_bytes", [12, 200])
def test_matches_brute_force_with_oversized_buckets(
    spark, small_batches, nothing_is_small, min_bytes
):
    passage = generate_text(1, 70)
    line = generate_text(2, 30)
    texts = [
        f"{generate_text(i % 29, 40)} {(passage, line)[i % 2]} {generate_text(i, 40, 50)}"
        for i in range(60)
    ]
    rows = list(enumerate([*texts, *[generate_text(99, 80)] * 20, "ab" * 3000]))
    result_df = remove_repeated_spans(
        make_df(spark, rows), min_bytes, max_bucket_stretches=5
    )
    assert results(result_df) == sort_rows(brute_force.repeats(rows, min_bytes))


def test_empty_table(spark):
    assert remove_repeated_spans(make_df(spark, [])).isEmpty()
