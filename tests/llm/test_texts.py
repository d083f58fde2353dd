import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.llm.rows import join_source_rows, row_key, with_prefix_sums
from flagfall.llm.texts import WHITESPACE_TABLE, Texts, Words, iter_text_slices
from flagfall.sources.scratch import materialize_to_parquet
from tests.llm.brute_force import encoded
from tests.llm.corpora import sort_rows, make_df

TEXTS = st.lists(st.none() | st.text("aAbé\x00 \n", max_size=30), max_size=8)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(Texts.of(pa.array(texts, pa.string())), WHITESPACE_TABLE)
    expected = [encoded(text).lower().split() for text in texts]
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == flat_words
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@given(TEXTS)
def test_slices_contain_each_text_exactly_once(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    sliced = [
        text
        for _, chunk in iter_text_slices(column, 20)
        for text in chunk.to_arrow().to_pylist()
    ]
    assert sliced == list(map(encoded, texts))


def test_removes_byte_ranges_from_adjacent_texts():
    texts = Texts.of(pa.array(["abc", "", "def", "gh"]))
    remaining = texts.without(np.array([1, 3, 6]), np.array([3, 4, 8]))
    assert remaining.to_arrow().to_pylist() == [b"a", b"", b"ef", b""]


def test_prefix_sums_accumulate_across_range_partitions(spark, many_partitions):
    rows = [(None if i < 70 else f"g{i % 3}", i) for i in range(100)]
    df = make_df(spark, rows, "g string, i int")
    sums_df = with_prefix_sums(df, ["i"], {"t": F.col("i")}, ["g"])
    assert sort_rows(sums_df) == sort_rows(
        (g, i, sum(j for h, j in rows[:i] if h == g)) for g, i in rows
    )


def test_row_key_distinguishes_null_positions(spark):
    df = make_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(row_key(df)).distinct().count() == 2


def test_join_source_rows_shuffles_each_side_once(spark, nothing_is_small, capsys):
    docs_df = materialize_to_parquet(make_df(spark, [(1, "a"), (1, "a"), (2, "b")]))
    joined_df = join_source_rows(
        materialize_to_parquet(docs_df.select(row_key(docs_df).alias("key"))),
        docs_df,
        [],
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert sort_rows(joined_df) == sort_rows(docs_df)
