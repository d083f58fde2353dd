import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flagfall.llm.queries import TOKENIZER
from flagfall.llm.texts import Texts
from flagfall.llm.tokens import (
    compile_model,
    count_tokens_per_text,
    count_tokens,
    tokenizer_path,
)
from flagfall.llm.transducer import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def transducer():
    return compile_model(Path(tokenizer_path(TOKENIZER)).read_bytes())


def assert_same_counts(transducer, reference_tokenizer, texts):
    counts = count_tokens_per_text(transducer, Texts.of(pa.array(texts, pa.string())))
    assert counts.tolist() == [len(reference_tokenizer.encode(text)) for text in texts]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(max_size=300) | st.text(" ▁\r\nthe.=", max_size=300), max_size=4
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(transducer, library, texts):
    assert_same_counts(transducer, library, texts)


def test_counts_match_sentencepiece_for_every_piece_in_context(transducer, library):
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    rng = random.Random(0)
    texts = [
        rng.choice(pieces) + piece + rng.choice(pieces).lstrip("▁") for piece in pieces
    ]
    assert_same_counts(transducer, library, texts)
    transducer.forget()
    assert_same_counts(transducer, library, texts[-100:])


def test_state_propagates_across_chunks_of_periodic_text(transducer, library):
    units = (" ", "a", "-", "ab", "=-=", "0")
    texts = [
        "x" * prefix_len + unit * 20_011 for unit in units for prefix_len in (0, 3)
    ]
    assert_same_counts(
        transducer, library, texts + ["q" * n for n in (126, 127, 128, 255, 256)]
    )


def test_edge_case_rows(spark, library, small_batches):
    rows = [
        (None, text)
        for text in (*EDGE_CASE_TEXTS * 3, "<s></s><unk>", generate_text(0, 400_000))
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_df(spark, rows), "n_tokens"),
        tokenizer_path(TOKENIZER),
    )
    expected = [(text, len(library.encode(text or ""))) for _, text in rows]
    assert sort_rows(counts_df.select("text", "n_tokens")) == sort_rows(expected)
    assert_conflicting_columns_preserved(counts_df.first())
    assert count_tokens(make_df(spark, []), tokenizer_path(TOKENIZER)).isEmpty()


def test_invalid_utf8_is_counted_as_replacement_character(spark, library):
    # 0xFF is invalid UTF-8 and is included deliberately.
    docs_df = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    counts_df = count_tokens(docs_df, tokenizer_path(TOKENIZER)).select("n_tokens")
    assert sort_rows(counts_df) == [(len(library.encode("a\ufffdb")),)]


def test_vocabulary_rejects_piece_ranked_before_its_parts():
    with pytest.raises(ValueError, match="not a byte-pair encoding"):
        Vocabulary({"a": 0, "b": 0, "aab": 1, "ab": 2})
