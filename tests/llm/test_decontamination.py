import pytest

from flagfall.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    mark_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize(
    "window, volume_bytes", [(1, 2**20), (6, 2**20), (13, 2**20), (6, 900)]
)
def test_mark_contamination_matches_brute_force(
    spark, small_batches, window, volume_bytes
):
    # A three-word vocabulary produces all kinds of overlap and containment between items.
    items = [(seed % 35, generate_text(seed, 4 + seed % 25, 3)) for seed in range(40)]
    items += [(None, "w7 w8"), *enumerate(EDGE_CASE_TEXTS, 100)]
    docs = [
        (seed % 50, generate_text(seed, 7 * seed % 300, 3 + seed % 8))
        for seed in range(20, 90)
    ]
    docs += [*((None, text) for text in EDGE_CASE_TEXTS), docs[0], (7, "W7, (w8)!")]
    rule = ContaminationRule(window, volume_bytes=volume_bytes)
    marked_df = mark_contamination(
        make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA), rule
    )
    assert sort_rows(marked_df.select(*RESULT_COLUMNS)) == sort_rows(
        brute_force.contamination(docs, items, window)
    )


def test_drops_contaminated_documents_and_strips_long_matches_from_others(spark):
    item = generate_text(1, 13)
    filler = generate_text(2, 248)
    long_text = generate_text(3, 500_000)
    texts = [
        f"{item.upper()}! {generate_text(2, 247)}",
        f"é, {item.replace(' ', ' - ')}. {filler}",
        f"{long_text} {item}",
        f"{filler} short item",
        item.rsplit(" ", 1)[0],
        item.rsplit(" ", 1)[1],
        None,
    ]
    docs_df = make_df(
        spark,
        [(*row, -1) for row in enumerate(texts)],
        "doc_id int, text string, n long",
    )
    docs_df = with_conflicting_columns(docs_df, "found", "rest")
    benchmark_df = make_df(spark, [(1, item), (2, "short item")], ITEM_SCHEMA)
    cleaned_df = decontaminate(docs_df, benchmark_df, length_column="n")
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(cleaned_df.first())
    stripped = [
        (i, text, len(text))
        for i, text in [(1, f"é, . {filler}"), (2, f"{long_text} ")]
    ]
    unchanged = [(i, texts[i], -1) for i in (3, 4, 5, 6)]
    assert sort_rows(cleaned_df.select("doc_id", "text", "n")) == stripped + unchanged


def test_empty_tables(spark):
    docs_df = make_df(spark, [(1, "a b")])
    benchmark_df = make_df(spark, [(1, "a")], ITEM_SCHEMA)
    marked_df = mark_contamination(docs_df, benchmark_df.limit(0)).select(
        *RESULT_COLUMNS
    )
    assert sort_rows(marked_df) == [(1, 2, 0, [], False)]
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()
