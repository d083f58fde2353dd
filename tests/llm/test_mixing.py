from collections import Counter

import pytest

from flagfall.llm.mixing import round_robin_weights, named_weights, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["big"] * 12 + ["Zed", "mid", "mid", "mid", "mid", "é", None]
ROWS = [
    *((i, generate_text(i, 5 + i % 20), SOURCES[i % len(SOURCES)]) for i in range(400)),
    *((None, text, "mid") for text in EDGE_CASE_TEXTS),
    *[(500, "the same row again", "big")] * 30,
    (501, None, "wordless"),
]


def words_by_source(rows, count_words):
    totals = Counter()
    for row in rows:
        totals[row.source] += count_words(row)
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, ROWS, SCHEMA), "size", "serial", "position"
    )
    return plan_mix(docs_df, round_robin_weights((5, 2, 1)))


def test_source_word_counts_approximate_capped_targets(mix):
    usage = mix.usage().collect()
    sizes = [
        (doc_id, len(brute_force.encoded(text).split())) for doc_id, text, _ in ROWS
    ]
    assert sort_rows((row.id, row.size) for row in usage) == sort_rows(sizes)

    totals = words_by_source(usage, lambda row: row.size)
    weights = {"Zed": 5, "big": 2, "mid": 1, "wordless": 5, "é": 2, None: 1}
    targets = brute_force.mix_targets(totals, weights, totals.total(), 3)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    sampled = words_by_source(usage, lambda row: row.size * row.uses)
    assert all(abs(sampled[source] - target) < 24 for source, target in targets.items())
    assert totals.total() - 24 < sampled.total() <= totals.total()
    assert max(row.uses for row in usage) == 3


def test_mix_prefixes_match_target_proportions(mix):
    documents = mix.documents().orderBy("position").collect()
    assert [row.position for row in documents] == list(range(len(documents)))
    assert_conflicting_columns_preserved(documents[0])
    targets = {row.source: row.target for row in mix.usage().collect()}
    for prefix in (documents[:100], documents):
        sampled = words_by_source(prefix, lambda row: len(row.text.encode().split()))
        fraction = sampled.total() / sum(targets.values())
        assert all(
            abs(sampled[source] - fraction * targets[source]) < 48 for source in targets
        )


def test_mix_is_independent_of_input_partitioning(
    mix, many_partitions, nothing_is_small
):
    repartitioned_mix = plan_mix(
        mix.docs.repartition(5), round_robin_weights((5, 2, 1))
    )
    assert sort_rows(repartitioned_mix.documents()) == sort_rows(mix.documents())


def test_oversized_budget_is_capped_at_max_epochs(spark):
    rows = [(1, generate_text(1, 200_000), "a"), (2, "b", "unlisted"), (3, "c d", None)]
    mix = plan_mix(
        make_df(spark, rows, SCHEMA), named_weights({"a": 1, None: 0.5}), budget_share=9
    )
    assert sort_rows(mix.usage().select("id", "target", "uses")) == [
        (1, 6e5, 3),
        (2, 0, 0),
        (3, 6, 3),
    ]


def test_empty_input_produces_empty_mix(spark):
    mix = plan_mix(make_df(spark, [], SCHEMA), round_robin_weights((1,)))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
