import random

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm.linking import connected_components, link_within_groups
from flagfall.llm.minhash import (
    Banding,
    ShingleSets,
    max_hamming_distance,
    odd_sketches,
)
from flagfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from flagfall.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *[(20, "a repeated row")] * 3,
    (20, "the same id with another text"),
    *[(None, "no id at all")] * 2,
    (None, "A  repeated\nrow"),
    (21, LONG_TEXT),
    (22, perturb_text(LONG_TEXT, 0, 50)),
    (23, LONG_TEXT[:2000] + generate_text(2, 50_000)),
]


def test_odd_sketches_estimate_high_similarities():
    def make_text(seed, start):
        return " ".join(f"{seed}x{i}" for i in range(start, start + 185))

    # Each pair shares 170 of its 200 distinct words (Jaccard similarity 0.85).
    texts = Texts.of(
        pa.array([make_text(seed, start) for seed in range(300) for start in (0, 15)])
    )
    sketches = odd_sketches(ShingleSets.of(texts, 1).samples(512), 512).view(np.uint64)
    distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    mean, mean_plus_std = (
        max_hamming_distance(0.85, 512, 512, n_std) for n_std in (0, 1)
    )
    assert distances.mean() == pytest.approx(mean, abs=2.5)
    assert distances.std() == pytest.approx(mean_plus_std - mean, rel=0.15)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_banding_bounds_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-6, 512)
    assert (1 - threshold**banding.n_rows) ** banding.n_bands <= 1e-6


def test_splitting_groups_into_blocks_preserves_links(
    spark, small_batches, nothing_is_small
):
    base = generate_text(3, 120)
    passage = generate_text(4, 80)
    chain = [generate_text(5, 100)]
    for seed in range(25):
        chain.append(perturb_text(chain[-1], seed, 2))
    outliers = [perturb_text(base, seed, 4) for seed in range(100, 130)]
    texts = [
        *(perturb_text(base, seed, 1) for seed in range(60)),
        *outliers,
        *(perturb_text(text, 200, 1) for text in outliers),
        *(f"{passage} {generate_text(seed, 9)}" for seed in range(300, 340)),
        *chain,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(3, 0.85, block_documents=24, block_shingles=2400)
    result_df = find_near_duplicates(make_df(spark, rows), config)
    assert sort_rows(result_df) == sort_rows(
        brute_force.near_duplicates(rows, 3, "0.85")
    )


def test_link_count_is_linear_for_large_group_with_few_outliers(spark):
    def make_equality_matcher(values, _):
        return lambda pivot, candidates: values[candidates] == values[pivot]

    outliers = {0: 1, 700: 1, 1400: 2}
    rows = [(0, node, 1, [outliers.get(node, 0)]) for node in range(2000)]
    members_df = make_df(
        spark, rows, "group bigint, node bigint, weight int, payload array<bigint>"
    )
    links_df = link_within_groups(members_df, make_equality_matcher, block_weight=50)
    assert links_df.count() < 3 * len(rows)
    sizes_df = connected_components(links_df).groupBy("component").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [2, 1997]


def test_edge_case_rows_and_threshold_boundary(spark):
    def make_sequential_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    boundary_texts = [
        make_sequential_text("a", 85),
        make_sequential_text("a", 100),
        make_sequential_text("b", 84),
        make_sequential_text("b", 100),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, 30)]
    actual = sort_rows(
        find_near_duplicates(
            with_conflicting_columns(make_df(spark, rows), "node"),
            SimilarityConfig(3, 0.85),
        )
    )
    assert actual == sort_rows(brute_force.near_duplicates(rows, 3, "0.85"))
    assert (31, 100, 30, False) in actual and (33, 100, 33, True) in actual


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    ).collect()
    expected_ids = [0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 20, 20, 21, 23, None]
    assert sort_rows((row.doc_id,) for row in deduplicated) == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
    assert_conflicting_columns_preserved(deduplicated[0])


def test_empty_table(spark):
    assert find_near_duplicates(make_df(spark, [])).isEmpty()


def test_long_path_forms_one_connected_component(spark):
    links_df = make_df(
        spark, [*((i, i + 1) for i in range(60)), (70, 71)], "a bigint, b bigint"
    )
    sizes_df = (
        connected_components(links_df, links_per_task=8).groupBy("component").count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [2, 61]
