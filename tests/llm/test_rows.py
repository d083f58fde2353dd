"""Tests for joining per-row decisions back to the wide source rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.llm.rows import join_source_rows, join_decisions, row_key
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def count_shuffled_rows(df, column: str) -> int:
    """Execute the DataFrame and count the records written by shuffles that include `column`."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_only_rows_with_a_decision_are_shuffled(spark, nothing_is_small, how):
    docs_df = make_df(
        spark,
        [*((i, generate_text(i, 3)) for i in range(500)), (7, None), (None, "no id")],
    )
    decisions = [
        (7, "cut"),
        (8, "cut"),
        (8, None),
        (900, "no such row"),
        (None, "no id"),
    ]
    decisions_df = make_df(spark, decisions, "doc_id bigint, verdict string")
    joined_df = join_decisions(docs_df, decisions_df, "doc_id", how)
    assert count_shuffled_rows(joined_df, "text") in (3, 4)
    assert sort_rows(joined_df) == sort_rows(docs_df.join(decisions_df, "doc_id", how))


def test_anti_join_with_empty_decisions_keeps_all_rows(spark, nothing_is_small):
    docs_df = make_df(spark, [(1, "a"), (None, None)])
    empty_df = docs_df.select("doc_id").filter(F.lit(False))
    assert sort_rows(
        join_decisions(docs_df, empty_df, "doc_id", "left_anti")
    ) == sort_rows(docs_df)


def test_hot_key_rows_are_spread_across_partitions(spark):
    rows = [
        *[(1, "copy")] * 100,
        *((i, generate_text(i, 3)) for i in range(2, 40)),
        *[(None, None)] * 2,
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows), "high")
    decisions_df = docs_df.select(
        row_key(docs_df), F.monotonically_increasing_id()
    ).toDF("key", "place")
    joined_df = join_source_rows(decisions_df, docs_df, ["place"], hot_key_rows=20)
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    assert len({row.place for row in actual}) == len(rows)
    assert max(Counter(row.task for row in actual if row.doc_id == 1).values()) <= 25
    assert_conflicting_columns_preserved(actual[-1])
