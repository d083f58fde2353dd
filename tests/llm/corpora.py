"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.sources.literal import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "One",
    "a\x00b",
    "É é\u00a0x \U0001f600",
    "x" * 5000,
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def perturb_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"changed{seed}at{position}"
    return " ".join(words)


def make_df(spark, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal ones or need escaping, plus a map column."""
    extra_columns = (
        F.lit(name).alias(name) for name in ("row", "doc", "key", "a.b `c`", *names)
    )
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def assert_conflicting_columns_preserved(row) -> None:
    actual = row["row"], row["doc"], row["key"], row["a.b `c`"], row["tags"]
    assert actual == ("row", "doc", "key", "a.b `c`", {1: 2})


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
