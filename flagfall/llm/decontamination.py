"""Detect and remove benchmark contamination by streaming documents through a suffix automaton.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased, so matching
ignores ASCII case, spacing and punctuation. The documents are scanned without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import (
    list_array,
    lengths_to_offsets,
    row_indices,
    find_runs,
    struct_array,
    flatten_lists,
)
from flagfall.llm.rows import column, unpack_row, utf8_bytes, with_prefix_sums
from flagfall.llm.spans import SPANS_TYPE, build_span_array
from flagfall.llm.suffix_automaton import ItemAutomaton
from flagfall.llm.tasks import make_arrow_udf
from flagfall.llm.texts import PUNCTUATION_TABLE, Texts, Words, iter_text_slices
from flagfall.sources.scratch import materialize_to_parquet

_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging words and documents as benchmark contamination.

    A window is `window_words` consecutive words of a benchmark item, or all words of a shorter
    item. Each document word inside a matching window is a hit. A document is contaminated if it
    has at least one hit and its hit rate is at least 1 / `words_per_hit`.

    The benchmark is read in chunks of `volume_bytes` plus at most one item, which bounds the size
    of the broadcast automaton. Each additional chunk requires another pass over the documents.
    Results do not depend on the number of chunks.
    """

    window_words: int = 13
    words_per_hit: int = 20
    volume_bytes: int = 2**22


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Add the columns `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated`.

    `benchmark` has the columns `item_id` and `text`. `item_ids` lists the items with a matching
    window, as sorted strings. `hit_spans` holds the maximal runs of hits, in UTF-8 bytes.

    Null or empty text has no words, in either input. Duplicate item ids are listed once; an item
    with a null id produces hits but is not listed. An empty benchmark matches nothing. Documents
    are evaluated independently, so duplicate rows get the same result.
    """
    scanned = _scan_for_contamination(docs, benchmark, rule, text_column)
    result_columns = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.col("found.n_hit"),
        "item_ids": F.array_sort("item_ids"),
        "hit_spans": F.col("found.spans"),
        "contaminated": _is_contaminated(rule),
    }
    return unpack_row(scanned, result_columns)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Drop contaminated documents and remove hit spans of at least a full window from the rest.

    If `length_column` is given, it is set to the new character count of each modified text. All
    other rows, including those with null text, are unchanged.
    """
    scanned = _scan_for_contamination(docs, benchmark, rule, text_column).filter(
        ~_is_contaminated(rule)
    )
    row = F.col("row")
    cleaned_text = F.col("found.rest").cast("string")
    result_columns = {text_column: F.coalesce(cleaned_text, row[text_column])}
    if length_column:
        result_columns[length_column] = F.coalesce(
            F.length(cleaned_text), row[length_column]
        )
    return unpack_row(scanned, result_columns).select(*map(column, docs.columns))


def _is_contaminated(rule: ContaminationRule) -> Column:
    n_hit = F.col("found.n_hit")
    return (n_hit > 0) & (n_hit * rule.words_per_hit >= F.col("found.n_words"))


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, text_column: str
) -> DataFrame:
    """Return each `row` with its matches (`found`) and `item_ids` across all benchmark chunks."""
    empty_array = F.array().cast("array<bigint>")
    scanned = docs.select(
        F.struct("*").alias("row"),
        F.struct(
            empty_array.alias("span_first"), empty_array.alias("span_words")
        ).alias("found"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    text = F.col("row").getField(text_column).cast("binary")
    for chunk_index, items in enumerate(_split_benchmark(benchmark, rule.volume_bytes)):
        search_udf = _make_search_udf(docs, items, rule.window_words)
        scanned = (
            (materialize_to_parquet(scanned) if chunk_index else scanned)
            .withColumn(
                "found", search_udf(text, "found.span_first", "found.span_words")
            )
            .withColumn(
                "item_ids", F.array_union("item_ids", F.array_compact("found.item_ids"))
            )
        )
    return scanned


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("string"), utf8_bytes("text")).toDF(
        "id", "text"
    )
    item_bytes = F.length("text") + F.zeroifnull(F.octet_length("id")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= chunk_bytes:
        yield items.toArrow()
        return
    chunked = with_prefix_sums(items.distinct(), ["id", "text"], {"ahead": item_bytes})
    chunked = materialize_to_parquet(
        chunked.withColumn("volume", F.floor(F.col("ahead") / chunk_bytes))
    )
    for chunk_index in range(chunked.agg(F.max("volume")).first()[0] + 1):
        if chunk := chunked.filter(F.col("volume") == chunk_index).toArrow():
            yield chunk


def _make_search_udf(docs: DataFrame, items: pa.Table, window_words: int):
    """Build a search UDF taking a text and its prior hit spans (start words and word counts)."""
    words = Words(Texts.of(items["text"].combine_chunks()), PUNCTUATION_TABLE)
    search_index = ItemAutomaton(words, window_words), items["id"].combine_chunks()
    broadcast_index = docs.sparkSession.sparkContext.broadcast(search_index)

    def search(values, span_first, span_words):
        for rows, texts in iter_text_slices(values, _SLICE_BYTES):
            yield _search_texts(
                *broadcast_index.value, texts, span_first[rows], span_words[rows]
            )

    return_type = (
        "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, rest: binary,"
        f" spans: {SPANS_TYPE}, span_first: array<bigint>, span_words: array<bigint>>"
    )
    return make_arrow_udf(docs.sparkSession, search, return_type)


def _search_texts(
    automaton: ItemAutomaton,
    item_ids: pa.Array,
    texts: Texts,
    span_first: pa.ListArray,
    span_words: pa.ListArray,
) -> pa.StructArray:
    """Find benchmark matches in each text and merge them with its prior hit spans.

    `rest` is the text with hit spans of at least a full window removed, or null if it has none.
    """
    words = Words(texts, PUNCTUATION_TABLE)
    word_to_text = row_indices(words.per_text)
    word_offsets = lengths_to_offsets(words.per_text)
    match_last, match_lengths, windows = automaton.occurrences(words)

    prior_starts, span_offsets = flatten_lists(span_first)
    prior_starts = prior_starts + word_offsets[row_indices(np.diff(span_offsets))]
    starts = np.concatenate([prior_starts, match_last + 1 - match_lengths])
    ends = np.concatenate([prior_starts + flatten_lists(span_words)[0], match_last + 1])
    n_starts, n_ends = (
        np.bincount(pos, minlength=len(word_to_text) + 1)[:-1] for pos in (starts, ends)
    )
    is_hit = np.cumsum(n_starts - n_ends) > 0
    first, length = find_runs(is_hit, word_to_text)
    first, length = first[is_hit[first]], length[is_hit[first]]
    last = first + length - 1
    text_start = texts.offsets[word_to_text[first]]
    byte_ends = words.starts[last] + words.lengths[last]
    n_spans = np.bincount(word_to_text[first], minlength=len(texts))

    is_full_window = length >= automaton.window
    cleaned_texts = texts.without(
        words.starts[first[is_full_window]], byte_ends[is_full_window]
    ).to_arrow()
    is_modified = (
        np.bincount(word_to_text[first[is_full_window]], minlength=len(texts)) > 0
    )

    text_indices, windows = np.divmod(
        np.unique(word_to_text[match_last] << 32 | windows), 1 << 32
    )
    items, n_items = automaton.items_of(windows)
    text_indices, items = np.divmod(
        np.unique(np.repeat(text_indices, n_items) << 32 | items), 1 << 32
    )
    return struct_array(
        n_words=words.per_text,
        n_hit=np.bincount(word_to_text[is_hit], minlength=len(texts)),
        item_ids=list_array(
            item_ids.take(items), np.bincount(text_indices, minlength=len(texts))
        ),
        rest=pc.if_else(is_modified, cleaned_texts, None),
        spans=build_span_array(
            words.starts[first] - text_start, byte_ends - text_start, n_spans
        ),
        span_first=list_array(first - word_offsets[word_to_text[first]], n_spans),
        span_words=list_array(length, n_spans),
    )
