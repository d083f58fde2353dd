"""Exact substring deduplication across a corpus, using blockwise suffix sorting.

A byte is removed if it lies in a window of `min_bytes` bytes that also occurs at another position.
Such windows correspond to adjacent suffix array entries with a common prefix of at least that
length. The full suffix array is never built:

1. Suffixes are bucketed by the minimizer of their window, so identical windows share a bucket.
2. A bucket with a single text segment has nothing to compare, so its text is not shuffled.
3. An oversized bucket, e.g. from licence boilerplate, has its segments deduplicated and then
   rebucketed using longer n-grams, up to the full window if necessary.
4. Each task sorts its buckets one block at a time using a difference cover; see `suffix_sort`.

Hashes are used only for partitioning. Duplicates are found by comparing bytes, so results are exact.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import (
    run_start_mask,
    list_array,
    row_indices,
    concat_ranges,
    find_runs,
    struct_array,
    flatten_lists,
)
from flagfall.llm.minimizers import Stretches
from flagfall.llm.rows import (
    document_key,
    join_decisions,
    materialize_lookup,
    unpack_row,
    utf8_bytes,
)
from flagfall.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from flagfall.llm.suffix_sort import SuffixSorter
from flagfall.llm.tasks import Batches, make_arrow_udf, map_batches
from flagfall.llm.texts import Texts, iter_text_slices
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet

BLOCK_BYTES = 2**20
MAX_BUCKET_SEGMENTS = 4096

# Factor by which an oversized bucket's segments shrink each time they are rebucketed.
_NARROWING_FACTOR = 4


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket_stretches: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Add `removed_spans` (maximal ranges of repeated UTF-8 bytes) and `kept_bytes` (the rest).

    All occurrences are removed, including those that overlap or are in the same document. Matches
    never cross document boundaries. Removal may split a multibyte character, which
    `make_valid_utf8` can repair.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows
    count as separate occurrences, regardless of their ids.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    doc_key = document_key(id_column, text_column)
    texts = docs.select(doc_key, utf8_bytes(text_column)).toDF("doc", "text")
    # Each n-gram covers at least a third of a window, so chance matches are rare.
    n_grams = 1 << (2 * min_bytes // 3).bit_length() - 1
    segments = _find_candidate_segments(texts, min_bytes, n_grams)
    repeated_ranges = _find_repeated_ranges(
        segments, min_bytes, n_grams, max_bucket_stretches
    )

    packed = docs.select(doc_key, F.struct("*")).toDF("doc", "row")
    joined = join_decisions(packed, merge_spans(repeated_ranges, "doc"), "doc", "left")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    kept_bytes = remove_spans(
        docs.sparkSession, utf8_bytes(F.col("row").getField(text_column)), spans
    )
    return unpack_row(joined, {"removed_spans": spans, "kept_bytes": kept_bytes})


def _find_candidate_segments(texts: DataFrame, window: int, n_grams: int) -> DataFrame:
    """Return segments that share a bucket or are periodic. Only their text is materialized."""

    def list_buckets(values):
        for _, text_slice in iter_text_slices(values):
            segments = Stretches.of(text_slice, window, n_grams)
            entries = struct_array(
                bucket=segments.minimizer, is_periodic=segments.is_periodic
            )
            yield list_array(
                entries, np.bincount(segments.text, minlength=len(text_slice))
            )

    return_type = "array<struct<bucket: bigint, is_periodic: boolean>>"
    entries = make_arrow_udf(texts.sparkSession, list_buckets, return_type)("text")
    doc_buckets = materialize_to_parquet(texts.select("doc", entries.alias("entries")))
    doc_buckets = doc_buckets.select("doc", F.posexplode("entries")).select(
        "doc", "pos", "col.*"
    )
    candidate_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.sum(F.col("is_periodic").cast("int") + 1).alias("n_places"))
        .filter("n_places > 1")
    )
    candidates = (
        doc_buckets.join(
            materialize_lookup(candidate_buckets.select("bucket")),
            "bucket",
            "left_semi",
        )
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("wanted"))
    )
    defaults = {"start": F.lit(0).cast("bigint"), "bucket": F.lit(0).cast("bigint")}
    return _split_into_segments(
        join_decisions(texts, candidates, "doc", "inner").withColumns(defaults),
        window,
        n_grams,
    )


def _split_into_segments(texts: DataFrame, window: int, n_grams: int) -> DataFrame:
    """Split texts or existing segments, keeping only the indices in `wanted` if it is present."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                parents = batch[row_slice]
                segments = Stretches.of(text_slice, window, n_grams)
                selected = np.arange(len(segments.text))
                if "wanted" in parents.schema.names:
                    indices, offsets = flatten_lists(parents["wanted"])
                    selected = np.sort(
                        np.searchsorted(segments.text, row_indices(np.diff(offsets)))
                        + indices
                    )
                parent_idx = segments.text[selected]
                starts = segments.first[selected]
                shift = parents["start"].to_numpy() - text_slice.offsets[:-1]
                content = text_slice.excerpts(
                    starts, segments.n_windows[selected] + window - 1
                )
                yield pa.record_batch(
                    {
                        "doc": parents["doc"].take(parent_idx),
                        "start": starts + shift[parent_idx],
                        "bucket": parents["bucket"].to_numpy()[parent_idx]
                        + segments.minimizer[selected],
                        "text": content.to_arrow(),
                    }
                )

    schema = f"doc {_doc_type(texts)}, start bigint, bucket bigint, text binary"
    return materialize_to_parquet(map_batches(texts, split_batches, schema))


def _find_repeated_ranges(
    segments: DataFrame, window: int, n_grams: int, max_bucket_size: int
) -> DataFrame:
    """Return (`doc`, `start`, `end`) ranges that cover exactly the repeated windows."""
    sortable_dfs, duplicate_dfs = [], []
    while True:
        bucket_sizes = segments.groupBy("bucket").count()
        oversized = truncate_lineage(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            sortable_dfs.append(segments)
            break
        oversized = broadcast_if_small(oversized)
        sortable_dfs.append(segments.join(oversized, "bucket", "left_anti"))
        distinct, duplicate_ranges = _deduplicate_segments(
            segments.join(oversized, "bucket", "left_semi")
        )
        duplicate_dfs.append(duplicate_ranges)
        if n_grams == 1:
            break
        n_grams = max(n_grams // _NARROWING_FACTOR, 1)
        segments = _split_into_segments(distinct, window, n_grams)
    repeated_ranges = _sort_buckets(reduce(DataFrame.unionByName, sortable_dfs), window)
    return reduce(DataFrame.unionByName, duplicate_dfs, repeated_ranges)


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments and the byte ranges of all segments that have a duplicate."""
    segments = materialize_to_parquet(segments)
    first_location = F.min(F.struct("doc", "start")).alias("place")
    distinct = materialize_to_parquet(
        segments.groupBy("bucket", "text").agg(
            first_location, F.count("*").alias("count")
        )
    )
    duplicate_keys = materialize_lookup(
        distinct.filter("count > 1").select("bucket", "text")
    )
    duplicates = segments.join(duplicate_keys, ["bucket", "text"], "left_semi")
    return (
        distinct.select("place.*", "bucket", "text"),
        duplicates.select(
            "doc", "start", (F.col("start") + F.length("text")).alias("end")
        ),
    )


def _sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    def find_ranges(batches: Batches) -> Batches:
        for block in _rebatch_by_bucket(batches):
            row_idx, first_window, n_windows = find_repeated_windows(
                block["text"], window
            )
            start = block["start"].to_numpy()[row_idx] + first_window
            end = start + n_windows + window - 1
            yield pa.record_batch(
                {"doc": block["doc"].take(row_idx), "start": start, "end": end}
            )

    sorted_segments = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_segments,
        find_ranges,
        f"doc {_doc_type(segments)}, start bigint, end bigint",
    )


def find_repeated_windows(segments: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset and window count of each run of repeated windows.

    Identical segments are sorted only once, with their suffixes weighted by occurrence count.
    """
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_texts = Texts.of(encoded.dictionary)
    lengths = np.diff(unique_texts.offsets)
    occurrences = np.repeat(np.minimum(np.bincount(codes), 2).astype(np.int8), lengths)

    is_repeated = np.zeros(len(unique_texts.data), bool)
    suffixes = concat_ranges(unique_texts.offsets[:-1], lengths - window + 1)
    for sorted_suffixes, is_group_start in SuffixSorter(
        unique_texts.data, window
    ).buckets(suffixes):
        group_counts = np.add.reduceat(
            occurrences[sorted_suffixes], np.flatnonzero(is_group_start), dtype=np.int64
        )
        is_repeated[sorted_suffixes] = (group_counts > 1)[np.cumsum(is_group_start) - 1]

    run_starts, n_windows = find_runs(is_repeated)
    run_starts, n_windows = (
        run_starts[is_repeated[run_starts]],
        n_windows[is_repeated[run_starts]],
    )
    run_offsets = np.searchsorted(run_starts, unique_texts.offsets)
    runs_per_row = np.diff(run_offsets)[codes]
    row_idx = row_indices(runs_per_row)
    run_idx = concat_ranges(run_offsets[codes], runs_per_row)
    return (
        row_idx,
        run_starts[run_idx] - unique_texts.offsets[codes[row_idx]],
        n_windows[run_idx],
    )


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch bucket-sorted rows into blocks of about `BLOCK_BYTES` without splitting a bucket."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts, _ = find_runs(batch["bucket"].to_numpy())
        starts = starts[
            run_start_mask(Texts.of(batch["text"]).offsets[starts] // BLOCK_BYTES)
        ]
        yield from (batch[start:stop] for start, stop in zip(starts, starts[1:]))
        pending = [batch[starts[-1] :]]
    yield from pending


def _doc_type(df: DataFrame) -> str:
    return df.schema["doc"].dataType.simpleString()
