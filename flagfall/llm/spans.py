"""Helpers for spans: half-open byte ranges `[start, end)` within a text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.arrays import list_array, row_indices, struct_array
from flagfall.llm.tasks import make_arrow_udf
from flagfall.llm.texts import iter_text_slices

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def build_span_array(
    starts: np.ndarray, ends: np.ndarray, spans_per_text: np.ndarray
) -> pa.ListArray:
    """Build an Arrow array of type `SPANS_TYPE` from flat start and end offsets."""
    return list_array(struct_array(start=starts, end=ends), spans_per_text)


def merge_spans(ranges: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted `spans` array for each key."""
    distinct = ranges.groupBy(key).agg(
        F.collect_set(F.struct("start", "end")).alias("all")
    )
    sorted_bounds = distinct.select(
        key, *(F.sort_array(f"all.{n}").alias(n) for n in ("start", "end"))
    )
    # A gap occurs exactly where the number of ranges ended equals the number started.
    start, end = F.col("start"), F.col("end")
    merged_starts = F.filter(
        start, lambda pos, i: F.coalesce(F.get(end, i - 1) < pos, F.lit(True))
    )
    merged_ends = F.filter(
        end, lambda pos, i: F.coalesce(F.get(start, i + 1) > pos, F.lit(True))
    )
    return sorted_bounds.select(
        key, F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE).alias("spans")
    )


def remove_spans(spark: SparkSession, text: Column, spans: Column) -> Column:
    """Remove sorted spans from the text's UTF-8 bytes. Only texts with spans are sent to Python."""

    def strip_spans(values, span_lists):
        for row_slice, texts in iter_text_slices(values):
            flat_spans = span_lists[row_slice].flatten()
            text_start = texts.offsets[
                row_indices(
                    span_lists[row_slice].value_lengths().fill_null(0).to_numpy()
                )
            ]
            starts, ends = (
                text_start + flat_spans.field(n).to_numpy() for n in ("start", "end")
            )
            yield texts.without(starts, ends).to_arrow()

    text_bytes = text.cast("binary")
    has_spans = F.size(spans) > 0
    remaining_bytes = make_arrow_udf(spark, strip_spans, "binary")(
        F.when(has_spans, text_bytes), spans
    )
    return F.when(has_spans, remaining_bytes).otherwise(text_bytes)
