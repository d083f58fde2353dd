"""Streaming sinks with exactly-once semantics across restarts.

With a `trigger_interval`, such as '1 minute', a query runs until it is stopped. Without one, it
processes the available data and then terminates, which suits scheduled runs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagfall.operators.merging import upsert
from flagfall.sizing import with_settings
from flagfall.sources.stored import StoredTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_PARTITIONS = 8


def append_to_table(
    stream_df: DataFrame,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Transform each micro-batch and append it to a table, unless it was already committed."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(transform(batch_df), batch_id)

    return _start_query(
        stream_df.writeStream.foreachBatch(append_batch), table.path, trigger_interval
    )


def merge_into_table(
    stream_df: DataFrame,
    table: StoredTable,
    merge_batch: Callable[[StoredTable, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Merge each micro-batch's new or updated rows into a table.

    Spark may replay the last batch after a restart, so `merge_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update")
    return _start_query(
        writer.foreachBatch(lambda df, _: merge_batch(table, df)),
        table.path,
        trigger_interval,
    )


def store_aggregate(
    agg_df: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Maintain a streaming aggregate in a table by upserting the rows each micro-batch updates."""
    return merge_into_table(
        _cap_shuffle_partitions(agg_df),
        table,
        partial(upsert, key=key),
        trigger_interval,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def _cap_shuffle_partitions(stream_df: DataFrame) -> DataFrame:
    """Return the stream in a copy of its session, with shuffle partitions capped at the core count.

    The cap is never below `_MIN_PARTITIONS`. State partitions are never coalesced, and each writes
    files in every micro-batch. With the high partition count that suits batch jobs, that overhead
    would dominate each micro-batch's runtime.
    """
    spark = stream_df.sparkSession
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_PARTITIONS)
    return with_settings(
        stream_df,
        {
            _SHUFFLE_PARTITIONS_KEY: min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions
            )
        },
    )
