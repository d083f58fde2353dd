"""Streaming jobs that output one row per trip."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.merging import insert_new, upsert_latest
from flagfall.operators.reshape import union_by_name
from flagfall.plans.loading.settling import without_superseded
from flagfall.plans.models.marts import Warehouse, build_trip_fact
from flagfall.plans.models.rules import RAW_RULES
from flagfall.plans.models.staging import stage_trips, with_trip_id
from flagfall.sizing import with_small_tasks
from flagfall.sources.layouts import DELIVERY_ORDER, NATURAL_KEY
from flagfall.sources.monthly import FILE_NAME
from flagfall.sources.scratch import truncate_lineage
from flagfall.sources.stored import StoredTable, by_day_of
from flagfall.streaming.sinks import append_to_table, merge_into_table

DISTINCT_TRIPS = "distinct_trips"
LATEST_RECORDS = "latest_records"


def ingest_fact(
    trips: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each new file to the fact table exactly once, without streaming state or a shuffle.

    Files already ingested by a batch build or load are skipped. Each micro-batch looks up its zones
    in the stored dimension, which is initialized from `zones` if it does not exist yet.
    """
    fact = warehouse.fact
    warehouse.current_zones(zones)

    def build_new_rows(batch_df: DataFrame) -> DataFrame:
        df = build_trip_fact(batch_df, warehouse.dimension.read(), keep=[FILE_NAME])
        if fact.exists():
            existing_df = fact.read(fact.partitions_of(df), hidden=True)
            loaded_files = (
                existing_df.filter(F.isnull("_is_streamed"))
                .select(FILE_NAME)
                .distinct()
            )
            df = without_superseded(warehouse, df, existing_df)
            df = df.join(
                broadcast_if_small(truncate_lineage(loaded_files)),
                FILE_NAME,
                "left_anti",
            )
        return df.withColumn("_is_streamed", F.lit(True))

    return append_to_table(trips, fact, build_new_rows, trigger_interval)


def store_distinct_trips(
    trips: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate both streams by natural key and store each key with its trip ID.

    Duplicates can arrive arbitrarily late, so `dropDuplicates` would hold every key ever seen in
    its state store, and would send all copies of a key to one task. Instead, each micro-batch is
    deduplicated and checked against the existing keys for the same pickup dates.
    """

    def add_trip_id(keys_df: DataFrame) -> DataFrame:
        return with_trip_id(keys_df).select(*NATURAL_KEY, "trip_id")

    def merge_batch(table: StoredTable, batch_df: DataFrame) -> None:
        insert_new(table, batch_df.distinct(), NATURAL_KEY, add_trip_id)

    combined_df = union_by_name([df.select(*NATURAL_KEY) for df in (trips, deliveries)])
    table = warehouse.table(DISTINCT_TRIPS, by_day_of(RAW_RULES.pickup))
    return merge_into_table(
        with_small_tasks(combined_df), table, merge_batch, trigger_interval
    )


def upsert_latest_records(
    deliveries: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest staged record for each redelivered trip, regardless of arrival order."""
    # If one timestamp is null, the trip ID determines the other's value but not whether it is the
    # pickup or the dropoff, so partition by whichever is non-null.
    table = warehouse.table(
        LATEST_RECORDS, by_day_of("pickup_datetime", "dropoff_datetime")
    )
    staged_df = stage_trips(deliveries, keep=["delivery_id", "received_at"])
    merge_batch = partial(upsert_latest, key=["trip_id"], version=DELIVERY_ORDER)
    return merge_into_table(staged_df, table, merge_batch, trigger_interval)
