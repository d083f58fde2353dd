"""Warehouse build that quarantines invalid rows where the full build would fail."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import first_matching_rule, null_as_false
from flagfall.functions.numbers import sum_money, to_money
from flagfall.operators.dedupe import mark_first
from flagfall.operators.suite import run_checks
from flagfall.plans.loading.dedupe import SURVIVOR_ORDER
from flagfall.plans.models.intermediate import with_unlisted_flag
from flagfall.plans.models.marts import (
    DIMENSION,
    FACT,
    Warehouse,
    build_fact_from_staged,
)
from flagfall.plans.models.rules import RAW_RULES
from flagfall.plans.models.staging import stage_keyed_trips, trip_id_hash, with_trip_id
from flagfall.plans.quality.trip_checks import trip_checks
from flagfall.sources.layouts import RAW_COLUMNS
from flagfall.sources.monthly import FILE_MONTH
from flagfall.sources.scratch import materialize_to_parquet
from flagfall.sources.stored import metadata_columns

QUARANTINE = "quarantined_trips"
PUBLISHED = "published"


def classify_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every raw row with its `trip_id` and the first matching `outcome`.

    The outcomes are 'null_key', 'unlisted_location', 'duplicate' (not the first of the remaining
    rows with that id), 'implausible' and 'published'.
    """
    columns = ["trip_id", *RAW_COLUMNS, FILE_MONTH, *metadata_columns(raw)]
    key_rules = {
        "null_key": RAW_RULES.null_key(),
        "unlisted_location": F.col("has_unlisted_location"),
    }
    flagged = with_unlisted_flag(with_trip_id(raw), zones, RAW_RULES).select(
        *columns, first_matching_rule(key_rules).alias("_fault")
    )

    # Rank invalid rows last so deduplication never prefers one to a valid row with the same id.
    flagged = flagged.withColumn("_is_faulty", F.col("_fault").isNotNull())
    ranked = mark_first(
        flagged, "trip_id", ["_is_faulty", *SURVIVOR_ORDER], key_hash=trip_id_hash()
    )

    money_rules = replace(RAW_RULES, total="_total")
    other_rules = {
        "duplicate": ~F.col("is_first"),
        "implausible": ~null_as_false(~money_rules.implausible()),
    }
    outcome = F.coalesce("_fault", first_matching_rule(other_rules, default=PUBLISHED))
    return ranked.withColumn(
        money_rules.total, to_money(F.col(RAW_RULES.total))
    ).select(*columns, outcome.alias("outcome"))


def publish_with_quarantine(
    warehouse: Warehouse, raw: DataFrame, zones: DataFrame
) -> DataFrame:
    """Write each raw row to the fact or quarantine table, and publish the dimension table.

    Raises `ChecksFailed` if the published fact table still fails a check. Returns trip counts and
    revenue by monthly file and outcome.
    """
    classified = materialize_to_parquet(classify_trips(raw, zones))
    is_published = F.col("outcome") == PUBLISHED
    warehouse.table(QUARANTINE).replace(classified.filter(~is_published))
    staged = stage_keyed_trips(
        classified.filter(is_published), keep=metadata_columns(raw)
    )
    fact = build_fact_from_staged(staged, zones)
    marts = {
        DIMENSION: warehouse.publish_dimension(zones),
        FACT: warehouse.publish_fact(fact),
    }

    fact_checks = [check for check in trip_checks() if check.relation == FACT]
    run_checks(warehouse.spark, marts, fact_checks).raise_if_failed()

    revenue = sum_money(to_money(F.col(RAW_RULES.total)))
    return classified.groupBy(FILE_MONTH, "outcome").agg(
        F.count("*").alias("trips"), revenue.alias("revenue")
    )
