"""Registry of the models and their upstream dependencies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import all_of
from flagfall.operators.suite import SharedScan
from flagfall.plans.models.intermediate import (
    ZONE_ROLES,
    plausible_trips,
    with_metrics,
    with_plausible_flag,
    with_zones,
)
from flagfall.plans.models.marts import DIMENSION, FACT
from flagfall.plans.models.staging import stage_trips, stage_zones
from flagfall.sources.stored import metadata_columns

RAW_TRIPS = "raw_trips"
ZONE_LOOKUP = "zone_lookup"
STAGED_TRIPS = "stg_yellow_trips"
STAGED_ZONES = "stg_taxi_zones"
PLAUSIBLE_TRIPS = "int_yellow_trips"
ENRICHED_TRIPS = "int_yellow_trips_zone_enriched"
TRIPS_WITH_METRICS = "int_yellow_trips_derived_metrics"


@dataclass(frozen=True)
class Model:
    """A named relation. Without a `transform`, it passes its single input through unchanged."""

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame] | None = None

    def derive(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Lazily build the model's DataFrame from its input relations."""
        inputs = [relations[name] for name in self.inputs]
        return self.transform(*inputs) if self.transform else inputs[0]


STAGING = (
    Model(
        STAGED_TRIPS,
        (RAW_TRIPS,),
        lambda df: stage_trips(df, keep=metadata_columns(df)),
    ),
    Model(STAGED_ZONES, (ZONE_LOOKUP,), stage_zones),
)
INTERMEDIATE = (
    Model(PLAUSIBLE_TRIPS, (STAGED_TRIPS,), plausible_trips),
    Model(ENRICHED_TRIPS, (PLAUSIBLE_TRIPS, STAGED_ZONES), with_zones),
    Model(TRIPS_WITH_METRICS, (ENRICHED_TRIPS,), with_metrics),
)
MARTS = (
    Model(FACT, (TRIPS_WITH_METRICS,)),
    Model(DIMENSION, (STAGED_ZONES,)),
)
MODELS = {model.name: model for model in (*STAGING, *INTERMEDIATE, *MARTS)}


def upstream(name: str) -> set[str]:
    """Return the direct and transitive dependencies of the named relation."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


def derive_models(raw_trips: DataFrame, zone_lookup: DataFrame) -> dict[str, DataFrame]:
    """Return both sources and all seven models, keyed by name. Nothing is materialized."""
    relations = {RAW_TRIPS: raw_trips, ZONE_LOOKUP: zone_lookup}
    for name, model in MODELS.items():
        relations[name] = model.derive(relations)
    return relations


def shared_scans(relations: Mapping[str, DataFrame]) -> list[SharedScan]:
    """Combine the four trip views into one DataFrame, so that their checks share a single scan.

    The plausibility filter becomes a flag column. Duplicate zone keys fan out trips in the joins,
    as they do in the enriched views, so the pre-join views count only the rows that matched each
    zone's first occurrence.
    """
    if TRIPS_WITH_METRICS not in relations:
        return []
    occurrence = (
        F.row_number().over(Window.partitionBy("location_id").orderBy("location_id"))
        - 1
    )
    scan_relations = {
        PLAUSIBLE_TRIPS: with_plausible_flag(relations[STAGED_TRIPS]),
        STAGED_ZONES: relations[STAGED_ZONES].withColumn("listing", occurrence),
    }
    for name in (ENRICHED_TRIPS, TRIPS_WITH_METRICS):
        scan_relations[name] = MODELS[name].derive(scan_relations)
    is_first_match = all_of(F.zeroifnull(f"{role}_listing") == 0 for role in ZONE_ROLES)
    is_plausible = F.col("is_plausible")
    conditions = {
        STAGED_TRIPS: is_first_match,
        PLAUSIBLE_TRIPS: is_first_match & is_plausible,
        ENRICHED_TRIPS: is_plausible,
        TRIPS_WITH_METRICS: is_plausible,
    }
    return [SharedScan(scan_relations[TRIPS_WITH_METRICS], conditions)]
