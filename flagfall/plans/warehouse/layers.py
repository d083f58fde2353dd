"""Catalog registration of the models, one database per layer, so any session can query them."""

from pyspark.sql import DataFrame

from flagfall.plans.models.lineage import (
    INTERMEDIATE,
    MARTS,
    RAW_TRIPS,
    STAGING,
    ZONE_LOOKUP,
)
from flagfall.plans.models.marts import DIMENSION, FACT, Warehouse
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.views import create_view, transform_to_sql

LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "marts": MARTS}


def publish_layers(
    warehouse: Warehouse, source_glob: str, lookup: DataFrame, prefix: str = ""
) -> None:
    """Register each model as `<prefix><layer>.<model>` for the lifetime of the catalog.

    Staging and intermediate models are non-materialized views over the files that match
    `source_glob` at query time. The files may have different columns, but shared columns must have
    the same type. The marts' catalog entries reflect all subsequent writes to the stored marts.
    """
    spark = warehouse.spark
    absolute_glob = FileSystem(warehouse.spark).absolute(source_glob)
    table_refs = {
        RAW_TRIPS: f"parquet.`{absolute_glob}` WITH (mergeSchema = true)",
        ZONE_LOOKUP: f"{prefix}staging.{ZONE_LOOKUP}",
    }
    warehouse.table(ZONE_LOOKUP).replace(lookup)
    warehouse.table(ZONE_LOOKUP).publish_as(table_refs[ZONE_LOOKUP])
    for layer, models in LAYERS.items():
        for model in models:
            table_refs[model.name] = qualified_name = f"{prefix}{layer}.{model.name}"
            if model.name in (FACT, DIMENSION):
                warehouse.table(model.name).publish_as(qualified_name)
            else:
                inputs = (table_refs[input_name] for input_name in model.inputs)
                create_view(
                    spark,
                    qualified_name,
                    transform_to_sql(spark, model.transform, *inputs),
                )
