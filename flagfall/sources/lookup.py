"""Reader for the zone lookup table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.csv import read_typed_csv
from flagfall.sources.layouts import ZONE_LOOKUP_TYPES, as_ddl


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup with its declared schema.

    Columns in a `.csv` file are matched by position. Any other path is read as Parquet.
    """
    if path.lower().endswith(".csv"):
        return read_typed_csv(spark, path, ZONE_LOOKUP_TYPES)
    return spark.read.schema(as_ddl(ZONE_LOOKUP_TYPES)).parquet(path)
