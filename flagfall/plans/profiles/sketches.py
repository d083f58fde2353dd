"""Low-cost profiles that shuffle only small aggregates, for when exact profiling is too slow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.functions.numbers import is_finite
from flagfall.functions.wallclock import month_label
from flagfall.operators.merging import upsert
from flagfall.operators.reshape import conform_schema, alias_columns, stack_rows
from flagfall.plans.models.rules import RAW_RULES
from flagfall.plans.profiles.source import raw_duration_minutes
from flagfall.sources.layouts import NATURAL_KEY, RAW_TRIP_TYPES
from flagfall.sources.monthly import FILE_MONTH
from flagfall.sources.scratch import truncate_lineage
from flagfall.sources.stored import StoredTable

_RAW_ROUTE_KEY = (RAW_RULES.origin, RAW_RULES.destination)
PERCENTILES = (1, 25, 50, 75, 99)
HEAVY_ROUTE_SHARE = 0.002

# 2^14 HLL registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def add_grain_summaries(summaries: StoredTable, raw: DataFrame) -> None:
    """Upsert each monthly file's row count and HLL sketches of its natural keys and routes.

    Summaries for the months in `raw` are replaced; other months are left unchanged.
    """
    sketches = {
        name: F.hll_sketch_agg(fingerprint(*map(F.col, columns)), _SKETCH_BITS)
        for name, columns in {
            "natural_keys": NATURAL_KEY,
            "routes": _RAW_ROUTE_KEY,
        }.items()
    }
    by_file = conform_schema(raw, RAW_TRIP_TYPES).groupBy(FILE_MONTH)
    upsert(
        summaries,
        by_file.agg(F.count("*").alias("rows"), *alias_columns(sketches)),
        [FILE_MONTH],
    )


def estimate_grain(summaries: DataFrame) -> DataFrame:
    """Merge summaries into row counts and approximate distinct key and route counts.

    Returns one row per month, plus an 'all' row.
    """
    aggregates = [F.zeroifnull(F.sum("rows")).alias("total_rows")]
    for name in ("natural_keys", "routes"):
        aggregates.append(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        )
    monthly_totals = summaries.groupBy(
        month_label(F.col(FILE_MONTH)).alias("scope")
    ).agg(*aggregates)
    return monthly_totals.union(summaries.agg(F.lit("all"), *aggregates))


def estimate_quantiles(raw: DataFrame) -> DataFrame:
    """Compute approximate percentiles of fare, total, distance and duration per monthly file."""
    measures = {
        name: F.col(name)
        for name in ("fare_amount", RAW_RULES.total, RAW_RULES.distance)
    }
    measures["minutes"] = raw_duration_minutes().cast("double")
    projections = [
        {"measure": F.lit(name), "value": value} for name, value in measures.items()
    ]
    fractions = [pct / 100 for pct in PERCENTILES]
    return (
        stack_rows(raw, *projections, keep=[FILE_MONTH])
        .filter(is_finite(F.col("value")))
        .groupBy(FILE_MONTH, "measure")
        .agg(
            F.lit(list(PERCENTILES)).alias("pct"),
            F.count("*").alias("n_values"),
            F.percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            FILE_MONTH, "measure", "n_values", F.inline(F.arrays_zip("pct", "estimate"))
        )
        .select(FILE_MONTH, "measure", "pct", "n_values", "estimate")
    )


def heavy_routes(raw: DataFrame, share: float = HEAVY_ROUTE_SHARE) -> DataFrame:
    """Return routes with at least `share` of the trips, which would skew a shuffle by route.

    Route cardinality is far below the trip count, so map-side aggregation is as cheap as a
    sketch and gives exact counts.
    """
    trips_with_route = raw.dropna(subset=_RAW_ROUTE_KEY)
    routes = truncate_lineage(
        trips_with_route.groupBy(*_RAW_ROUTE_KEY).agg(
            F.count("*").alias("approx_trips")
        )
    )
    with_total = routes.withColumn(
        "total_trips", routes.agg(F.sum("approx_trips")).scalar()
    )
    return with_total.filter(F.col("approx_trips") / F.col("total_trips") >= share)
