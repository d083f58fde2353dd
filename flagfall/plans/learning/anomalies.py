"""Anomaly scoring and ranking of trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import log_bucket, round_to_hundredths
from flagfall.operators.joins import join_lookup
from flagfall.operators.lookups import AnomalyFeature, RarityModel
from flagfall.operators.reshape import alias_columns
from flagfall.plans.models.marts import ROUTE_KEY
from flagfall.sources.scratch import truncate_lineage, materialize_to_parquet

# Anomaly features: the column to score, and the columns that define its peer group.
ASPECTS = {
    "route": AnomalyFeature("dropoff_borough", ["pickup_location_id"]),
    "time": AnomalyFeature("part_of_day", ["pickup_location_id"]),
    "distance": AnomalyFeature("distance_band", ROUTE_KEY),
    "speed": AnomalyFeature("speed_band", ["pickup_borough"]),
    "fare": AnomalyFeature("fare_band", ["rate_code_id", "distance_band"]),
    "tip": AnomalyFeature("tip_band", ["payment_type_id"]),
    "surcharges": AnomalyFeature(
        "surcharge_band", ["pickup_borough", "dropoff_borough"]
    ),
}

_CATEGORICAL_COLUMNS = (
    "pickup_borough",
    "dropoff_borough",
    "rate_code_id",
    "payment_type_id",
)
_OUTPUT_COLUMNS = (
    "trip_id",
    *ROUTE_KEY,
    "pickup_datetime",
    "trip_distance_miles",
    "trip_duration_minutes",
    "fare_amount",
    "total_amount",
)


def score_anomalies(fact: DataFrame) -> DataFrame:
    """Return every trip with its `anomaly_score`, `oddest_aspect` and `anomaly_rank`.

    The score sums each feature's surprisal within its peer group. `oddest_aspect` is the
    highest-scoring feature, or null if all features have the minimum score of 0. Rank 1 is the most
    anomalous, and ties share a rank.
    """
    trips = materialize_to_parquet(
        fact.select(
            *_OUTPUT_COLUMNS, *_CATEGORICAL_COLUMNS, *alias_columns(_measure_buckets())
        )
    )
    feature_scores = RarityModel.fit(trips, ASPECTS).surprises(trips)

    score = round_to_hundredths(sum(map(F.col, ASPECTS)))
    max_feature_score = F.greatest(*ASPECTS)
    top_index = F.array_position(F.array(*ASPECTS), max_feature_score).cast("int")
    top_feature = F.when(
        max_feature_score > 0, F.element_at(F.lit(list(ASPECTS)), top_index)
    )
    scored = feature_scores.select(
        *_OUTPUT_COLUMNS,
        score.alias("anomaly_score"),
        top_feature.alias("oddest_aspect")
    )

    # Scores have two decimal places and grow logarithmically with the trip count, so the
    # unpartitioned window only sorts a few thousand distinct values.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
    rank = (cumulative_count - F.col("count") + 1).alias("anomaly_rank")
    ranks = scored.groupBy("anomaly_score").count().select("anomaly_score", rank)
    return join_lookup(scored, truncate_lineage(ranks), ["anomaly_score"])


def _measure_buckets() -> dict[str, Column]:
    """Return expressions that bucket the measures, mostly on a log2 scale."""
    fare = F.col("fare_amount").cast("double")
    total = F.col("total_amount").cast("double")
    tip = F.coalesce(F.col("tip_amount").cast("double"), F.lit(0.0))
    return {
        "part_of_day": F.floor(F.hour("pickup_datetime") / 3),
        "distance_band": log_bucket(F.col("trip_distance_miles"), 1),
        "speed_band": log_bucket(F.col("average_speed_mph"), 1),
        "fare_band": _dollar_bucket(fare),
        "tip_band": log_bucket(F.col("tip_percentage"), 1),
        "surcharge_band": _dollar_bucket(total - fare - tip),
    }


def _dollar_bucket(amount: Column) -> Column:
    return F.signum(amount) * F.floor(F.log2(F.abs(amount) + 1))
