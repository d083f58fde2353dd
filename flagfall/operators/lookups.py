"""Lookup-table models, fitted with one aggregation and applied with joins.

Each cell (a combination of grouping values) is keyed by a 64-bit fingerprint, so one narrow table
serves all of a model's groupings and is broadcast once if its measured size is small enough.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.quantiles import values_at_positions
from flagfall.operators.reshape import stack_rows
from flagfall.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class MedianModel:
    """Predicts the median of a row's most granular group that has enough training rows."""

    cells: Mapping[str, Column]
    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, y: Column, groupings: Sequence[Sequence[str]], min_rows: int
    ) -> "MedianModel":
        """Fit medians for `groupings`, most granular first, with the global median as fallback."""
        cell_keys = {
            f"_median_{i}": _cell_key(str(i), grouping)
            for i, grouping in enumerate([*groupings, ()])
        }
        min_counts = [*[min_rows] * len(groupings), 1]
        projections = [
            {"cell": cell_key, "needed": F.lit(min_count), "y": y}
            for cell_key, min_count in zip(cell_keys.values(), min_counts)
        ]
        median_position = {"value": lambda n: F.floor(n / 2)}
        medians = values_at_positions(
            stack_rows(df, *projections),
            ["cell", "needed"],
            "y",
            median_position,
            repetitive=True,
        )
        lookup = medians.filter(F.col("n_values") >= F.col("needed")).select(
            "cell", "value"
        )
        return cls(cell_keys, materialize_to_parquet(lookup))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. It is null if there was no training data."""
        joined = _join_cell_values(df, self.table, self.cells)
        return joined.select(*df.columns, F.coalesce(*self.cells).alias(output_col))


@dataclass(frozen=True)
class AnomalyFeature:
    """A low-cardinality column to score for anomalies, conditioned on the `context` columns."""

    value: str
    context: Sequence[str] = ()


@dataclass(frozen=True)
class RarityModel:
    """Histogram-based outlier scores (Goldstein and Dengel, 2012), one histogram per context.

    A feature's score is the log ratio of the most frequent value's count to the count of the row's
    own value, both within the row's context.
    """

    aspects: Mapping[str, AnomalyFeature]
    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, AnomalyFeature]
    ) -> "RarityModel":
        """Count each feature's values per context in a single scan."""
        projections = [
            {"context": _cell_key(name, features[name].context), "cell": cell_key}
            for name, cell_key in _feature_cell_keys(features).items()
        ]
        counts = stack_rows(df, *projections).groupBy("context", "cell").count()
        max_count = F.max("count").over(Window.partitionBy("context"))
        lookup = counts.select("cell", F.log(max_count / F.col("count")).alias("value"))
        return cls(features, materialize_to_parquet(lookup))

    def surprises(self, df: DataFrame) -> DataFrame:
        """Add an outlier score column named after each feature; null if unseen in training."""
        return _join_cell_values(df, self.table, _feature_cell_keys(self.aspects))


def _cell_key(grouping_id: str, columns: Sequence[str]) -> Column:
    return fingerprint(F.lit(grouping_id), *map(F.col, columns))


def _feature_cell_keys(features: Mapping[str, AnomalyFeature]) -> dict[str, Column]:
    return {
        name: _cell_key(name, [*feature.context, feature.value])
        for name, feature in features.items()
    }


def _join_cell_values(
    df: DataFrame, lookup: DataFrame, cell_keys: Mapping[str, Column]
) -> DataFrame:
    lookup = broadcast_if_small(lookup)
    for name, cell_key in cell_keys.items():
        df = df.join(
            lookup.toDF("_cell", name), cell_key == F.col("_cell"), "left"
        ).drop("_cell")
    return df
