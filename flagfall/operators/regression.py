"""Regression models fitted in a single pass over the training data, regardless of its size."""

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.reshape import alias_columns
from flagfall.sources.scratch import materialize_to_parquet

# Two predictors are treated as collinear when 1 - r^2 is within rounding error of zero.
_COLLINEARITY_TOLERANCE = 1e-12

# L2 regularization shrinks each effect towards zero with the weight of about this many rows.
_PRIOR_ROWS = 20


def fit_grouped_ols(
    df: DataFrame, by: Sequence[str], y: str, x1: str, x2: str
) -> DataFrame:
    """Fit y = intercept + slope1 * x1 + slope2 * x2 per group by ordinary least squares.

    Returns `by`, `rows`, the three coefficients and `rmse`; the last four are null where the fit
    is not unique. All groups are fitted by one aggregation of means and covariances.
    """
    moments = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        ((F.min(x1) < F.max(x1)) & (F.min(x2) < F.max(x2))).alias("both_vary"),
        F.avg(F.col(y).cast("double")).alias("mean_y"),
        F.avg(x1).alias("mean_1"),
        F.avg(x2).alias("mean_2"),
        F.var_pop(y).alias("var_y"),
        F.var_pop(x1).alias("var_1"),
        F.var_pop(x2).alias("var_2"),
        F.covar_pop(x1, x2).alias("cov_12"),
        F.covar_pop(x1, y).alias("cov_1y"),
        F.covar_pop(x2, y).alias("cov_2y"),
    )
    m = moments
    determinant = m.var_1 * m.var_2 - m.cov_12 * m.cov_12
    divisor = F.when(
        m.both_vary & (determinant > _COLLINEARITY_TOLERANCE * m.var_1 * m.var_2),
        determinant,
    )
    slope1 = (m.cov_1y * m.var_2 - m.cov_2y * m.cov_12) / divisor
    slope2 = (m.cov_2y * m.var_1 - m.cov_1y * m.cov_12) / divisor
    return moments.select(
        *by,
        "rows",
        (m.mean_y - slope1 * m.mean_1 - slope2 * m.mean_2).alias("intercept"),
        slope1.alias("slope1"),
        slope2.alias("slope2"),
        F.sqrt(F.abs(m.var_y - slope1 * m.cov_1y - slope2 * m.cov_2y)).alias("rmse"),
    )


def fit_mean(df: DataFrame, factors: Sequence[Column], y: Column) -> Column:
    """Fit a linear regression of `y` on categorical factors and return the prediction expression.

    Null is treated as a regular level, and levels unseen in training have no effect. The
    expression is null if there are no training rows.
    """
    levels = _encode_levels(factors)
    cells = df.groupBy(*alias_columns(levels)).agg(
        F.avg(y).alias("label"), F.count("*").alias("_rows")
    )
    return _fit_effects(cells, levels, LinearRegression(solver="l-bfgs"))


def fit_probability(
    df: DataFrame, factors: Sequence[Column], condition: Column
) -> Column:
    """Like `fit_mean`, but fit P(`condition`) by logistic regression, ignoring null labels."""
    levels = _encode_levels(factors)
    grouped = df.groupBy(
        *alias_columns(levels), condition.cast("double").alias("label")
    )
    cells = grouped.agg(F.count("*").alias("_rows")).filter("label IS NOT NULL")
    return 1 / (
        1 + F.exp(-_fit_effects(cells, levels, LogisticRegression(family="binomial")))
    )


def _encode_levels(factors: Sequence[Column]) -> dict[str, Column]:
    """Encode factor levels as prefixed strings, because MLlib rejects null and empty levels."""
    return {
        f"_factor_{i}": F.concat_ws("=", F.lit("is"), factor.cast("string"))
        for i, factor in enumerate(factors)
    }


def _fit_effects(
    cells: DataFrame, levels: dict[str, Column], estimator: Estimator
) -> Column:
    """Fit the model and return its linear predictor: the intercept plus a row's level effects.

    Rows with the same levels are pre-aggregated into one weighted cell before reaching MLlib, so
    training cost depends on the number of cells, not rows. The solver is L-BFGS for any number of
    levels. The result uses only built-in functions, so scoring builds no feature vectors.
    """
    cells = materialize_to_parquet(cells)
    ((total_rows,),) = cells.agg(F.sum("_rows")).collect()
    if not total_rows:
        return F.lit(None).cast("double")

    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in levels] for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(levels), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        estimator.setParams(
            weightCol="_rows", regParam=_PRIOR_ROWS / total_rows, standardization=False
        ),
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(cells).stages

    linear_predictor = F.lit(model.intercept)
    coefficients = iter(model.coefficients.toArray().tolist())
    for level, level_names in zip(levels.values(), indexer.labelsArray, strict=True):
        effects_json = json.dumps({name: next(coefficients) for name in level_names})
        effect = F.try_element_at(
            F.from_json(F.lit(effects_json), "map<string,double>"), level
        )
        linear_predictor += F.coalesce(effect, F.lit(0.0))
    return linear_predictor
