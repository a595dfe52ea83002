"""Ordinary least squares regression with two predictors, fitted for all groups in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import has_multiple_values

# Predictors whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_linear_regression(
    df: DataFrame,
    group_cols: Sequence[str],
    target: Column,
    predictors: tuple[Column, Column],
) -> DataFrame:
    """Fit ``target = a + b * x + c * y`` per group. The target and both predictors must be non-null.

    Returns ``samples``, a ``model`` struct of a, b and c, its ``rmse`` and ``is_unique``. If there is no unique
    solution, ``is_unique`` is false and the model predicts the target's mean.
    """
    samples_df = df.select(
        *group_cols,
        predictors[0].alias("x"),
        predictors[1].alias("y"),
        target.alias("t"),
    )
    moments_df = samples_df.groupBy(*group_cols).agg(
        F.count("*").alias("samples"),
        (has_multiple_values("x") & has_multiple_values("y")).alias("both_vary"),
        *(F.avg(name).alias(f"mean_{name}") for name in "xyt"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("xx", "xy", "yy", "xt", "yt", "tt")
        ),
    )
    determinant = "(xx * yy - xy * xy)"
    slopes_df = moments_df.withColumn(
        "is_unique",
        F.expr(
            f"(both_vary AND {determinant} > {_COLLINEARITY_TOLERANCE}D * xx * yy) IS TRUE"
        ),
    ).selectExpr(
        "*",
        f"if(is_unique, (xt * yy - yt * xy) / {determinant}, 0) AS b",
        f"if(is_unique, (yt * xx - xt * xy) / {determinant}, 0) AS c",
    )
    return slopes_df.selectExpr(
        *group_cols,
        "samples",
        "struct(mean_t - b * mean_x - c * mean_y AS a, b, c) AS model",
        "sqrt(greatest(tt - b * xt - c * yt, 0)) AS rmse",
        "is_unique",
    )


def predict(model: Column, predictors: tuple[Column, Column]) -> Column:
    """Return the prediction of a ``fit_linear_regression`` model for the given predictors."""
    return model["a"] + model["b"] * predictors[0] + model["c"] * predictors[1]
