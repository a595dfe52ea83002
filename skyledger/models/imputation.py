"""Imputation of missing daily mean temperatures from the daily maximum and minimum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import has_valid_extremes
from skyledger.operators.regression import fit_linear_regression
from skyledger.schema import KEY, TEMP_MAX, TEMP_MEAN, TEMP_MIN

_MIDPOINT_COEFFICIENTS = (0.0, 0.5, 0.5)


def impute_means(facts_df: DataFrame) -> DataFrame:
    """Return the rows that have valid extremes but no mean, with an ``estimated_mean``.

    One linear model is fitted across all cities. If the complete rows give no unique solution, the estimate
    falls back to the midpoint of the maximum and minimum.
    """
    temp_max, temp_min, temp_mean = (
        F.col(measure.name) for measure in (TEMP_MAX, TEMP_MIN, TEMP_MEAN)
    )
    valid_df = facts_df.filter(has_valid_extremes())
    fit = fit_linear_regression(
        valid_df.filter(temp_mean.between(temp_min, temp_max)),
        [],
        temp_mean,
        (temp_max, temp_min),
    ).first()
    intercept, max_coef, min_coef = (
        fit.model if fit.is_unique else _MIDPOINT_COEFFICIENTS
    )
    estimate = temp_max * max_coef + temp_min * min_coef + intercept
    return valid_df.filter(temp_mean.isNull() | F.isnan(temp_mean)).select(
        *KEY, temp_max, temp_min, estimate.alias("estimated_mean")
    )
