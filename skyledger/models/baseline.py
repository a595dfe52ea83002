"""Per-city seasonal temperature baselines, and the prediction intervals and short-term forecast built on them."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.coverage import get_date_range
from skyledger.operators.regression import fit_linear_regression, predict
from skyledger.schema import KEY
from skyledger.settings import ARCHIVE_LAG_DAYS
from skyledger.storage.scratch import stage

MIN_TRAINING_DAYS = 365
HOLDOUT_DAYS = 90
RECENT_DAYS = 30

# For normally distributed errors, 95% lie within this many mean absolute errors.
_ERRORS_PER_HALF_WIDTH = 1.96 * math.sqrt(math.pi / 2)
# Readings have one decimal place, so an interval's half-width is never below that resolution.
_MIN_HALF_WIDTH = 0.1


def seasonal_terms() -> tuple[Column, Column]:
    """Return the annual Fourier terms (cosine and sine) of ``observed_date``."""
    angle = F.unix_date("observed_date") * (2 * math.pi / 365.25)
    return F.cos(angle), F.sin(angle)


def _predict_seasonal_value() -> Column:
    return predict(F.col("cycle"), seasonal_terms())


def fit_seasonal_cycles(
    values_df: DataFrame, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Fit an annual sinusoid to ``value`` by least squares for each city with at least ``min_days`` values.

    Returns the coefficients as ``cycle``, along with the ``rmse`` and the number of training ``days``.
    """
    fitted_df = fit_linear_regression(
        values_df, ["city_id"], F.col("value"), seasonal_terms()
    )
    return fitted_df.filter(F.col("samples") >= min_days).selectExpr(
        "city_id", "samples AS days", "model AS cycle", "rmse"
    )


def summarize_seasonal_cycles(cycles_df: DataFrame) -> DataFrame:
    amplitude = F.hypot("cycle.b", "cycle.c").alias("amplitude")
    return cycles_df.select(
        "city_id", "days", F.col("cycle.a").alias("annual_mean"), amplitude, "rmse"
    )


def get_holdout_start(facts_df: DataFrame) -> date:
    """Return the first of the latest ``HOLDOUT_DAYS`` days, which are used for evaluation and never for training."""
    latest_date = get_date_range(facts_df)[1] or date.max
    return latest_date - timedelta(days=HOLDOUT_DAYS - 1)


def fit_prediction_intervals(values_df: DataFrame) -> DataFrame:
    """Fit each city's seasonal ``cycle``, then a second sinusoid, ``scatter``, to its absolute residuals."""
    with_cycles_df = values_df.join(fit_seasonal_cycles(values_df), "city_id")
    fitted_df = fit_linear_regression(
        with_cycles_df,
        ["city_id", "cycle"],
        F.abs(F.col("value") - _predict_seasonal_value()),
        seasonal_terms(),
    )
    return fitted_df.select("city_id", "cycle", F.col("model").alias("scatter"))


def apply_prediction_intervals(
    values_df: DataFrame, interval_models_df: DataFrame
) -> DataFrame:
    """Add the 95% prediction interval to each value of a modelled city, and flag the values outside it."""
    # The fitted sinusoid can drop to zero or below, so floor it at half its annual mean.
    seasonal_mae = F.greatest(
        predict(F.col("scatter"), seasonal_terms()), F.col("scatter.a") / 2
    )
    half_width = F.greatest(
        seasonal_mae * _ERRORS_PER_HALF_WIDTH, F.lit(_MIN_HALF_WIDTH)
    )
    return (
        values_df.join(interval_models_df, "city_id")
        .select(
            *KEY,
            "value",
            (_predict_seasonal_value() - half_width).alias("low"),
            (_predict_seasonal_value() + half_width).alias("high")
        )
        .withColumn("flagged", F.expr("value NOT BETWEEN low AND high"))
    )


def _with_lag_features(
    values_df: DataFrame, cycles_df: DataFrame, lag_days: int
) -> DataFrame:
    """Add the value, residual and rolling mean residual as of ``lag_days`` earlier; drop rows without that value."""
    city_window = Window.partitionBy("city_id").orderBy("day")
    lag_window = city_window.rangeBetween(-lag_days, -lag_days)
    rolling_window = city_window.rangeBetween(-lag_days - RECENT_DAYS + 1, -lag_days)
    return (
        values_df.join(cycles_df, "city_id")
        .select(
            *KEY,
            "value",
            F.unix_date("observed_date").alias("day"),
            _predict_seasonal_value().alias("expected")
        )
        .withColumn("departure", F.col("value") - F.col("expected"))
        .select(
            "*",
            F.max("value").over(lag_window).alias("last_settled"),
            F.max("departure").over(lag_window).alias("last_departure"),
            F.avg("departure").over(rolling_window).alias("recent_departure"),
        )
        .filter("last_settled IS NOT NULL")
    )


def backtest_forecast(values_df: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast each day from ``holdout_start`` onwards using only values at least ``ARCHIVE_LAG_DAYS`` older.

    The forecast is the city's seasonal baseline plus a weighted sum of the lagged residual and its rolling
    mean over ``RECENT_DAYS`` days. The two coefficients are fitted across all cities. To avoid leakage,
    training excludes values that were not yet final on ``holdout_start``.
    """
    lag_days = ARCHIVE_LAG_DAYS.of(values_df.sparkSession)
    observed_date = F.col("observed_date")
    training_cutoff = holdout_start - timedelta(days=lag_days)
    training_df = values_df.filter(observed_date <= training_cutoff)
    cycles_df = stage(fit_seasonal_cycles(training_df, MIN_TRAINING_DAYS - lag_days))
    lag_features = F.col("last_departure"), F.col("recent_departure")
    model_df = fit_linear_regression(
        _with_lag_features(training_df, cycles_df, lag_days),
        [],
        F.col("departure"),
        lag_features,
    )

    day_counts_df = (
        values_df.filter(observed_date < holdout_start).groupBy("city_id").count()
    )
    eligible_cities_df = day_counts_df.filter(F.col("count") >= MIN_TRAINING_DAYS)
    recent_df = values_df.filter(
        observed_date > training_cutoff - timedelta(days=RECENT_DAYS)
    )
    predicted = F.col("expected") + F.zeroifnull(predict(F.col("shares"), lag_features))
    return (
        _with_lag_features(
            recent_df,
            cycles_df.join(eligible_cities_df, "city_id", "left_semi"),
            lag_days,
        )
        .filter(observed_date >= holdout_start)
        .withColumn("shares", stage(model_df).select("model").scalar())
        .select(
            *KEY,
            F.col("value").alias("actual"),
            "last_settled",
            predicted.alias("predicted")
        )
    )
