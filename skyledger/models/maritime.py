"""Classify cities as maritime or continental by their weather: coastal cities have narrower temperature ranges.

The model is linear discriminant analysis (LDA). It needs only per-class sums and sums of products, so a single
aggregation trains the models for all cross-validation folds, regardless of the number of cities.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    diurnal_range,
    has_valid_extremes,
    plausible_or_null,
)
from skyledger.functions.numbers import finite_or_null
from skyledger.models.features import standardise_features
from skyledger.schema import PRECIPITATION, TEMP_MEAN, WINDSPEED
from skyledger.storage.scratch import stage

MARITIME_MAX_DISTANCE_KM = 50.0
# Added to the diagonal of the covariance matrix to regularise the fit when there are few labels.
L2_PENALTY = 0.05


def build_weather_features(facts_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Return one feature row per city with at least ``min_days`` facts. A feature with no valid values is null."""
    daily_range = F.when(has_valid_extremes(), diurnal_range())
    features_df = facts_df.groupBy("city_id").agg(
        F.count("*").alias("days"),
        F.avg(F.log1p(daily_range)).alias("daily_swing"),
        F.stddev_pop(plausible_or_null(TEMP_MEAN)).alias("seasonal_swing"),
        F.avg(plausible_or_null(TEMP_MEAN)).alias("temperature"),
        F.avg(plausible_or_null(WINDSPEED)).alias("wind"),
        F.avg(F.signum(plausible_or_null(PRECIPITATION))).alias("wet_days"),
    )
    return features_df.filter(F.col("days") >= min_days).drop("days")


def _fit_linear_discriminant(moments: Sequence[Row], num_features: int) -> list[float]:
    """Return the log-odds feature weights followed by the intercept, or all zeros if either class is missing."""
    rows_by_class = [
        [row for row in moments if row.maritime is label] for label in (False, True)
    ]
    if not all(rows_by_class):
        return [0.0] * (num_features + 1)
    class_sizes = [sum(row.cities for row in rows) for rows in rows_by_class]
    means = [
        np.sum([row.sums for row in rows], axis=0) / size
        for rows, size in zip(rows_by_class, class_sizes)
    ]
    between_class_scatter = sum(
        size * np.outer(mean, mean) for size, mean in zip(class_sizes, means)
    )
    gram_matrix = np.sum([row.products for row in moments], axis=0).reshape(
        num_features, num_features
    )
    covariance = (gram_matrix - between_class_scatter) / sum(
        class_sizes
    ) + L2_PENALTY * np.eye(num_features)
    weights = np.linalg.solve(covariance, means[1] - means[0])
    intercept = (
        np.log(class_sizes[1] / class_sizes[0]) - weights @ (means[0] + means[1]) / 2
    )
    return [*weights.tolist(), float(intercept)]


def classify_maritime(
    features_df: DataFrame, sites_df: DataFrame, num_folds: int = 10
) -> DataFrame:
    """Return each city's ``maritime`` label (null if its site is unknown) and predicted ``probability``.

    Predictions are out-of-fold: cities are hashed into folds by id, and each fold is scored by a model trained
    on the others, so a city's own label never leaks into its probability.
    """
    features_df = stage(features_df)
    feature_cols = [name for name in features_df.columns if name != "city_id"]
    labels_df = sites_df.select(
        "city_id",
        (finite_or_null("coast_km") <= MARITIME_MAX_DISTANCE_KM).alias("maritime"),
    )
    fold = F.pmod(F.hash("city_id"), F.lit(num_folds)).alias("fold")
    cities_df = features_df.select(
        "city_id", fold, standardise_features(features_df, feature_cols).alias("x")
    )
    cities_df = cities_df.join(labels_df, "city_id", "left")

    terms = [f"x[{index}]" for index in range(len(feature_cols))]
    moments = (
        cities_df.dropna(subset="maritime")
        .groupBy("fold", "maritime")
        .agg(
            F.count("*").alias("cities"),
            F.array(*(F.expr(f"sum({term})") for term in terms)).alias("sums"),
            F.array(
                *(F.expr(f"sum({left} * {right})") for left in terms for right in terms)
            ).alias("products"),
        )
        .collect()
    )
    models = [
        _fit_linear_discriminant(
            [row for row in moments if row.fold != test_fold], len(feature_cols)
        )
        for test_fold in range(num_folds)
    ]

    log_odds = " + ".join(
        [
            *(f"w[{index}] * {term}" for index, term in enumerate(terms)),
            f"w[{len(terms)}]",
        ]
    )
    with_weights_df = cities_df.withColumn("w", F.lit(models)[F.col("fold")])
    return with_weights_df.selectExpr(
        "city_id", "maritime", f"1 / (1 + exp(-({log_odds}))) AS probability"
    )
