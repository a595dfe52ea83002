"""Cluster cities into climate zones by temperature, diurnal range and precipitation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import diurnal_range, has_valid_extremes, is_plausible
from skyledger.models.features import standardise_features
from skyledger.schema import PRECIPITATION, TEMP_MEAN
from skyledger.storage.scratch import stage

FEATURE_COLUMNS = ("avg_temp_mean", "avg_diurnal_range", "avg_daily_precipitation")


def build_climate_profiles(facts_df: DataFrame, min_days: int = 300) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each city with at least ``min_days`` days on which all inputs are plausible."""
    valid_df = facts_df.filter(
        has_valid_extremes() & is_plausible(TEMP_MEAN) & is_plausible(PRECIPITATION)
    )
    daily_values = F.col(TEMP_MEAN.name), diurnal_range(), F.col(PRECIPITATION.name)
    means = [
        F.avg(value).alias(name) for name, value in zip(FEATURE_COLUMNS, daily_values)
    ]
    profiles_df = valid_df.groupBy("city_id").agg(F.count("*").alias("days"), *means)
    return profiles_df.filter(F.col("days") >= min_days).drop("days")


def assign_zones(
    profiles_df: DataFrame, num_zones: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the cities with k-means and add their ``zone``, numbered from 1 for the coolest.

    The features are standardised first, so that none dominates because of its scale.
    """
    profiles_df = stage(profiles_df)
    features_df = profiles_df.withColumn(
        "features", array_to_vector(standardise_features(profiles_df, FEATURE_COLUMNS))
    )
    num_clusters = (
        features_df.select(*FEATURE_COLUMNS).distinct().limit(num_zones).count()
    )
    if num_clusters < 2:
        return profiles_df.withColumn("zone", F.lit(1))

    model = KMeans(
        k=num_clusters, initSteps=num_zones, maxIter=100, tol=1e-3, seed=seed
    ).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    zone_by_cluster = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return model.transform(features_df).select(
        *profiles_df.columns, zone_by_cluster[F.col("prediction")].alias("zone")
    )
