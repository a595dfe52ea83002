"""Queries that detect faults missed by range checks, using history, neighbours and a peer provider."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import comparisons, stations
from skyledger.operators.spatial import find_proximity_groups
from skyledger.sources.tables import Tables

SAME_PLACE_METRES = 5000


def _read_provider_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, sf_dir)
    return tables["fact_daily_weather"], tables["peer_weather"]


def sparse_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the cities and measures whose historical null ratio exceeds the quality gate's threshold."""
    return stations.find_sparse_stations(Tables(spark, sf_dir)["fact_daily_weather"])


def stuck_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect sensors that reported the same value for five or more consecutive days."""
    return stations.detect_stuck_sensors(Tables(spark, sf_dir)["fact_daily_weather"])


def history_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect temperatures more than three standard deviations from the city's trailing 30-day mean."""
    return stations.detect_temporal_anomalies(
        Tables(spark, sf_dir)["fact_daily_weather"]
    )


def gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate mean temperatures across short gaps, which the source may no longer be able to backfill."""
    return stations.interpolate_gaps(Tables(spark, sf_dir)["fact_daily_weather"])


def neighbour_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect days when a city's temperature is more than five degrees from its nearest neighbours' median."""
    tables = Tables(spark, sf_dir)
    return stations.detect_spatial_outliers(
        tables["fact_daily_weather"], tables["dim_city"]
    )


def colocated_city_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group cities that are close enough, directly or transitively, to be likely duplicates of one location."""
    return find_proximity_groups(Tables(spark, sf_dir)["dim_city"], SAME_PLACE_METRES)


def provider_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the stored facts against the peer provider for each city and date."""
    return comparisons.reconcile(*_read_provider_tables(spark, sf_dir))


def provider_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the differences between the two providers per city, to distinguish systematic bias from noise."""
    return comparisons.compute_provider_bias(*_read_provider_tables(spark, sf_dir))


def date_misalignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best-fitting date shift per city and month; a non-zero shift indicates misdated values."""
    return comparisons.detect_date_misalignment(*_read_provider_tables(spark, sf_dir))


def level_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each city's history where its offset from the peer provider shifts by at least one degree."""
    return comparisons.detect_level_shifts(*_read_provider_tables(spark, sf_dir))
