"""Climate queries: normals, heat spells, indices and trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import climate
from skyledger.analytics.stations import select_mean_temperatures
from skyledger.models import baseline, imputation, maritime, zones
from skyledger.sources.tables import Tables
from skyledger.storage.warehouse import Warehouse


def _read_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir)["fact_daily_weather"]


def _persist_model(name: str, model: DataFrame) -> DataFrame:
    """Write a per-city model to a table for validating later batches, and read it back."""
    table = Warehouse.scratch(model.sparkSession).table(
        f"models/{name}", model.schema, ("city_id",)
    )
    table.replace(model)
    return table.read()


def seasonal_normals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute normals per city and calendar month, as baselines that can replace fixed thresholds."""
    return climate.compute_seasonal_normals(_read_facts(spark, sf_dir))


def heat_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of three or more days above the city's 90th percentile of maximum temperature."""
    return climate.find_heat_spells(_read_facts(spark, sf_dir))


def annual_climate_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute frost days, summer days, tropical nights, wet days and the longest dry spell per city and year."""
    return climate.compute_annual_indices(_read_facts(spark, sf_dir))


def diurnal_range_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate cities' diurnal range with distance to the coast, elevation and latitude."""
    tables = Tables(spark, sf_dir)
    inputs = tables["fact_daily_weather"], tables["dim_city"], tables["city_sites"]
    return climate.compute_diurnal_range_correlations(*inputs).withColumnRenamed(
        "factor", "driver"
    )


def country_temperature_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a monthly temperature index per country, adjusted for changes in city coverage."""
    return climate.compute_country_index(
        _read_facts(spark, sf_dir), Tables(spark, sf_dir)["dim_city"]
    )


def seasonal_baseline_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and persist each city's annual temperature cycle."""
    cycles = baseline.fit_seasonal_cycles(
        select_mean_temperatures(_read_facts(spark, sf_dir))
    )
    return baseline.summarize_seasonal_cycles(_persist_model("yearly_cycles", cycles))


def learned_quality_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and persist prediction intervals by city and season, then apply them to a holdout of the latest days."""
    facts = _read_facts(spark, sf_dir)
    mean_temps = select_mean_temperatures(facts)
    is_holdout = F.col("observed_date") >= baseline.get_holdout_start(facts)
    bounds = _persist_model(
        "quality_bounds",
        baseline.fit_prediction_intervals(mean_temps.filter(~is_holdout)),
    )
    return baseline.apply_prediction_intervals(mean_temps.filter(is_holdout), bounds)


def unsettled_days_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a forecast of each day's mean temperature from archive data finalized as of six days earlier."""
    facts = _read_facts(spark, sf_dir)
    return baseline.backtest_forecast(
        select_mean_temperatures(facts), baseline.get_holdout_start(facts)
    )


def impute_mean_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the daily mean temperature where the source provided only the maximum and minimum."""
    return imputation.impute_means(_read_facts(spark, sf_dir))


def maritime_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each city is coastal, using only weather features."""
    features = maritime.build_weather_features(_read_facts(spark, sf_dir))
    return maritime.classify_maritime(features, Tables(spark, sf_dir)["city_sites"])


def climate_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster cities into four zones by temperature, diurnal range and precipitation."""
    return zones.assign_zones(zones.build_climate_profiles(_read_facts(spark, sf_dir)))
