"""Consumer-facing queries: the gold tables and the rankings and chart series derived from them."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import charts
from skyledger.analytics.comparisons import blend_providers
from skyledger.jobs.gold import rebuild_gold
from skyledger.jobs.load import load_landings
from skyledger.operators import rollups
from skyledger.operators.cities import join_city_attributes
from skyledger.schema import GOLD_MONTHLY
from skyledger.sources.tables import Tables
from skyledger.storage.warehouse import Warehouse


def _read_facts_and_cities(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, sf_dir)
    return tables["fact_daily_weather"], tables["dim_city"]


def fact_city_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the daily facts to the city dimension."""
    return join_city_attributes(*_read_facts_and_cities(spark, sf_dir))


def blended_daily_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one daily series per city, filling missing and implausible values from the peer provider."""
    tables = Tables(spark, sf_dir)
    blended_table = Warehouse.scratch(spark).blended
    blended_table.replace(
        blend_providers(
            tables["fact_daily_weather"], tables["peer_weather"], tables["dim_city"]
        )
    )
    return blended_table.read()


def gold_monthly_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate weather metrics by city and month."""
    return rollups.build_monthly_city(*_read_facts_and_cities(spark, sf_dir))


def gold_city_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all-time weather metrics by city, including the mean diurnal range."""
    return rollups.build_city_summary(*_read_facts_and_cities(spark, sf_dir))


def gold_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild both gold tables and return their union, keyed by city and period."""
    facts, cities = _read_facts_and_cities(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, cities=cities)
    rebuild_gold(warehouse, facts)
    return rollups.union_gold_tables(
        warehouse.gold_monthly.read(), warehouse.gold_summary.read()
    )


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly gold after a quality-gated load that recomputes only the city-months marked ``refreshed``."""
    warehouse = Warehouse.scratch(spark, *_read_facts_and_cities(spark, sf_dir))
    rebuild_gold(warehouse)
    load_landings(warehouse, Tables(spark, sf_dir)["bronze_weather"], with_gold=True)
    return warehouse.gold_monthly.read().select(*GOLD_MONTHLY.names, "refreshed")


def country_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up weather metrics per country at monthly, yearly and all-time grain."""
    return rollups.build_country_rollup(*_read_facts_and_cities(spark, sf_dir))


def warmest_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all cities from warmest to coolest."""
    return charts.sort_by_temperature_desc(gold_city_summary(spark, sf_dir))


def diurnal_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bar chart data: cities by ascending diurnal range, coloured by mean temperature."""
    return charts.diurnal_ranking(gold_city_summary(spark, sf_dir))


def monthly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line chart data: monthly mean temperatures per city name, ordered by month."""
    return charts.build_monthly_chart_series(gold_monthly_city(spark, sf_dir))
