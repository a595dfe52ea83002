"""Operational queries for warehouse status, coverage gaps and the run log."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import runs
from skyledger.jobs.gold import rebuild_gold
from skyledger.jobs.reports import write_status
from skyledger.operators import coverage
from skyledger.operators.cities import deduplicate_city_config, find_unmatched_cities
from skyledger.operators.requests import build_archive_query
from skyledger.sources.tables import Tables
from skyledger.storage.warehouse import Warehouse


def status_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the status report and data for both charts; return the five latest runs with warehouse metrics."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, cities=tables["dim_city"])
    rebuild_gold(warehouse, tables["fact_daily_weather"])
    return write_status(
        warehouse, tables.today, tables["fact_daily_weather"], tables["run_log"]
    )


def status_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact count, city count and data freshness."""
    tables = Tables(spark, sf_dir)
    return coverage.compute_warehouse_status(
        tables["fact_daily_weather"], tables["dim_city"], tables.today
    )


def latest_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest observed date across all cities, or null if the warehouse is empty."""
    return status_summary(spark, sf_dir).select("latest_date")


def freshness_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of days since the latest observed date, or null if the warehouse is empty."""
    return status_summary(spark, sf_dir).select("freshness_days")


def city_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return freshness per city, since the warehouse-wide latest date can mask stale cities."""
    tables = Tables(spark, sf_dir)
    return coverage.compute_city_freshness(
        tables["fact_daily_weather"], tables["dim_city"], tables.today
    )


def missing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's missing dates within the fact table's date range."""
    tables = Tables(spark, sf_dir)
    facts = tables["fact_daily_weather"]
    return coverage.missing_dates(
        facts, tables["dim_city"], *coverage.get_date_range(facts)
    )


def backfill_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date ranges to backfill for each configured city."""
    tables = Tables(spark, sf_dir)
    cities = tables["city_config"].select("city_id").distinct()
    return coverage.compute_backfill_ranges(
        tables["fact_daily_weather"], cities, tables.today
    )


def backfill_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build archive requests from the backfill plan, merging nearby gaps into a single request."""
    cities = deduplicate_city_config(Tables(spark, sf_dir)["city_config"])
    windows = coverage.merge_gaps(backfill_plan(spark, sf_dir))
    return windows.join(cities, "city_id").select(
        *windows.columns, build_archive_query().alias("query")
    )


def orphans_and_idle_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned facts, which gold silently drops, and cities that were never loaded or are no longer configured."""
    tables = Tables(spark, sf_dir)
    return find_unmatched_cities(
        tables["fact_daily_weather"], tables["dim_city"], tables["city_config"]
    )


def recent_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five latest runs from the run log."""
    return runs.recent_runs(Tables(spark, sf_dir)["run_log"])


def run_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the run log by day: successes, rejections, partial loads, volume and duration."""
    return runs.compute_daily_health(Tables(spark, sf_dir)["run_log"])


def run_failure_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count logged runs by failed check and source failure type."""
    return runs.summarize_failure_causes(Tables(spark, sf_dir)["run_log"])
