"""Queries that run a full table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.coverage import summarize_coverage
from skyledger.schema import ATTEMPT_KEY, GOLD_MONTHLY, OBSERVATION
from skyledger.sources.tables import Tables
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import alerts, loading, monitors
from skyledger.streaming.replay import replay


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landings incrementally, out of order and across restarts, and return the resulting facts."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, tables["fact_daily_weather"])
    replay(
        tables["bronze_weather"],
        ["landing_id"],
        lambda stream: loading.load_new_landings(stream, warehouse),
    )
    return warehouse.facts.read().select(*OBSERVATION.names, "landing_id")


def stream_flatten_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten valid responses into bronze rows, appending each response exactly once on arrival."""
    responses = Tables(spark, sf_dir)["archive_responses"]
    warehouse = Warehouse.scratch(spark)
    replay(
        responses,
        ATTEMPT_KEY,
        lambda stream: loading.flatten_responses(stream, warehouse),
    )
    return (
        loading.get_response_rows_table(warehouse)
        .read()
        .select(*loading.ANSWER_ROW.names)
    )


def stream_monthly_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the monthly gold table incrementally as daily facts arrive in any order."""
    tables = Tables(spark, sf_dir)
    facts = tables["fact_daily_weather"]
    warehouse = Warehouse.scratch(spark, cities=tables["dim_city"])
    replay(
        facts,
        ["observed_date"],
        lambda new_facts: loading.maintain_monthly_gold(new_facts, warehouse),
    )
    return warehouse.gold_monthly.read().select(*GOLD_MONTHLY.names)


def stream_city_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each city's latest date and coverage gaps across overlapping, out-of-order landings."""
    bronze_df = Tables(spark, sf_dir)["bronze_weather"]
    warehouse = Warehouse.scratch(spark)
    replay(
        bronze_df,
        ["landing_id"],
        lambda stream: monitors.track_coverage(stream, warehouse),
    )
    return summarize_coverage(monitors.get_coverage_blocks_table(warehouse).read())


def stream_source_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count source failures per five-minute window and flag outages."""
    warehouse = Warehouse.scratch(spark)
    monitors.monitor_outages(
        Tables(spark, sf_dir).stream("archive_responses"), warehouse
    ).drain()
    return monitors.get_outage_windows_table(warehouse).read()


def stream_quality_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and invalid landed rows per hour and country."""
    warehouse = Warehouse.scratch(spark)
    monitors.monitor_quality(
        Tables(spark, sf_dir).stream("bronze_weather"), warehouse
    ).drain()
    return monitors.get_hourly_quality_table(warehouse).read()


def stream_anomaly_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per landed temperature that is in range but far from its city's monthly baseline."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    baselines = alerts.compute_monthly_baselines(tables["fact_daily_weather"])
    alerts.alert_on_anomalies(
        tables.stream("bronze_weather"), baselines, warehouse
    ).drain()
    return alerts.anomalies(warehouse).read()


def stream_provider_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean temperature mismatches between the two providers' streams."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    alerts.cross_check_providers(
        tables.stream("bronze_weather"), tables.stream("peer_weather"), warehouse
    ).drain()
    return alerts.disagreements(warehouse).read()
