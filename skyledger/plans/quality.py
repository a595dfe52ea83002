"""Queries that run data quality checks on landed batches and the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import landing_zone
from skyledger.jobs.reports import write_quality_reports
from skyledger.operators import checks, gate
from skyledger.schema import PRECIPITATION, TEMP_MAX, TEMP_MEAN, TEMP_MIN, WINDSPEED
from skyledger.sources.tables import Tables
from skyledger.storage.warehouse import Warehouse

LANDING = ["landing_id"]


def _profile_landings(
    spark: SparkSession,
    sf_dir: str,
    suite: Sequence[checks.Check] = checks.STANDARD_CHECKS,
) -> DataFrame:
    tables = Tables(spark, sf_dir)
    return checks.profile_batches(
        tables.in_shares("bronze_weather"), LANDING, suite, batches=tables["landings"]
    )


def quality_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results of all 14 standard checks for each landing."""
    return checks.results(_profile_landings(spark, sf_dir), LANDING)


def quality_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landing's pass/fail status, rejection reason and warnings."""
    return checks.verdicts(_profile_landings(spark, sf_dir), LANDING)


def quality_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failed non-blocking checks for review."""
    non_blocking_checks = [
        check for check in checks.STANDARD_CHECKS if not check.blocking
    ]
    results = checks.results(
        _profile_landings(spark, sf_dir, non_blocking_checks),
        LANDING,
        non_blocking_checks,
    )
    return results.filter("NOT passed").select(
        *LANDING, "name", "detail", "failing_rows"
    )


def blocked_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rejected landing with its run log message."""
    blocking_checks = [check for check in checks.STANDARD_CHECKS if check.blocking]
    verdicts = checks.verdicts(
        _profile_landings(spark, sf_dir, blocking_checks), LANDING, blocking_checks
    )
    return verdicts.filter("NOT passed").select(*LANDING, "blocked_reason")


def quality_report_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each landing's quality report as a JSON document and read the reports back."""
    return write_quality_reports(
        Warehouse.scratch(spark), _profile_landings(spark, sf_dir), "landing_id"
    )


def failing_rows_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rows that cause a landing to be rejected, along with the checks each row fails."""
    quarantine = Warehouse.scratch(spark).failing_rows
    quarantine.replace(
        gate.failing_rows(Tables(spark, sf_dir).in_shares("bronze_weather"), LANDING)
    )
    return quarantine.read()


def key_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landings that the loader must reject for null, malformed or duplicate keys."""
    return gate.find_key_violations(
        Tables(spark, sf_dir).in_shares("bronze_weather"), LANDING
    )


def stored_facts_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all 14 standard checks on the full fact table, since restores bypass the quality gate."""
    tables = Tables(spark, sf_dir)
    profile_df = checks.profile_batches(tables.in_shares("fact_daily_weather"), [])
    expected_cities = F.lit(tables["dim_city"].count())
    return checks.results(
        profile_df.withColumn("expected_cities", expected_cities), []
    ).drop("detail")


def check_failure_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily failures per check, to detect a degrading source or a noisy check."""
    tables = Tables(spark, sf_dir)
    return landing_zone.compute_check_failure_trend(
        tables["landings"], tables.in_shares("bronze_weather")
    )


def _run_single_check(
    spark: SparkSession, sf_dir: str, check: checks.Check
) -> DataFrame:
    """Run one check on every applicable landing, reading only the columns it needs."""
    return checks.results(
        _profile_landings(spark, sf_dir, [check]), LANDING, [check]
    ).drop("ordinal")


def not_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing has rows; an empty landing indicates a complete source failure."""
    return _run_single_check(spark, sf_dir, checks.NOT_EMPTY)


def unique_city_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing has no duplicate (city, date) keys."""
    return _run_single_check(spark, sf_dir, checks.UNIQUE_KEY)


def range_temperature_2m_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's maximum temperatures are within the valid range."""
    return _run_single_check(spark, sf_dir, checks.range_check(TEMP_MAX))


def range_temperature_2m_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's minimum temperatures are within the valid range."""
    return _run_single_check(spark, sf_dir, checks.range_check(TEMP_MIN))


def range_temperature_2m_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's mean temperatures are within the valid range."""
    return _run_single_check(spark, sf_dir, checks.range_check(TEMP_MEAN))


def range_precipitation_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's precipitation sums are within the valid range."""
    return _run_single_check(spark, sf_dir, checks.range_check(PRECIPITATION))


def range_windspeed_10m_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's wind speeds are within the valid range."""
    return _run_single_check(spark, sf_dir, checks.range_check(WINDSPEED))


def nulls_temperature_2m_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's null rate for maximum temperature is within the threshold."""
    return _run_single_check(spark, sf_dir, checks.null_check(TEMP_MAX))


def nulls_temperature_2m_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's null rate for minimum temperature is within the threshold."""
    return _run_single_check(spark, sf_dir, checks.null_check(TEMP_MIN))


def nulls_temperature_2m_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's null rate for mean temperature is within the threshold."""
    return _run_single_check(spark, sf_dir, checks.null_check(TEMP_MEAN))


def nulls_precipitation_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's null rate for precipitation is within the threshold."""
    return _run_single_check(spark, sf_dir, checks.null_check(PRECIPITATION))


def nulls_windspeed_10m_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing's null rate for wind speed is within the threshold."""
    return _run_single_check(spark, sf_dir, checks.null_check(WINDSPEED))


def max_not_below_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that maximum temperature is never below minimum in each landing, to catch swapped columns."""
    return _run_single_check(spark, sf_dir, checks.MAX_NOT_BELOW_MIN)


def completeness_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each landing contains the number of cities its collector requested."""
    return _run_single_check(spark, sf_dir, checks.ALL_CITIES_PRESENT)
