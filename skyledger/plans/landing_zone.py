"""Landing zone analytics queries: source revisions, quality gate rejections and data profiling."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import landing_zone, sketches
from skyledger.sources.tables import Tables


def landing_window_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landings that have dates outside the requested range or are missing dates within it."""
    tables = Tables(spark, sf_dir)
    return landing_zone.audit_date_windows(tables["landings"], tables["bronze_weather"])


def settling_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and later-revised values by age at fetch time, to validate the archive lag."""
    return landing_zone.compute_settling_lag(Tables(spark, sf_dir)["bronze_weather"])


def observation_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source's revisions to each observation between consecutive accepted landings."""
    return landing_zone.find_revisions(
        Tables(spark, sf_dir).in_shares("bronze_weather")
    )


def gate_cost_by_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many valid rows each blocking check rejects along with the invalid ones, to help tune it."""
    return landing_zone.compute_rejection_impact(
        Tables(spark, sf_dir).in_shares("bronze_weather")
    )


def days_lost_to_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find observations that were fetched but never loaded because every batch containing them was rejected."""
    tables = Tables(spark, sf_dir)
    return landing_zone.find_rejected_only_keys(
        tables.in_shares("bronze_weather"), tables["fact_daily_weather"]
    )


def unit_change_suspects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag landings that appear to use Fahrenheit or metres per second, even if they pass the range checks."""
    tables = Tables(spark, sf_dir)
    return landing_zone.detect_unit_changes(
        tables["bronze_weather"], tables["fact_daily_weather"]
    )


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of each landed measure per country, for comparison with the quality gate thresholds."""
    return sketches.estimate_measure_quantiles(Tables(spark, sf_dir)["bronze_weather"])


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare landed row counts with approximate distinct observation and city counts to measure duplication."""
    return sketches.distinct_keys(Tables(spark, sf_dir)["bronze_weather"])


def approx_most_landed_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter cities that account for at least 1% of landed rows."""
    return sketches.find_heavy_hitter_cities(Tables(spark, sf_dir)["bronze_weather"])
