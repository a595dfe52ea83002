"""Ingestion health metrics computed from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date, format_utc

BLOCKED_PREFIX = "blocked by "
SOURCE_FAILURE_KINDS = ("failed to fetch", "missing variable", "length mismatch")
TREND_DAYS = 7


def recent_runs(run_log: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recent runs with their ``position``. Runs without a quality result are marked 'FAIL'."""
    run_struct = F.struct(
        (-F.unix_micros("started_at")).alias("age"),
        "run_id",
        format_utc("started_at", "yyyy-MM-dd HH:mm").alias("run_started"),
        "status",
        "rows_loaded",
        F.when(F.col("quality_passed"), "pass").otherwise("FAIL").alias("quality"),
    )
    latest_runs = run_log.orderBy(F.desc("started_at"), "run_id").limit(count)
    ranked_runs = latest_runs.agg(
        F.sort_array(F.collect_list(run_struct)).alias("runs")
    ).select(F.posexplode("runs"))
    return ranked_runs.select((F.col("pos") + 1).alias("position"), "col.*").drop("age")


def compute_daily_health(run_log: DataFrame) -> DataFrame:
    """Compute run outcomes, rows loaded, maximum duration and the rolling 7-day success rate per UTC day."""
    succeeded = F.col("status") == "succeeded"
    duration_seconds = (
        F.unix_micros("finished_at") - F.unix_micros("started_at")
    ) / 1e6
    daily_stats = run_log.groupBy(utc_date("started_at").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(succeeded & (F.col("message") != "ok")).alias("partial"),
        F.count_if(~F.col("quality_passed")).alias("blocked"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_loaded"),
        F.max(duration_seconds).alias("longest_seconds"),
    )
    # Each day contributes to the rolling windows ending on that day and on each of the next six days.
    week_end = F.explode(F.sequence("day", F.date_add("day", TREND_DAYS - 1)))
    rolling_stats = (
        daily_stats.withColumn("week_end", week_end)
        .groupBy("week_end")
        .agg(
            F.max(F.struct(*daily_stats.columns)).alias("last_day"),
            (F.sum("succeeded") / F.sum("runs")).alias("success_rate_7d"),
        )
    )
    return rolling_stats.filter("last_day.day = week_end").select(
        "last_day.*", "success_rate_7d"
    )


def summarize_failure_causes(run_log: DataFrame) -> DataFrame:
    """Count runs per blocking check and source failure kind, with the first and last day each occurred."""
    message = F.col("message")
    is_blocked = message.startswith(BLOCKED_PREFIX)
    failed_checks = F.array_remove(
        F.split(F.substr(message, F.lit(len(BLOCKED_PREFIX) + 1)), ", "), ""
    )
    source_failures = F.filter(
        F.lit(list(SOURCE_FAILURE_KINDS)), lambda kind: message.contains(kind)
    )
    causes = (
        F.when(is_blocked, F.array_distinct(failed_checks))
        .when(F.array_size(source_failures) > 0, source_failures)
        .otherwise(F.lit(["other"]))
    )
    return (
        run_log.filter(~message.isin("", "ok"))
        .select(
            F.when(is_blocked, "check").otherwise("source").alias("kind"),
            F.explode(causes).alias("cause"),
            utc_date("started_at").alias("day"),
        )
        .groupBy("kind", "cause")
        .agg(
            F.count("*").alias("runs"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
