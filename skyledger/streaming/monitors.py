"""Streaming metrics on the source and the landing zone, stored in tables for dashboards and alerting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import has_any_value
from skyledger.operators.checks import (
    MAX_NOT_BELOW_MIN,
    NULL_CHECKS,
    RANGE_CHECKS,
    matches_any_check,
)
from skyledger.operators.coverage import build_day_masks
from skyledger.operators.keyed import filter_valid_dates
from skyledger.schema import (
    ATTEMPT_KEY,
    BOOLEAN,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.storage.scratch import stage
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob, create_foreach_batch_job
from skyledger.streaming.seen import record_attempts, seen_attempts

OUTAGE_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP, attempts=LONG, failures=LONG, timeouts=LONG, outage=BOOLEAN
)
HOURLY_QUALITY_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    country=STRING,
    row_count=LONG,
    out_of_range_rows=LONG,
    rows_with_nulls=LONG,
    inverted_rows=LONG,
)
COVERAGE_BLOCK_SCHEMA = build_schema(city_id=STRING, block_start=DATE, mask=LONG)


def get_outage_windows_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "source_outages", OUTAGE_WINDOW_SCHEMA, ("window_start",), "window_start"
    )


def get_hourly_quality_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "quality_counters",
        HOURLY_QUALITY_SCHEMA,
        ("hour_start", "country"),
        "hour_start",
    )


def get_coverage_blocks_table(warehouse: Warehouse) -> Table:
    """Return the table of per-city day coverage bitmasks, as read by ``summarize_coverage`` and ``spans``."""
    return warehouse.table(
        "city_coverage",
        COVERAGE_BLOCK_SCHEMA,
        ("city_id", "block_start"),
        "block_start",
        "year",
    )


def _upsert_aggregates(
    aggregates: DataFrame, table: Table, checkpoint_path: str
) -> StreamJob:
    """Upsert the groups updated by each micro-batch. Rows hold running totals, so retries are idempotent."""
    return create_foreach_batch_job(
        aggregates,
        checkpoint_path,
        lambda batch_df, _: table.upsert(batch_df),
        mode="update",
    )


def _window_start(alias: str) -> Column:
    return F.col("window.start").alias(alias)


def monitor_outages(responses: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count attempts and failures per five-minute window, and flag the windows in which most attempts failed."""
    seen_table = seen_attempts(warehouse, "outages")
    status = F.col("http_status")
    window = F.window("received_at", "5 minutes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_windows = stage(
            record_attempts(seen_table, batch_df, batch_id).select(window).distinct()
        )
        window_bounds = F.explode(F.array("window.start", "window.end")).alias(
            "received_at"
        )
        attempt_history = seen_table.read_periods_of(
            affected_windows.select(window_bounds)
        )
        counts = attempt_history.groupBy(window).agg(
            F.count("*").alias("attempts"),
            F.count_if(~status.eqNullSafe(200)).alias("failures"),
            F.count_if(status.isNull()).alias("timeouts"),
        )
        flagged = counts.select(
            "*",
            _window_start("window_start"),
            F.expr("2 * failures > attempts AS outage"),
        )
        get_outage_windows_table(warehouse).upsert(
            flagged.join(affected_windows, "window", "left_semi")
        )

    attempts = responses.select(*ATTEMPT_KEY, "received_at", "http_status")
    return create_foreach_batch_job(
        attempts, warehouse.checkpoint_folder("outages"), process_batch
    )


def monitor_quality(landed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count landed rows and each type of data quality violation per hour and country."""
    hourly_counts = landed.groupBy(F.window("landed_at", "1 hour"), "country").agg(
        F.count("*").alias("row_count"),
        F.count_if(matches_any_check(RANGE_CHECKS)).alias("out_of_range_rows"),
        F.count_if(matches_any_check(NULL_CHECKS)).alias("rows_with_nulls"),
        F.count_if(matches_any_check([MAX_NOT_BELOW_MIN])).alias("inverted_rows"),
    )
    counters = hourly_counts.select("*", _window_start("hour_start"))
    return _upsert_aggregates(
        counters,
        get_hourly_quality_table(warehouse),
        warehouse.checkpoint_folder("quality"),
    )


def track_coverage(landed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Track the dates on which each city has at least one value. The state is one bit per city and day."""
    masks = build_day_masks(filter_valid_dates(landed.filter(has_any_value())))
    return _upsert_aggregates(
        masks,
        get_coverage_blocks_table(warehouse),
        warehouse.checkpoint_folder("coverage"),
    )
