"""Archive ingestion queries, from building requests to running the end-to-end ingest job."""

import logging
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import source
from skyledger.functions.measures import build_measure_structs
from skyledger.jobs.ingest import IngestJob, land_windows
from skyledger.jobs.restore import restore_export
from skyledger.operators import payloads
from skyledger.operators.checks import null_check, range_check
from skyledger.operators.cities import deduplicate_city_config
from skyledger.operators.requests import (
    build_requests,
    compute_catch_up_windows,
    cross_join_cities,
    filter_valid_windows,
    with_date_window,
)
from skyledger.schema import (
    ATTEMPT_KEY,
    BRONZE,
    CITY,
    GOLD_SUMMARY,
    KEY,
    OBSERVATION,
    REQUEST_KEY,
    RUN_REQUEST,
    Measure,
)
from skyledger.sources.archive import RecordedArchive
from skyledger.sources.landing import read_landings
from skyledger.sources.live import LiveArchive
from skyledger.sources.tables import Tables
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVE_URL_SETTING = "spark.skyledger.archiveUrl"
SNOW_DEPTH = Measure("snow_depth", 0.0, 50.0)


class _SimulatedCrash(Exception):
    """Failure injected to exercise crash recovery."""


class _CrashAfterLoadJob(IngestJob):
    def publish(self, loaded: DataFrame | None = None) -> None:
        raise _SimulatedCrash("stopped by the recovery drill")


def _build_archive(tables: Tables) -> RecordedArchive:
    return RecordedArchive(tables["archive_responses"])


def _build_job(tables: Tables) -> IngestJob:
    warehouse = Warehouse.scratch(
        tables.spark, tables["fact_daily_weather"], tables["dim_city"]
    )
    return IngestJob(warehouse, tables["city_config"], _build_archive(tables))


def run_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each configured city's catch-up date window for the latest run, or the reason it is invalid."""
    tables = Tables(spark, sf_dir)
    cities = tables["city_config"].select("city_id").distinct()
    windows = compute_catch_up_windows(
        tables["run_requests"], cities, tables["fact_daily_weather"]
    )
    return windows.select(*REQUEST_KEY, "start_date", "end_date", "window_error")


def request_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one archive request per run and city. Runs with a reversed date window go to an error table."""
    tables = Tables(spark, sf_dir)
    windows = with_date_window(tables["run_requests"])
    error_table = Warehouse.scratch(spark).reversed_runs
    error_table.append(windows.dropna(subset="window_error"))
    if invalid_run_count := error_table.read().count():
        log.error(
            "%d runs ask for nothing; %s says why for each",
            invalid_run_count,
            error_table.path,
        )
    requests = build_requests(windows, deduplicate_city_config(tables["city_config"]))
    return requests.select(*REQUEST_KEY, "start_date", "end_date", "query")


def fetch_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the payload or last error of every recorded request, materialized to avoid refetching."""
    return stage(_build_archive(Tables(spark, sf_dir)).outcomes())


def live_archive_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send every request to the archive at ``spark.skyledger.archiveUrl`` and materialize the responses."""
    archive = LiveArchive(spark.conf.get(ARCHIVE_URL_SETTING))
    return stage(archive.fetch(request_table(spark, sf_dir)))


def payload_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the payload structure of every HTTP 200 response."""
    responses = Tables(spark, sf_dir)["archive_responses"].filter("http_status = 200")
    decoded = payloads.decode(responses, "body")
    return decoded.select(
        *ATTEMPT_KEY, "verdict", "measure", "date_count", "value_count"
    ).distinct()


def attach_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each fetched payload with city attributes taken from the city config rather than the source."""
    tables = Tables(spark, sf_dir)
    fetched = _build_archive(tables).outcomes().dropna(subset="payload")
    cities = deduplicate_city_config(tables["city_config"])
    return fetched.join(cities, "city_id").select("run_id", *CITY.names, "payload")


def flatten_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the valid payloads of configured cities into one row per city and date."""
    flattened = payloads.flatten(
        payloads.decode(attach_city(spark, sf_dir), validated=True),
        ["run_id", *CITY.names],
    )
    return flattened.select("run_id", "position", *BRONZE.names)


def isolate_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count or failure reason per recorded run and configured city, isolating failures by city."""
    tables = Tables(spark, sf_dir)
    runs = tables["archive_responses"].select("run_id").distinct()
    requests = cross_join_cities(runs, deduplicate_city_config(tables["city_config"]))
    return payloads.compute_city_outcomes(
        payloads.decode(_build_archive(tables).fetch(requests), validated=True),
        REQUEST_KEY,
    )


def bronze_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fetched rows to bronze as JSON Lines, one directory per date window, and read them back."""
    tables = Tables(spark, sf_dir)
    bronze_dir = Warehouse.scratch(spark).bronze_folder
    land_windows(
        tables["run_requests"],
        tables["city_config"],
        _build_archive(tables),
        bronze_dir,
    )
    return read_landings(spark, bronze_dir)


def payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the variables and units that each run received, to detect schema drift in the archive."""
    return source.detect_schema_drift(Tables(spark, sf_dir)["archive_responses"])


def source_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize retries, timeouts, throttling and response times per run."""
    return source.summarize_fetch_attempts(Tables(spark, sf_dir)["archive_responses"])


def daily_ingest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execute every requested run end to end and return the outcome of each."""
    tables = Tables(spark, sf_dir)
    outcomes = _build_job(tables).run(tables["run_requests"])
    return outcomes.select(
        "run_id",
        "target_start",
        "target_end",
        "status",
        "rows_loaded",
        "failed_cities",
        "blocked_by",
    )


def ingest_added_measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest with snow depth as a sixth measure and return fetched and stored counts per run and measure.

    Also restores the export into a second warehouse and verifies that every snow depth value is preserved.
    """
    tables = Tables(spark, sf_dir)
    job = replace(_build_job(tables), measures=(SNOW_DEPTH,))
    outcomes = job.run(tables["run_requests"])
    facts = job.warehouse.facts.read()
    measures = job.warehouse.measures

    restore_target = Warehouse.scratch(spark)
    restore_target.declare(measures)
    restore_export(restore_target, job.warehouse.export_folder)
    stored_snow, restored_snow = (
        df.select(*KEY, SNOW_DEPTH.name).dropna()
        for df in (facts, restore_target.facts.read())
    )
    if not stored_snow.exceptAll(restored_snow).isEmpty():
        raise RuntimeError(
            f"the export in {job.warehouse.export_folder} lacks values of {SNOW_DEPTH.name}"
        )

    def build_metrics(measure: Measure) -> dict[str, Column]:
        return {
            "status": F.col("status"),
            "batch_rows": F.col("row_count"),
            "null_rows": F.col(null_check(measure).name),
            "out_of_range_rows": F.col(range_check(measure).name),
            "stored_values": F.zeroifnull(measure.name),
        }

    stored_counts = facts.groupBy("run_id").agg(
        *(F.count(measure.name).alias(measure.name) for measure in measures)
    )
    return outcomes.join(stored_counts, "run_id", "left").select(
        "run_id", F.inline(build_measure_structs(build_metrics, measures))
    )


def run_log_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execute the requested runs in a new warehouse and return the run log, including rejected runs."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    job = IngestJob(
        warehouse,
        tables["city_config"],
        _build_archive(tables),
        gold=False,
        export=False,
    )
    job.run(tables["run_requests"])
    return warehouse.run_log.read().drop("finished_at")


def backfill_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every date-range request twice and return the facts, to show that backfills are idempotent."""
    tables = Tables(spark, sf_dir)
    range_requests = tables["run_requests"].filter(
        "start_arg IS NOT NULL OR days_arg > 1"
    )
    backfills = filter_valid_windows(with_date_window(range_requests)).select(
        *RUN_REQUEST.names
    )
    warehouse = Warehouse.scratch(spark, tables["fact_daily_weather"])
    job = IngestJob(
        warehouse,
        tables["city_config"],
        _build_archive(tables),
        gold=False,
        export=False,
    )
    job.run(backfills)
    job.run(backfills)
    return warehouse.facts.read().select(*OBSERVATION.names)


def ingest_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a crash between load and publish, restart the job and return the city summary.

    The first run completes. The job then loads the remaining runs and crashes before updating the gold tables
    and the run log. A new job completes those runs using only persisted state.
    """
    tables = Tables(spark, sf_dir)
    requests = tables["run_requests"]
    job = _build_job(tables)
    job.run(
        requests.filter(
            F.col("started_at") == requests.agg(F.min("started_at")).scalar()
        )
    )
    with suppress(_SimulatedCrash):
        _CrashAfterLoadJob(job.warehouse, job.config, job.archive).resume(requests)

    warehouse = Warehouse(spark, job.warehouse.root)
    IngestJob(warehouse, tables["city_config"], _build_archive(tables)).resume(requests)
    return warehouse.gold_summary.read().select(*GOLD_SUMMARY.names)
