"""The ingest job: fetch, land, validate, load, rebuild gold, export and log.

Runs submitted together go through each step together. Each is still landed, validated and logged
separately, and where accepted runs overlap, the later start time takes precedence regardless of load order.
The result matches running them sequentially, but needs only one merge, one gold rebuild and one export.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.dates import format_utc
from skyledger.jobs.gold import rebuild_gold, refresh_gold
from skyledger.jobs.load import load_cities
from skyledger.jobs.reports import write_latest_quality
from skyledger.jobs.restore import export_facts, restore_facts_if_missing
from skyledger.operators import payloads
from skyledger.operators.checks import (
    REAL_DATES,
    Check,
    profile_batches,
    standard_checks,
)
from skyledger.operators.cities import deduplicate_city_config
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import conform_to_schema, latest
from skyledger.operators.outcomes import (
    MAX_MESSAGE_LENGTH,
    with_run_outcomes,
    summarize_source_failures,
)
from skyledger.operators.requests import (
    build_requests,
    filter_valid_windows,
    with_date_window,
)
from skyledger.schema import (
    CITY,
    KEY,
    RUN_ORDER,
    RUN_REQUEST,
    Measure,
    observation_schema,
)
from skyledger.session import run_concurrently
from skyledger.sources.archive import Archive
from skyledger.sources.landing import landing_folder_name, read_landings, write_landings
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# A window's partition folders sort by start time, so a replay also prefers the later run. Run ids are
# hashed because not every id is a valid folder name.
_PER_RUN = ("landing", "started", "run")


class RunFailed(RuntimeError):
    """Raised when a run loads nothing. The run is already logged, and the message gives the reason."""


@dataclass(frozen=True)
class IngestJob:
    """Ingests data for all cities in ``config`` from ``archive`` into ``warehouse``.

    ``measures`` are added to the warehouse's measures. ``checks`` replace the standard checks for those measures,
    and must include a key uniqueness check. Set ``gold`` to 'refresh' to recompute only what a load affects.
    Disable ``gold`` or ``export`` if that output is built on a separate schedule.
    """

    warehouse: Warehouse
    config: DataFrame
    archive: Archive
    checks: tuple[Check, ...] = ()
    measures: tuple[Measure, ...] = ()
    gold: bool | Literal["refresh"] = True
    export: bool = True

    def run_window(
        self,
        start: date | None = None,
        end: date | None = None,
        days: int | None = None,
        run_id: str | None = None,
    ) -> Row:
        """Ingest one date window now, by default the last settled day. Raises ``RunFailed`` on failure.

        Idempotent per ``run_id``: an interrupted run resumes with its original start time and window, and a
        finished run returns its logged outcome.
        """
        started_at = F.lit(datetime.now(UTC))
        outcome = None
        if run_id is not None:
            self.warehouse.run_log.recover()
            log_entries = self.warehouse.run_log.read().filter(
                F.col("run_id") == run_id
            )
            outcome = (
                log_entries.filter("finished_at IS NOT NULL")
                .orderBy(F.desc("finished_at"))
                .first()
            )
            stored_payloads = self.warehouse.payloads.read().filter(
                F.col("run_id") == run_id
            )
            run_records = log_entries.unionByName(
                stored_payloads, allowMissingColumns=True
            )
            prior_attempt = run_records.agg(
                F.unix_micros(F.max("started_at")),
                F.max("target_start"),
                F.max("target_end"),
            ).first()
            started_at = F.coalesce(
                F.timestamp_micros(F.lit(prior_attempt[0]).cast("long")), started_at
            )
            start = prior_attempt[1] or start
            end = prior_attempt[2] or end
        if outcome is None:
            values = (
                uuid.uuid4().hex[:12] if run_id is None else run_id,
                started_at,
                start,
                end,
                days,
            )
            request = (
                self.warehouse.spark.range(1)
                .select(*map(F.lit, values))
                .toDF(*RUN_REQUEST.names)
            )
            outcome = self.run(conform_to_schema(request, RUN_REQUEST)).first()
        if outcome.status != "succeeded":
            raise RunFailed(f"run {outcome.run_id} failed: {outcome.message}")
        return outcome

    def run(self, requests: DataFrame, always_publish: bool = False) -> DataFrame:
        """Execute all run ``requests`` and return one outcome per run, including its validation counts.

        The run log is written last, so a run logged as finished is complete in every table.
        """
        partition_cols = {
            "landing": landing_folder_name(),
            "started": format_utc("started_at", "yyyyMMdd'T'HHmmss"),
            "run": F.concat(F.lit("id-"), F.md5("run_id")),
        }
        runs = stage(with_date_window(requests).withColumns(partition_cols))
        try:
            outcomes, upserted_df = self._load(runs)
            if always_publish or upserted_df is not None:
                self.publish(upserted_df)
        except Exception as error:
            self._log_crash(runs, error)
            raise
        self._log(outcomes.withColumn("finished_at", F.current_timestamp()))
        return outcomes

    def resume(self, requests: DataFrame | None = None) -> DataFrame:
        """Execute the unfinished requests after an interruption, and sync gold and the export with the facts.

        If ``requests`` is omitted, resumes the runs that the run log shows as interrupted.
        """
        self.warehouse.run_log.recover()
        log_entries = self.warehouse.run_log.read()
        if requests is None:
            window_args = {
                "start_arg": F.col("target_start"),
                "end_arg": F.col("target_end"),
            }
            unfinished = conform_to_schema(
                log_entries.filter("finished_at IS NULL").withColumns(window_args),
                RUN_REQUEST,
            )
        else:
            unfinished = requests.join(
                log_entries.filter("finished_at IS NOT NULL"), "run_id", "left_anti"
            )
        return self.run(unfinished, always_publish=True)

    def publish(self, upserted_df: DataFrame | None = None) -> None:
        """Update the gold tables and the export after ``upserted_df`` has been upserted into the facts."""
        steps = []
        if self.gold == "refresh" and upserted_df is not None:
            steps.append(lambda: refresh_gold(self.warehouse, upserted_df))
        elif self.gold:
            steps.append(lambda: rebuild_gold(self.warehouse))
        if self.export:
            steps.append(lambda: export_facts(self.warehouse))
        run_concurrently(self.warehouse.spark, *steps)

    def _load(self, runs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Fetch, land and validate every run, and upsert the accepted ones. Returns the outcomes and upserted rows."""
        self.warehouse.declare(self.measures)
        cities = load_cities(self.warehouse, self.config)
        restore_facts_if_missing(self.warehouse)

        responses = self._fetch(runs, cities)
        landed_df = self._land(responses, runs)
        outcomes = self._judge(landed_df, responses, runs)
        accepted_runs = outcomes.filter("status = 'succeeded'").select(*RUN_ORDER)
        if accepted_runs.isEmpty():
            return outcomes, None
        # Keys are unique within an accepted run, so sorting before the shuffle would be costly and drop few rows.
        accepted_df = landed_df.join(accepted_runs, "run_id").repartition("city_id")
        latest_df = latest(accepted_df, KEY, RUN_ORDER).withColumn(
            "loaded_at", F.current_timestamp()
        )
        return outcomes, self.warehouse.facts.upsert(latest_df, newest_by=RUN_ORDER)

    def _fetch(self, runs: DataFrame, cities: DataFrame) -> DataFrame:
        """Fetch and decode all responses. Each is persisted with its city, so a resumed run does not refetch it."""
        payload_table = self.warehouse.payloads
        measures = self.warehouse.measures
        payload_table.recover()
        stored_payloads = payload_table.read_periods_of(runs)
        pending_requests = build_requests(runs, cities, measures).join(
            stored_payloads, list(payload_table.key), "left_anti"
        )
        payload_table.append(self.archive.fetch(pending_requests), rebalance=False)
        responses = payload_table.read_periods_of(runs).join(runs, list(RUN_ORDER))
        decoded = payloads.decode(responses, measures=measures, validated=True)
        failure = payloads.failure_message().alias("failure")
        return stage(
            decoded.select(
                "run_id", *_PER_RUN, "entry_no", *CITY.names, "days", failure
            )
        )

    def _land(self, responses: DataFrame, runs: DataFrame) -> DataFrame:
        """Land each run's rows and read them back, so that validation and loading use exactly the landed data."""
        folder = self.warehouse.bronze_folder
        measures = self.warehouse.measures
        write_landings(
            payloads.flatten(responses, [*_PER_RUN, *CITY.names]),
            folder,
            _PER_RUN,
            measures,
        )
        # Only the date windows requested in this call are collected, and only their folders are listed.
        windows = filter_valid_windows(runs).agg(F.collect_set("landing")).first()[0]
        landed_df = read_landings(
            self.warehouse.spark, folder, _PER_RUN, windows, measures
        )
        return stage(
            landed_df.join(runs, list(_PER_RUN)).select(
                "run_id", *observation_schema(measures).names
            )
        )

    def _judge(
        self, landed_df: DataFrame, responses: DataFrame, runs: DataFrame
    ) -> DataFrame:
        checks = self.checks or standard_checks(self.warehouse.measures)
        batches = runs.join(
            summarize_source_failures(responses).hint("merge"), "run_id", "left"
        )
        outcomes = stage(
            with_run_outcomes(
                profile_batches(landed_df, ["run_id"], (*checks, REAL_DATES), batches),
                checks,
            )
        )
        write_latest_quality(
            self.warehouse, filter_valid_windows(outcomes), "run_id", checks
        )
        return outcomes

    def _log(self, log_entries: DataFrame) -> None:
        """Write entries to the run log, replacing any left by an interrupted attempt of the same run."""
        unfinished_keys = log_entries.select(
            "run_id", F.lit(None).cast("timestamp").alias("finished_at")
        )
        self.warehouse.run_log.exchange(unfinished_keys, log_entries)

    def _log_crash(self, runs: DataFrame, error: Exception) -> None:
        """Log runs that were interrupted by an error. They stay unfinished, so they will be retried."""
        log_entries = runs.select(
            *RUN_ORDER,
            F.col("start_date").alias("target_start"),
            F.col("end_date").alias("target_end"),
            F.lit("failed").alias("status"),
            F.lit(f"{type(error).__name__}: {error}"[:MAX_MESSAGE_LENGTH]).alias(
                "message"
            ),
        )
        try:
            self._log(log_entries)
        except Exception:
            log.exception("the failed runs could not be logged")


def land_windows(
    requests: DataFrame, config: DataFrame, archive: Archive, folder: str
) -> None:
    """Fetch and land without loading, one folder per date window. The latest run with rows for a window overwrites it."""
    runs = with_date_window(requests).withColumn("landing", landing_folder_name())
    decoded = payloads.decode(
        archive.fetch(build_requests(runs, deduplicate_city_config(config))),
        validated=True,
    )
    responses = stage(
        decoded.filter("array_size(days) > 0").select(
            "landing", *RUN_ORDER, *CITY.names, "days"
        )
    )
    latest_runs = latest(
        responses.select("landing", *RUN_ORDER), ["landing"], RUN_ORDER
    ).select("run_id")
    latest_responses = join_lookup(responses, latest_runs, ["run_id"], "left_semi")
    write_landings(payloads.flatten(latest_responses, ["landing", *CITY.names]), folder)
