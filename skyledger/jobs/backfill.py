"""Backfill gaps in the fact table. Date windows are requested per city, and each window is one batch."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.gold import refresh_gold
from skyledger.jobs.load import load_cities, build_log_entries
from skyledger.jobs.restore import export_facts, restore_facts_if_missing
from skyledger.operators.checks import (
    NOT_EMPTY,
    load_gate_checks,
    profile_batches,
    verdicts,
)
from skyledger.operators.coverage import compute_backfill_ranges, merge_gaps
from skyledger.operators.gate import exclude_rejected_batches
from skyledger.operators.requests import build_archive_query
from skyledger.schema import DATE, RUN_ORDER, bronze, build_schema
from skyledger.sources.landing import choose_compression
from skyledger.sources.windows import WINDOW_KEY, WindowSource
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillJob:
    """Backfills missing dates for the cities in ``config`` from ``source`` into ``warehouse``."""

    warehouse: Warehouse
    config: DataFrame
    source: WindowSource
    export: bool = True

    def close_gaps(self, today: date) -> int:
        """Plan and execute the backfill, and return the number of dates that are still missing."""
        restore_facts_if_missing(self.warehouse)
        self.run(merge_gaps(self.gaps(today)))
        missing_days = self.gaps(today).agg(F.sum("days")).first()[0] or 0
        log.log(
            logging.WARNING if missing_days else logging.INFO,
            "%d dates are still missing",
            missing_days,
        )
        return missing_days

    def gaps(self, today: date) -> DataFrame:
        return compute_backfill_ranges(
            self.warehouse.facts.read(), self.config.select("city_id").distinct(), today
        )

    def run(self, windows: DataFrame) -> DataFrame:
        """Fetch, land, validate, load and log each window, given as ``city_id``, ``start_date`` and ``end_date``.

        A city's windows must not overlap; windows for unconfigured cities are skipped. Returns the log
        entries. Rerunning the same windows leaves the same observations.
        """
        warehouse = self.warehouse
        started_at = datetime.now(UTC)
        run_id = f"{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        run_cols = {"run_id": F.lit(run_id), "started_at": F.lit(started_at)}
        cities = load_cities(warehouse, self.config)
        city_windows = (
            windows.select(*WINDOW_KEY, "end_date")
            .join(cities, "city_id")
            .withColumns(run_cols)
        )
        requests = stage(
            city_windows.withColumn("query", build_archive_query(warehouse.measures))
        )

        fetch_result = self.source.serve(requests, warehouse.measures)
        landed_df = self._land(
            fetch_result.rows, f"{warehouse.root}/bronze_backfills/{run_id}"
        )
        checks = (NOT_EMPTY, *load_gate_checks(warehouse.measures))
        profiles = profile_batches(
            landed_df,
            WINDOW_KEY,
            checks,
            batches=requests.join(fetch_result.failures, WINDOW_KEY, "left"),
        )
        check_results = stage(
            verdicts(profiles, [*RUN_ORDER, *WINDOW_KEY, "end_date", "failure"], checks)
        )

        if not check_results.filter("passed").isEmpty():
            accepted_df = exclude_rejected_batches(
                landed_df, check_results.filter("NOT passed").select(*WINDOW_KEY)
            )
            lineage_cols = run_cols | {
                "request_start": F.col("start_date"),
                "loaded_at": F.current_timestamp(),
            }
            refresh_gold(
                warehouse, warehouse.facts.upsert(accepted_df.withColumns(lineage_cols))
            )
            if self.export:
                export_facts(warehouse)
        log_entries = build_log_entries(
            check_results.withColumn(
                "blocked_reason", F.coalesce("failure", "blocked_reason")
            )
        )
        warehouse.backfill_log.append(log_entries)
        return log_entries

    def _land(self, df: DataFrame, folder: str) -> DataFrame:
        """Land all batches in one folder and read them back. There may be millions, so each row carries its window key."""
        schema = build_schema(bronze(self.warehouse.measures), start_date=DATE)
        df.select(*schema.names).write.json(
            folder, compression=choose_compression(df), ignoreNullFields=False
        )
        return self.warehouse.spark.read.schema(schema).json(folder, mode="FAILFAST")
