"""Write quality reports, warehouse status and chart data to the reports folder as JSON."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.charts import diurnal_ranking, build_monthly_chart_points
from skyledger.analytics.runs import recent_runs
from skyledger.operators.checks import STANDARD_CHECKS, Check, build_quality_reports
from skyledger.operators.coverage import compute_warehouse_status
from skyledger.schema import QUALITY_REPORT, build_schema
from skyledger.session import run_concurrently
from skyledger.storage.files import Location
from skyledger.storage.journal import Journal
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LATEST_QUALITY_FILE = "latest_quality.json"


def _publish(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Replace a report only after the new version is fully written, then read it back and return it."""
    path = f"{warehouse.reports_folder}/{name}"
    Journal(warehouse.spark, path).replace(
        df.write.option("ignoreNullFields", False).json
    )
    return warehouse.spark.read.schema(df.schema).json(path, mode="FAILFAST")


def write_latest_quality(
    warehouse: Warehouse,
    profiles: DataFrame,
    batch_id_col: str,
    checks: tuple[Check, ...] = STANDARD_CHECKS,
) -> None:
    """Overwrite ``LATEST_QUALITY_FILE`` with the report for the most recently started batch in ``profiles``."""
    latest_batch = profiles.orderBy(F.desc("started_at"), F.desc(batch_id_col)).limit(1)
    report = build_quality_reports(latest_batch, [batch_id_col], checks).first()
    if report is not None:
        report_json = json.dumps(report.asDict(recursive=True), indent=2)
        (
            Location(warehouse.spark, warehouse.reports_folder) / LATEST_QUALITY_FILE
        ).write_text(report_json)
        for result in report.results:
            if not result.passed:
                log.log(
                    logging.ERROR if result.blocking else logging.WARNING,
                    "%s: %s",
                    result.name,
                    result.detail,
                )


def write_quality_reports(
    warehouse: Warehouse, profiles: DataFrame, batch_id_col: str
) -> DataFrame:
    """Write one JSON report per profiled batch, including failed batches, then read them back and return them."""
    profiles = stage(profiles)
    write_latest_quality(warehouse, profiles, batch_id_col)
    report_schema = build_schema(profiles.select(batch_id_col).schema, QUALITY_REPORT)
    return _publish(
        warehouse,
        "quality",
        build_quality_reports(profiles, [batch_id_col]).to(report_schema),
    )


def write_status(
    warehouse: Warehouse,
    today: date,
    facts: DataFrame | None = None,
    run_log: DataFrame | None = None,
) -> DataFrame:
    """Publish status metrics, recent runs and the data for both charts. Chart data comes from the stored gold tables.

    ``facts`` and ``run_log`` default to the warehouse tables. Returns the recent runs with the status metrics added.
    """
    facts = warehouse.facts.read() if facts is None else facts
    run_log = warehouse.run_log.read() if run_log is None else run_log
    status, runs, *_ = run_concurrently(
        warehouse.spark,
        lambda: _publish(
            warehouse,
            "status",
            compute_warehouse_status(facts, warehouse.cities.read(), today),
        ),
        lambda: _publish(warehouse, "recent_runs", recent_runs(run_log)),
        lambda: _publish(
            warehouse, "diurnal_range", diurnal_ranking(warehouse.gold_summary.read())
        ),
        lambda: _publish(
            warehouse,
            "monthly_means",
            build_monthly_chart_points(warehouse.gold_monthly.read()),
        ),
    )
    return runs.withColumn("figures", status.select(F.struct("*")).scalar()).select(
        *runs.columns, "figures.*"
    )
