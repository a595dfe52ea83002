"""The tables and folders that make up a warehouse."""

import json
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schema
from skyledger.operators.keyed import union_by_name
from skyledger.schema import (
    BOOLEAN,
    KEY,
    LONG,
    MEASURES,
    RUN_ORDER,
    STRING,
    TIMESTAMP,
    Measure,
    build_schema,
)
from skyledger.settings import FACT_GRAIN
from skyledger.storage.files import Location
from skyledger.storage.scratch import create_scratch_folder
from skyledger.storage.table import (
    PartitionGranularity,
    Table,
    detect_partition_granularity,
)

_PAYLOAD_SCHEMA = build_schema(
    build_schema(run_id=STRING, started_at=TIMESTAMP),
    schema.CITY_ENTRY,
    schema.FETCH_OUTCOME,
)
_MONTHLY_STATE_SCHEMA = build_schema(
    schema.GOLD_MONTHLY, schema.GOLD_TOTALS, refreshed=BOOLEAN
)
_FAILED_ROW_SCHEMA = build_schema(
    build_schema(landing_id=LONG, city_id=STRING, observed_date=STRING),
    schema.VALUES,
    failed_checks=STRING,
)
_CORRUPT_LINE_SCHEMA = build_schema(schema.TEXT_LINE, status=STRING)
_INVALID_WINDOW_RUN_SCHEMA = build_schema(schema.RUN_REQUEST, window_error=STRING)


class Warehouse:
    """All tables and folders under one root path. Opening it writes nothing, and missing tables read as empty.

    ``fact_grain`` is the partition granularity of a new fact table and defaults to the session setting. An existing
    table keeps its granularity. ``measures`` holds the standard measures plus any declared in this warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fact_grain: PartitionGranularity | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")

        self._declared = Location(spark, f"{self.root}/measures.json")
        declared_measures = (
            json.loads(self._declared.read_text()) if self._declared.exists() else []
        )
        self.measures = (
            tuple(Measure(**fields) for fields in declared_measures) or MEASURES
        )
        self._fact_grain = (
            detect_partition_granularity(spark, f"{self.root}/fact_daily_weather")
            or fact_grain
            or FACT_GRAIN.of(spark)
        )

        self.cities = self.table("dim_city", schema.CITY, ("city_id",))
        self.gold_monthly = self.table(
            "gold_monthly_city",
            _MONTHLY_STATE_SCHEMA,
            ("city_id", "month"),
            "month",
            "year",
        )
        self.gold_summary = self.table(
            "gold_city_summary", schema.GOLD_SUMMARY, ("city_id",)
        )
        self.blended = self.table(
            "blended_daily_weather",
            schema.BLENDED,
            KEY,
            "observed_date",
            self._fact_grain,
        )

        self.run_log = self.table("run_log", schema.RUN_LOG)
        self.batch_log = self.table("batch_log", schema.BATCH_LOG)
        self.backfill_log = self.table("backfill_log", schema.BACKFILL_LOG)
        self.rollbacks = self.table(
            "rollbacks", schema.ROLLBACK, (*KEY, "withdrawn_landing_id")
        )
        self.payloads = self.table(
            "payloads", _PAYLOAD_SCHEMA, (*RUN_ORDER, "city_id"), "started_at", "day"
        )
        self.failing_rows = self.table("quarantine/rows", _FAILED_ROW_SCHEMA)
        self.reversed_runs = self.table("quarantine/runs", _INVALID_WINDOW_RUN_SCHEMA)
        self.unreadable_lines = self.table(
            "quarantine/lines", _CORRUPT_LINE_SCHEMA, tuple(schema.TEXT_LINE.names)
        )

        self.bronze_folder = f"{self.root}/bronze"
        self.export_folder = f"{self.root}/export"
        self.reports_folder = f"{self.root}/reports"

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        facts: DataFrame | None = None,
        cities: DataFrame | None = None,
    ) -> "Warehouse":
        """Create a temporary warehouse in scratch space, seeded with the given tables."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse").path)
        for table, df in ((warehouse.facts, facts), (warehouse.cities, cities)):
            if df is not None:
                table.fill(df)
        return warehouse

    @property
    def facts(self) -> Table:
        return self.table(
            "fact_daily_weather",
            schema.fact_schema(self.measures),
            KEY,
            "observed_date",
            self._fact_grain,
        )

    def declare(self, measures: Iterable[Measure]) -> None:
        """Add measures or update their ranges for this and all later jobs, without rewriting existing rows.

        The definitions are persisted with the tables, so a job not configured with a measure cannot drop its values.
        """
        merged_measures = tuple(
            {measure.name: measure for measure in (*self.measures, *measures)}.values()
        )
        column_names = [
            name.lower()
            for name in (
                *schema.fact_schema(merged_measures).names,
                *schema.CITY.names[1:],
            )
        ]
        if len(set(column_names)) < len(column_names):
            raise ValueError(
                "a measure needs a name that no other column has, in any case"
            )
        if merged_measures != self.measures:
            self._declared.write_text(
                json.dumps(list(map(asdict, merged_measures)), indent=2)
            )
            self.measures = merged_measures

    def table(
        self,
        name: str,
        table_schema: StructType,
        key: tuple[str, ...] = (),
        time_column: str | None = None,
        grain: PartitionGranularity = "month",
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", table_schema, key, time_column, grain
        )

    def row_counts(self, **external_tables: DataFrame) -> DataFrame:
        """Return the ``row_count`` per ``table_name`` for the fact, dimension, run log, gold and external tables."""
        managed_tables = (
            self.facts,
            self.cities,
            self.run_log,
            self.gold_monthly,
            self.gold_summary,
        )
        tables = {
            table.path.rpartition("/")[2]: table.read() for table in managed_tables
        } | external_tables
        return union_by_name(
            df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        )

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables whose progress it tracks."""
        return f"{self.root}/checkpoints/{stream_name}"
