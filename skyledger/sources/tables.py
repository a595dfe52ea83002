"""Schemas and readers for the input tables of the named queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import schema
from skyledger.schema import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from skyledger.settings import TODAY
from skyledger.storage.sizing import read_in_splits

INCREMENT_BYTES = 16 << 30

SCHEMAS = {
    "archive_responses": schema.RESPONSE,
    "bronze_lines": schema.TEXT_LINE,
    "bronze_weather": schema.LANDED_ROW,
    "city_config": schema.CITY_ENTRY,
    "city_sites": build_schema(city_id=STRING, coast_km=DOUBLE, elevation_m=DOUBLE),
    "dim_city": schema.CITY,
    "fact_daily_weather": build_schema(schema.OBSERVATION, loaded_at=TIMESTAMP),
    "landings": build_schema(
        landing_id=LONG,
        started_at=TIMESTAMP,
        range_start=DATE,
        range_end=DATE,
        expected_cities=INT,
    ),
    "peer_weather": build_schema(schema.OBSERVATION, published_at=TIMESTAMP),
    "run_log": schema.RUN_LOG,
    "run_requests": schema.RUN_REQUEST,
    "snapshot_lines": schema.TEXT_LINE,
}


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def today(self) -> date:
        """The as-of date for queries on these tables."""
        return TODAY.of(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def in_shares(self, name: str) -> DataFrame:
        """Read the table in bounded splits for map-side aggregation, so more input means more tasks, not larger ones."""
        return read_in_splits(
            self.spark, lambda session: Tables(session, self.folder)[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream with size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", INCREMENT_BYTES
        )
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
