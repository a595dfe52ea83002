"""Sources that fetch rows for per-city date windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_strict_date
from skyledger.operators import payloads
from skyledger.operators.joins import LookupTable, join_lookup
from skyledger.operators.keyed import conform_to_schema, empty
from skyledger.schema import (
    CITY,
    DATE,
    KEY,
    LANDING_ORDER,
    LONG,
    STRING,
    TIMESTAMP,
    Measure,
    build_schema,
    values,
)
from skyledger.sources.archive import Archive
from skyledger.storage.scratch import stage

WINDOW_KEY = ["city_id", "start_date"]


class WindowResult(NamedTuple):
    """Bronze ``rows`` tagged with their window's ``start_date``, and a ``failure`` message per failed window."""

    rows: DataFrame
    failures: DataFrame


class WindowSource(Protocol):
    def serve(self, requests: DataFrame, measures: Sequence[Measure]) -> WindowResult:
        """Fetch rows for each request (city attributes, ``start_date``, ``end_date``). Requests fail independently."""


@dataclass(frozen=True)
class ArchiveWindowSource:
    """Fetches from an archive. Valid dates outside the window are dropped, since another window may cover them."""

    archive: Archive

    def serve(self, requests: DataFrame, measures: Sequence[Measure]) -> WindowResult:
        decoded = payloads.decode(
            self.archive.fetch(requests), measures=measures, validated=True
        )
        request_columns = ["start_date", "end_date", *CITY.names]
        responses = stage(
            decoded.select(
                *request_columns, "days", payloads.failure_message().alias("failure")
            )
        )
        in_window = parse_strict_date("observed_date").between(
            F.col("start_date"), F.col("end_date")
        )
        bronze_df = payloads.flatten(responses, request_columns).filter(
            ~in_window.eqNullSafe(False)
        )
        return WindowResult(
            bronze_df,
            responses.filter("failure IS NOT NULL").select(*WINDOW_KEY, "failure"),
        )


@dataclass(frozen=True)
class LandedWindowSource:
    """Reads archive data already landed by any collector, returning all rows of the latest landing for each key."""

    landed: DataFrame

    def serve(self, requests: DataFrame, measures: Sequence[Measure]) -> WindowResult:
        observed_date = F.explode(
            F.sequence("start_date", "end_date").cast("array<string>")
        ).alias("observed_date")
        row_schema = build_schema(
            build_schema(city_id=STRING, observed_date=STRING), values(measures)
        )
        landed_df = conform_to_schema(
            self.landed, build_schema(row_schema, landed_at=TIMESTAMP, landing_id=LONG)
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*KEY).orderBy(*map(F.desc, LANDING_ORDER))
        )
        matched_df = LookupTable(
            requests.select(*WINDOW_KEY, observed_date), KEY
        ).join_few(landed_df)
        latest_df = stage(
            matched_df.withColumn("recency", recency_rank).filter("recency = 1")
        )
        no_failures = empty(
            requests.sparkSession,
            build_schema(city_id=STRING, start_date=DATE, failure=STRING),
        )
        return WindowResult(join_lookup(latest_df, requests, WINDOW_KEY), no_failures)
