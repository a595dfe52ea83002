"""Test data builders and helpers. All cities, readings and payloads are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schema import (
    CITY_ENTRY,
    LANDED_ROW,
    MEASURE_NAMES,
    OBSERVATION,
    RESPONSE,
)
from skyledger.sources.archive import RecordedArchive

HIGH, LOW, MEAN, RAIN, WIND = MEASURE_NAMES
NOON = datetime(2025, 3, 20, 12, tzinfo=UTC)
DEFAULT_WEATHER_VALUES = {HIGH: 19.0, LOW: 8.5, MEAN: 14.0, RAIN: 1.5, WIND: 22.0}

# Force the large-scale code paths on small data: disable broadcast joins and lower the hot key threshold to ten rows.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.skyledger.hotKeyRows": "10",
}


def march(day: int) -> date:
    """Return the given day of March 2025. Out-of-range days roll over into other months."""
    return date(2025, 3, 1) + timedelta(day - 1)


def make_df(rows: list[dict], schema: StructType) -> DataFrame:
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def make_fact(city: str | None = "aa", day: int = 1, **values: object) -> dict:
    return (
        {"city_id": city, "observed_date": march(day)} | DEFAULT_WEATHER_VALUES | values
    )


def facts(*rows: dict) -> DataFrame:
    return make_df(list(rows), OBSERVATION)


def landed_row(
    landing: int = 1, city: str = "aa", day: int = 1, **values: object
) -> dict:
    metadata = {
        "landing_id": landing,
        "landed_at": NOON + timedelta(minutes=landing),
        "country": "XA",
    }
    return make_fact(city, day) | metadata | {"observed_date": str(march(day))} | values


def landed(*rows: dict) -> DataFrame:
    return make_df(list(rows), LANDED_ROW)


def make_city_list(*city_ids: str) -> DataFrame:
    location = {"country": "XA", "latitude": 1.0, "longitude": 2.0}
    rows = [
        location | {"entry_no": i, "city_id": city, "city_name": city.upper()}
        for i, city in enumerate(city_ids)
    ]
    return make_df(rows, CITY_ENTRY)


def payload(*days: int, **values: object) -> str:
    series = {
        name: [value] * len(days)
        for name, value in (DEFAULT_WEATHER_VALUES | values).items()
    }
    return json.dumps({"daily": {"time": [str(march(day)) for day in days]} | series})


def make_recorded_archive(bodies: dict[tuple[str, str], str]) -> RecordedArchive:
    """Build an archive that responds to each given (run, city) on the first attempt and times out on all others."""
    defaults = {"attempt": 1, "received_at": NOON, "http_status": 200}
    rows = [
        defaults | {"run_id": run_id, "city_id": city, "body": body}
        for (run_id, city), body in bodies.items()
    ]
    return RecordedArchive(make_df(rows, RESPONSE))


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in result.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


WRITTEN_DFS: ContextVar[list[DataFrame]] = ContextVar("written")


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record every DataFrame written inside the block, including staged intermediate results.

    If ``WRITTEN_DFS`` is set in the writer's context, the DataFrame is appended to that list instead.
    """
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        WRITTEN_DFS.get(written_dfs).append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield written_dfs


def list_data_files(folder: str) -> list[Path]:
    """List the part files visible to readers, skipping paths with an underscore-prefixed segment."""
    files = Path(folder).rglob("part-*")
    return sorted(
        file
        for file in files
        if not any(part[0] == "_" for part in file.relative_to(folder).parts)
    )
