"""Measures, keys and schemas shared across the library."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
EXACT_SUM = DecimalType(28, 0)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


@dataclass(frozen=True)
class Measure:
    """A daily weather measure with its physically plausible range (inclusive) and unit.

    A response or snapshot missing a ``required`` measure is rejected. Missing optional measures are null.
    """

    name: str
    low: float
    high: float
    unit: str = ""
    required: bool = False

    def __post_init__(self) -> None:
        if not (
            re.fullmatch("[A-Za-z][A-Za-z0-9_]*", self.name) and self.low <= self.high
        ):
            raise ValueError(
                f"a measure needs a plain name and a range in order: {self}"
            )


# The five daily measures in the order they are requested, stored and reported.
TEMP_MAX = Measure("temperature_2m_max", -60.0, 60.0, "°C", required=True)
TEMP_MIN = Measure("temperature_2m_min", -70.0, 50.0, "°C", required=True)
TEMP_MEAN = Measure("temperature_2m_mean", -65.0, 55.0, "°C", required=True)
PRECIPITATION = Measure("precipitation_sum", 0.0, 500.0, "mm", required=True)
WINDSPEED = Measure("windspeed_10m_max", 0.0, 200.0, "km/h", required=True)

MEASURES = (TEMP_MAX, TEMP_MIN, TEMP_MEAN, PRECIPITATION, WINDSPEED)
TEMPERATURES = (TEMP_MAX, TEMP_MIN, TEMP_MEAN)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

KEY = ("city_id", "observed_date")
REQUEST_KEY = ("run_id", "city_id")
ATTEMPT_KEY = ("run_id", "city_id", "attempt")

# Ordering columns for rows with the same key: the highest values identify the latest record.
LANDING_ORDER = ("landed_at", "landing_id")
RUN_ORDER = ("started_at", "run_id")


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``columns``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


OBSERVATION_KEY = build_schema(city_id=STRING, observed_date=DATE)
CITY_LABEL = build_schema(city_id=STRING, city_name=STRING, country=STRING)
CITY = build_schema(CITY_LABEL, latitude=DOUBLE, longitude=DOUBLE)
CITY_ENTRY = build_schema(build_schema(entry_no=LONG), CITY)


def values(measures: Iterable[Measure]) -> StructType:
    return build_schema(**{measure.name: DOUBLE for measure in measures})


def observation_schema(measures: Iterable[Measure]) -> StructType:
    return build_schema(OBSERVATION_KEY, values(measures))


def fact_schema(measures: Iterable[Measure]) -> StructType:
    """Build the fact schema with lineage columns (run, backfill window, landing or file); unused ones are null."""
    run_lineage = build_schema(run_id=STRING, started_at=TIMESTAMP, request_start=DATE)
    landing_lineage = build_schema(
        landing_id=LONG, landed_at=TIMESTAMP, file_name=STRING
    )
    return build_schema(
        observation_schema(measures),
        build_schema(loaded_at=TIMESTAMP),
        run_lineage,
        landing_lineage,
    )


def bronze(measures: Iterable[Measure]) -> StructType:
    """Build the bronze schema, which keeps ``observed_date`` as the raw source string."""
    return build_schema(CITY, build_schema(observed_date=STRING), values(measures))


VALUES = values(MEASURES)
OBSERVATION = observation_schema(MEASURES)
FACT = fact_schema(MEASURES)
BRONZE = bronze(MEASURES)
BLENDED = build_schema(OBSERVATION, from_peer=STRING)
LANDED_ROW = build_schema(build_schema(landing_id=LONG, landed_at=TIMESTAMP), BRONZE)

TEXT_LINE = build_schema(file_name=STRING, line_no=LONG, line=STRING)

RUN_REQUEST = build_schema(
    run_id=STRING, started_at=TIMESTAMP, start_arg=DATE, end_arg=DATE, days_arg=INT
)
RESPONSE = build_schema(
    run_id=STRING,
    city_id=STRING,
    attempt=INT,
    received_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    body=STRING,
)
FETCH_OUTCOME = build_schema(
    attempts=INT, waited_seconds=INT, payload=STRING, error=STRING
)

RUN_LOG = build_schema(
    run_id=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    target_start=DATE,
    target_end=DATE,
    rows_loaded=LONG,
    status=STRING,
    quality_passed=BOOLEAN,
    message=STRING,
)
# A batch is either a landing or a replayed file.
BATCH_LOG = build_schema(
    landing_id=LONG,
    file_name=STRING,
    logged_at=TIMESTAMP,
    status=STRING,
    rows_loaded=LONG,
    message=STRING,
)
BACKFILL_LOG = build_schema(
    build_schema(run_id=STRING, city_id=STRING, start_date=DATE, end_date=DATE),
    build_schema(logged_at=TIMESTAMP, status=STRING, rows_loaded=LONG, message=STRING),
)
ROLLBACK = build_schema(
    OBSERVATION_KEY,
    build_schema(withdrawn_landing_id=LONG, action=STRING, landing_id=LONG),
    VALUES,
)

CHECK_RESULT = build_schema(
    name=STRING, passed=BOOLEAN, blocking=BOOLEAN, detail=STRING, failing_rows=LONG
)
QUALITY_REPORT = build_schema(
    checked_at=STRING, row_count=LONG, passed=BOOLEAN, results=ArrayType(CHECK_RESULT)
)

GOLD_MONTHLY = build_schema(
    CITY_LABEL,
    month=DATE,
    days_observed=LONG,
    avg_temp_mean=DOUBLE,
    max_temp=DOUBLE,
    min_temp=DOUBLE,
    total_precipitation=DOUBLE,
    avg_max_windspeed=DOUBLE,
)
GOLD_SUMMARY = build_schema(
    CITY_LABEL,
    days_observed=LONG,
    first_date=DATE,
    last_date=DATE,
    avg_temp_mean=DOUBLE,
    avg_diurnal_range=DOUBLE,
    total_precipitation=DOUBLE,
)

# Partial aggregates (exact sums and counts) that can be rolled up to any longer period.
GOLD_TOTALS = build_schema(
    build_schema(first_date=DATE, last_date=DATE),
    build_schema(temp_millionths=EXACT_SUM, temp_units=DOUBLE, temp_days=LONG),
    build_schema(range_millionths=EXACT_SUM, range_units=DOUBLE, range_days=LONG),
    build_schema(rain_millionths=EXACT_SUM, rain_units=DOUBLE),
)
