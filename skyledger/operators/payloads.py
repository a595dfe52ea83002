"""Validate and flatten archive API responses.

A response holds one array of dates and one parallel array per measure. If the lengths differ, zipping them
would assign values to the wrong dates, so a response yields either all of its rows or none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import (
    is_json_number_array,
    evaluate_once,
    parse_object,
)
from skyledger.schema import MEASURE_NAMES, MEASURES, VARIANT, Measure, build_schema


def _measure_error(name: str) -> Column:
    length = F.array_size(name)

    def build_error(verdict: str, value_count: Column | None = None) -> Column:
        return F.struct(
            F.lit(verdict).alias("verdict"),
            F.lit(name).alias("measure"),
            F.lit(value_count).cast("int").alias("value_count"),
        )

    return (
        F.when(length.isNull(), build_error("missing_variable"))
        .when(
            length != F.array_size("observed_date"),
            build_error("length_mismatch", length),
        )
        .when(~F.col(f"numeric.{name}"), build_error("not_numeric"))
    )


def decode(
    responses_df: DataFrame,
    payload_col: str = "payload",
    measures: Sequence[Measure] = MEASURES,
    validated: bool = False,
) -> DataFrame:
    """Parse the JSON in ``payload_col`` and validate its structure.

    Set ``validated`` if the payloads are already known to be valid JSON, as an archive's are.

    Adds ``verdict`` ('ok' or the first error), the failing ``measure``, ``date_count``, the ``value_count`` of an
    array with the wrong length, and ``days`` for a valid response.
    """
    measure_names = [measure.name for measure in measures]
    daily = F.col("document.daily")
    payload_schema = build_schema(
        daily=build_schema(time=VARIANT, **dict.fromkeys(measure_names, VARIANT))
    )
    dates = F.coalesce(daily["time"].try_cast("array<string>"), F.array())
    series = {name: daily[name].try_cast("array<double>") for name in measure_names}
    is_numeric = {name: is_json_number_array(daily[name]) for name in measure_names}
    for name in (measure.name for measure in measures if not measure.required):
        is_missing = daily[name].isNull() | F.is_variant_null(daily[name])
        nulls = F.array_repeat(F.lit(None).cast("double"), F.array_size(dates))
        series[name], is_numeric[name] = (
            F.when(is_missing, nulls).otherwise(series[name]),
            is_missing | is_numeric[name],
        )

    parsed_df = responses_df.select(
        "*",
        evaluate_once(
            parse_object(F.col(payload_col), payload_schema, validated)
        ).alias("document"),
    )
    arrays_df = parsed_df.select(
        *responses_df.columns,
        F.when(F.col("document").isNull(), "bad_json")
        .when(daily.isNull(), "no_daily")
        .alias("unusable"),
        dates.alias("observed_date"),
        *(series[name].alias(name) for name in measure_names),
        F.struct(*(is_numeric[name].alias(name) for name in measure_names)).alias(
            "numeric"
        ),
    )
    has_daily = F.col("unusable").isNull()
    first_error = F.when(has_daily, F.coalesce(*map(_measure_error, measure_names)))
    verdict = F.coalesce("unusable", "fault.verdict", F.lit("ok"))
    return arrays_df.select("*", evaluate_once(first_error).alias("fault")).select(
        *responses_df.columns,
        verdict.alias("verdict"),
        "fault.measure",
        F.when(has_daily, F.array_size("observed_date")).alias("date_count"),
        "fault.value_count",
        F.when(verdict == "ok", F.arrays_zip("observed_date", *measure_names)).alias(
            "days"
        ),
    )


def flatten(decoded_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode valid responses into one row per date: ``keep_cols``, 1-based ``position``, date string and values."""
    exploded_df = decoded_df.select(
        *keep_cols, F.posexplode("days").alias("index", "day")
    )
    return exploded_df.select(
        *keep_cols, (F.col("index") + 1).alias("position"), "day.*"
    )


def failure_message() -> Column:
    """Build the run log error message for a decoded response, or null if the response is valid."""
    verdict = F.col("verdict")
    mismatch_template = "length mismatch for %s in %s: %d values against %d dates"
    # If the daily block is not an object, every measure is missing, so report the first one.
    missing_measure = F.coalesce("measure", F.lit(MEASURE_NAMES[0]))
    reason = (
        F.when(
            F.col("payload").isNull(),
            F.format_string("failed to fetch %s", "city_name"),
        )
        .when(
            verdict == "length_mismatch",
            F.format_string(
                mismatch_template, "measure", "city_name", "value_count", "date_count"
            ),
        )
        .when(
            verdict == "not_numeric",
            F.format_string("bad value in %s for %s", "measure", "city_name"),
        )
        .when(
            verdict != "ok",
            F.format_string("missing variable %s for %s", missing_measure, "city_name"),
        )
    )
    return F.concat("city_name", F.lit(": "), reason)


def compute_city_outcomes(decoded_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each request's ``rows_kept`` count and ``failure`` message. A failure drops only that city's rows."""
    rows_kept = (
        F.when(F.col("verdict") == "ok", F.col("date_count")).otherwise(0).cast("long")
    )
    return decoded_df.select(
        *keep_cols, rows_kept.alias("rows_kept"), failure_message().alias("failure")
    )
