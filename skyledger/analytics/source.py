"""Reliability and schema drift analyses of the archive API, based on its recorded responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from skyledger.functions.documents import json_string, evaluate_once, parse_object
from skyledger.operators.ordering import exact_percentiles
from skyledger.schema import ATTEMPT_KEY, MEASURES, STRING, VARIANT, build_schema

_VARIABLES_SCHEMA = build_schema(
    daily=MapType(STRING, VARIANT), daily_units=MapType(STRING, VARIANT)
)


def summarize_fetch_attempts(responses: DataFrame) -> DataFrame:
    """Summarize attempt counts, failure types and latency percentiles per run."""
    attempts = responses.select(*ATTEMPT_KEY, "http_status", "elapsed_ms").distinct()
    status = F.col("http_status")
    counters = {
        "attempts": F.count("*"),
        "retried_cities": (F.max("attempt") > 1).cast("long"),
        "timeouts": F.count_if(status.isNull()),
        "throttled": F.count_if(status == 429),
        "server_errors": F.count_if(status.between(500, 599)),
    }
    run_stats = (
        attempts.groupBy("run_id", "city_id")
        .agg(*(counter.alias(name) for name, counter in counters.items()))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("cities"),
            *(F.sum(name).alias(name) for name in counters),
        )
    )
    latencies = exact_percentiles(
        attempts, ["run_id"], "elapsed_ms", {"median_ms": 50, "p95_ms": 95}
    )
    return run_stats.join(latencies, "run_id", "left")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """List the variables and units returned by the archive per run, flagging new variables and changed units."""
    document = evaluate_once(parse_object(F.col("body"), _VARIABLES_SCHEMA)).alias(
        "document"
    )
    unit = json_string(F.try_element_at("units", F.col("variable")))
    response_variables = (
        responses.filter("http_status = 200")
        .select(*ATTEMPT_KEY, document)
        .select(
            *ATTEMPT_KEY,
            F.col("document.daily_units").alias("units"),
            F.explode(F.array_remove(F.map_keys("document.daily"), "time")).alias(
                "variable"
            ),
        )
        .select(
            *ATTEMPT_KEY, "variable", F.coalesce(unit, F.lit("unstated")).alias("unit")
        )
        .distinct()
    )
    expected_units = F.create_map(
        *(F.lit(text) for m in MEASURES for text in (m.name, m.unit))
    )
    expected_unit = F.try_element_at(expected_units, F.col("variable"))
    drift = (
        F.when(expected_unit.isNull(), "new_variable")
        .when(expected_unit == F.col("unit"), "none")
        .otherwise("unit_changed")
    )
    return (
        response_variables.groupBy("run_id", "variable", "unit")
        .agg(
            F.count("*").alias("responses"), F.count_distinct("city_id").alias("cities")
        )
        .withColumn("drift", drift)
    )
