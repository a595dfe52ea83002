"""DuckDB SQL equivalents of the queries in ``quality``."""

from skyledger.plans.shared_sql import (
    MAX_BELOW_MIN,
    MEASURES,
    OUT_OF_RANGE,
    render_per_measure,
    try_parse_date,
    utc_day,
)

_COUNTERS = f"""count(*) AS n, count(*) - count(DISTINCT (city_id, observed_date)) AS repeats,
    count(DISTINCT city_id) AS seen, count(*) FILTER ({MAX_BELOW_MIN}) AS inverted,
    {render_per_measure("count(*) FILTER (" + OUT_OF_RANGE + ") AS outside_{i}, count(*) - count({m}) AS nulls_{i}")}"""

_MEASURE_RESULTS = """
    SELECT *, {i} + 3, 'range_{m}', outside_{i} = 0, true,
           'expected {low}.0 to {high}.0; ' || outside_{i} || ' rows outside', outside_{i} FROM filled
    UNION ALL
    SELECT *, {i} + 8, 'nulls_{m}', nulls_{i} * 10 <= n, false,
           printf('%d nulls (%.1f%%), tolerance 10%%', nulls_{i}, nulls_{i} / n * 100), nulls_{i} FROM filled"""

_RESULTS = f"""filled AS (SELECT * FROM batches WHERE n > 0),
results AS (
    SELECT *, 1 AS ordinal, 'not_empty' AS name, n > 0 AS passed, true AS blocking,
           n || ' rows received' AS detail, 0::BIGINT AS failing_rows FROM batches
    UNION ALL
    SELECT *, 2, 'unique_city_date', repeats = 0, true,
           repeats || ' duplicate (city_id, observed_date) pairs', repeats FROM filled
    UNION ALL {render_per_measure(_MEASURE_RESULTS, " UNION ALL ")}
    UNION ALL
    SELECT *, 13, 'max_not_below_min', inverted = 0, true,
           inverted || ' rows where max temperature is below min', inverted FROM filled
    UNION ALL
    SELECT *, 14, 'completeness_cities', seen = expected_cities, false,
           seen || ' of ' || expected_cities || ' cities present', greatest(expected_cities - seen, 0)
    FROM filled WHERE expected_cities IS NOT NULL)"""

_LANDING_RESULTS = f"""batches AS (
    SELECT * REPLACE (coalesce(n, 0) AS n)
    FROM landings LEFT JOIN (SELECT landing_id, {_COUNTERS} FROM bronze_weather GROUP BY 1) USING (landing_id)),
{_RESULTS}"""

QUALITY_SUITE = f"""
WITH {_LANDING_RESULTS}
SELECT landing_id, ordinal, name, passed, blocking, detail, failing_rows FROM results
"""

QUALITY_VERDICT = f"""
WITH {_LANDING_RESULTS}
SELECT landing_id, n AS row_count, bool_and(r.passed OR NOT blocking) AS passed,
       'blocked by ' || string_agg(name, ', ' ORDER BY ordinal) FILTER (blocking AND NOT r.passed)
           AS blocked_reason,
       string_agg(name, ', ' ORDER BY ordinal) FILTER (NOT blocking AND NOT r.passed) AS warnings
FROM results r GROUP BY landing_id, n
"""

QUALITY_WARNINGS = f"""
SELECT landing_id, name, detail, failing_rows FROM ({QUALITY_SUITE}) WHERE NOT passed AND NOT blocking
"""

BLOCKED_REASON = (
    f"SELECT landing_id, blocked_reason FROM ({QUALITY_VERDICT}) WHERE NOT passed"
)

QUALITY_REPORT_JSON = f"""
WITH {_LANDING_RESULTS}
SELECT landing_id, strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%S+00:00') AS checked_at,
       n AS row_count, bool_and(r.passed OR NOT blocking) AS passed,
       list(struct_pack(name, passed := r.passed, blocking, detail, failing_rows) ORDER BY ordinal) AS results
FROM results r GROUP BY landing_id, started_at, n
"""

FAILING_ROWS_QUARANTINE = f"""
SELECT landing_id, city_id, observed_date, {MEASURES},
       concat_ws(', ', CASE WHEN count(*) OVER same_key > 1 THEN 'unique_city_date' END,
                 {render_per_measure("CASE WHEN " + OUT_OF_RANGE + " THEN 'range_{m}' END")},
                 CASE WHEN {MAX_BELOW_MIN} THEN 'max_not_below_min' END) AS failed_checks
FROM bronze_weather WINDOW same_key AS (PARTITION BY landing_id, city_id, observed_date)
QUALIFY failed_checks <> ''
"""

KEY_CONSTRAINTS = f"""
WITH numbered AS (
    SELECT landing_id, observed_date, {try_parse_date()} IS NOT NULL AS is_real,
           row_number() OVER (PARTITION BY landing_id, city_id, observed_date) AS copy
    FROM bronze_weather)
SELECT landing_id, count(*) AS row_count, count(*) - count(observed_date) AS null_dates,
       count(observed_date) FILTER (NOT is_real) AS bad_dates,
       count(*) FILTER (is_real AND copy = 2) AS repeated_keys,
       count(*) FILTER (is_real AND copy > 1) AS surplus_rows
FROM numbered GROUP BY landing_id HAVING bool_or(NOT is_real OR copy > 1)
"""

STORED_FACTS_AUDIT = f"""
WITH batches AS (SELECT {_COUNTERS}, (SELECT count(*) FROM dim_city) AS expected_cities FROM fact_daily_weather),
{_RESULTS}
SELECT ordinal, name, passed, blocking, failing_rows FROM results
"""

CHECK_FAILURE_TREND = f"""
WITH {_LANDING_RESULTS}
SELECT {utc_day("started_at")} AS day, name, count(*) AS landings_checked,
       count(*) FILTER (NOT passed) AS landings_failed, landings_failed / landings_checked AS failure_rate
FROM results GROUP BY day, name
"""


def _single_check_sql(check_name: str) -> str:
    return (
        f"SELECT * EXCLUDE (ordinal) FROM ({QUALITY_SUITE}) WHERE name = '{check_name}'"
    )


NOT_EMPTY = _single_check_sql("not_empty")
UNIQUE_CITY_DATE = _single_check_sql("unique_city_date")
RANGE_TEMPERATURE_2M_MAX = _single_check_sql("range_temperature_2m_max")
RANGE_TEMPERATURE_2M_MIN = _single_check_sql("range_temperature_2m_min")
RANGE_TEMPERATURE_2M_MEAN = _single_check_sql("range_temperature_2m_mean")
RANGE_PRECIPITATION_SUM = _single_check_sql("range_precipitation_sum")
RANGE_WINDSPEED_10M_MAX = _single_check_sql("range_windspeed_10m_max")
NULLS_TEMPERATURE_2M_MAX = _single_check_sql("nulls_temperature_2m_max")
NULLS_TEMPERATURE_2M_MIN = _single_check_sql("nulls_temperature_2m_min")
NULLS_TEMPERATURE_2M_MEAN = _single_check_sql("nulls_temperature_2m_mean")
NULLS_PRECIPITATION_SUM = _single_check_sql("nulls_precipitation_sum")
NULLS_WINDSPEED_10M_MAX = _single_check_sql("nulls_windspeed_10m_max")
MAX_NOT_BELOW_MIN = _single_check_sql("max_not_below_min")
COMPLETENESS_CITIES = _single_check_sql("completeness_cities")
