"""DuckDB SQL equivalents of the queries in ``ingest``."""

from skyledger.plans.shared_sql import (
    RESPONSES_CTE,
    ARCHIVE_QUERY,
    CONFIGURED_CITIES_CTE,
    MAX_BELOW_MIN,
    JSON_NUMBER_TYPES,
    MEASURES,
    OUT_OF_RANGE,
    PASSES_QUALITY_GATE,
    RAIN,
    UNIQUE_KEYS,
    WIND,
    explode_response_days,
    render_per_measure,
    merged,
    try_parse_date,
    summary_gold,
    utc_day,
)

_WINDOWS = f"""windows AS (
    SELECT *, coalesce(end_arg, {utc_day("started_at")} - 6) AS end_date,
           coalesce(start_arg, end_date - coalesce(days_arg, 1) + 1) AS start_date
    FROM run_requests),
runs AS (SELECT * FROM windows WHERE start_date <= end_date)"""

_FETCHED = f"""{CONFIGURED_CITIES_CTE}, {RESPONSES_CTE},
payloads AS (
    SELECT * FROM answers
    WHERE attempt BETWEEN 1 AND 4 AND http_status = 200 AND list_contains(json_keys(doc), 'daily')
    QUALIFY row_number() OVER (PARTITION BY run_id, city_id ORDER BY attempt) = 1),
flat AS (SELECT * FROM {explode_response_days("payloads")} JOIN configured USING (city_id))"""

_BRONZE_COLUMNS = (
    f"city_id, city_name, country, latitude, longitude, observed_date, {MEASURES}"
)

_FAILURE_MESSAGE = """city_name || ': ' || CASE
    WHEN body IS NULL THEN 'failed to fetch ' || city_name
    WHEN fault[1] = 'missing_variable' THEN 'missing variable ' || fault[2] || ' for ' || city_name
    WHEN fault[1] = 'not_numeric' THEN 'bad value in ' || fault[2] || ' for ' || city_name
    ELSE 'length mismatch for ' || fault[2] || ' in ' || city_name || ': ' || fault[3]
         || ' values against ' || dates || ' dates' END"""

_OUTCOMES = f"""{_WINDOWS}, {_FETCHED},
batches AS (
    SELECT run_id, count(*) AS size, count(*) > count({try_parse_date()}) AS bad_dates,
           concat_ws(', ', CASE WHEN NOT {UNIQUE_KEYS} THEN 'unique_city_date' END,
                     {render_per_measure("CASE WHEN bool_or(" + OUT_OF_RANGE + ") THEN 'range_{m}' END")},
                     CASE WHEN bool_or({MAX_BELOW_MIN}) THEN 'max_not_below_min' END) AS failed_checks
    FROM flat JOIN runs USING (run_id) GROUP BY run_id),
failed AS (
    SELECT run_id, count({_FAILURE_MESSAGE}) AS cities, string_agg({_FAILURE_MESSAGE}, '; ' ORDER BY entry_no) AS failures
    FROM (SELECT * FROM runs, configured) LEFT JOIN payloads USING (run_id, city_id) GROUP BY run_id),
outcomes AS (
    SELECT *, start_date AS target_start, end_date AS target_end, coalesce(cities, 0) AS failed_cities,
           CASE WHEN start_date > end_date THEN NULL WHEN size IS NULL THEN 'not_empty'
                ELSE nullif(failed_checks, '') END AS blocked_by,
           CASE WHEN failed_checks = '' AND NOT bad_dates THEN 'succeeded' ELSE 'failed' END AS status,
           CASE WHEN status = 'succeeded' THEN size ELSE 0 END AS rows_loaded
    FROM windows LEFT JOIN batches USING (run_id) LEFT JOIN failed USING (run_id))"""


def _facts_after_runs(run_filter: str) -> str:
    return f"""{_WINDOWS}, {_FETCHED},
    accepted AS (
        SELECT * REPLACE ({try_parse_date()} AS observed_date) FROM flat JOIN runs USING (run_id)
        WHERE ({run_filter}) AND run_id IN (SELECT run_id FROM flat GROUP BY run_id HAVING {PASSES_QUALITY_GATE})),
    {merged("started_at, run_id")}"""


DAILY_INGEST_RUN = f"""
WITH {_OUTCOMES}
SELECT run_id, target_start, target_end, status, rows_loaded, failed_cities, blocked_by FROM outcomes
"""

RUN_LOG_APPEND = f"""
WITH {_OUTCOMES}
SELECT run_id, started_at, target_start, target_end, rows_loaded, status,
       CASE WHEN start_date <= end_date THEN blocked_by IS NULL END AS quality_passed,
       left(CASE WHEN start_date > end_date THEN 'end ' || end_date || ' precedes start ' || start_date
                 WHEN status = 'failed' THEN 'blocked by ' || coalesce(blocked_by, 'real_dates')
                 ELSE coalesce(failures, 'ok') END, 500) AS message
FROM outcomes
"""

BACKFILL_RUN = f"""
WITH {_facts_after_runs("start_arg IS NOT NULL OR days_arg > 1")}
SELECT * EXCLUDE (origin) FROM merged
"""

INGEST_RESTART = f"""
WITH {_facts_after_runs("true")},
dimension AS (
    SELECT * EXCLUDE (entry_no) FROM configured
    UNION ALL SELECT * FROM dim_city ANTI JOIN configured USING (city_id))
{summary_gold("merged", "dimension")}
"""

RUN_WINDOW = f"""
WITH {_WINDOWS}, {CONFIGURED_CITIES_CTE},
newest AS (SELECT * FROM windows ORDER BY started_at DESC, run_id DESC LIMIT 1),
needed AS (
    SELECT run_id, city_id, coalesce(max(observed_date) + 1, start_date) AS start_date, end_date
    FROM newest, (configured LEFT JOIN fact_daily_weather USING (city_id))
    GROUP BY run_id, city_id, newest.start_date, end_date)
SELECT *, CASE WHEN start_date > end_date THEN 'end ' || end_date || ' precedes start ' || start_date END
    AS window_error
FROM needed
"""

_SNOW_DEPTH_PATH = "'$.daily.snow_depth'"
_MEASURE_STATS = """SELECT run_id, '{m}' AS measure, count(*) AS batch_rows, count(*) - count({m}) AS null_rows,
    count(*) FILTER ({m} NOT BETWEEN {low} AND {high}) AS outside, count({m}) FILTER (is_stored) AS stored
    FROM ranked GROUP BY run_id"""

INGEST_ADDED_MEASURE = f"""
WITH {_WINDOWS}, {_FETCHED},
with_snow AS (
    SELECT *, doc ->> '$.daily.snow_depth[*]' AS depths FROM payloads
    WHERE coalesce(json_type(doc, {_SNOW_DEPTH_PATH}), 'NULL') = 'NULL'
       OR json_type(doc, {_SNOW_DEPTH_PATH}) = 'ARRAY' AND json_array_length(doc, {_SNOW_DEPTH_PATH}) = dates
          AND list_has_all({JSON_NUMBER_TYPES}, json_type(doc, '$.daily.snow_depth[*]'))),
batch AS (
    SELECT *, try_cast(depths[position] AS DOUBLE) AS snow_depth
    FROM {explode_response_days("with_snow")} JOIN configured USING (city_id) JOIN runs USING (run_id)),
succeeded AS (
    SELECT run_id FROM batch GROUP BY run_id
    HAVING {PASSES_QUALITY_GATE} AND count(*) FILTER (snow_depth NOT BETWEEN 0 AND 50) = 0),
ranked AS (
    SELECT *, is_loaded AND row_number() OVER (
        PARTITION BY city_id, observed_date ORDER BY is_loaded DESC, started_at DESC, run_id DESC) = 1 AS is_stored
    FROM (SELECT *, run_id IN (FROM succeeded) AS is_loaded FROM batch)),
figures AS ({render_per_measure(_MEASURE_STATS, " UNION ALL ")} UNION ALL {_MEASURE_STATS.format(m="snow_depth", low=0, high=50)})
SELECT run_id, measure, if(run_id IN (FROM succeeded), 'succeeded', 'failed') AS status,
       coalesce(batch_rows, 0) AS batch_rows, coalesce(null_rows, 0) AS null_rows,
       coalesce(outside, 0) AS out_of_range_rows, coalesce(stored, 0) AS stored_values
FROM (SELECT run_id, unnest([{render_per_measure("'{m}'")}, 'snow_depth']) AS measure FROM run_requests)
LEFT JOIN figures USING (run_id, measure)
"""

REQUEST_TABLE = f"""
WITH {_WINDOWS}, {CONFIGURED_CITIES_CTE}
SELECT run_id, city_id, start_date, end_date, {ARCHIVE_QUERY} AS query FROM runs, configured
"""

FETCH_PAYLOADS = f"""
WITH {_FETCHED}
SELECT run_id, city_id, coalesce(good.attempt, 4) AS attempts, [0, 2, 6, 14][attempts] AS waited_seconds,
       good.body AS payload,
       CASE WHEN good.body IS NOT NULL THEN NULL WHEN fourth.http_status IS NULL THEN 'timeout'
            WHEN fourth.http_status <> 200 THEN 'http_error' WHEN fourth.doc IS NULL THEN 'bad_json'
            ELSE 'no_daily' END AS error
FROM (SELECT DISTINCT run_id, city_id FROM archive_responses)
LEFT JOIN payloads good USING (run_id, city_id)
LEFT JOIN (SELECT * FROM answers WHERE attempt = 4) fourth USING (run_id, city_id)
"""

PAYLOAD_CONTRACT = f"""
WITH {RESPONSES_CTE},
judged AS (
    SELECT *, coalesce(json_type(doc, '$.daily') = 'OBJECT', false) AS has_daily
    FROM answers WHERE http_status = 200)
SELECT run_id, city_id, attempt,
       CASE WHEN doc IS NULL THEN 'bad_json' WHEN NOT has_daily THEN 'no_daily'
            ELSE coalesce(fault[1], 'ok') END AS verdict,
       CASE WHEN has_daily THEN fault[2] END AS measure,
       CASE WHEN has_daily THEN dates END AS date_count,
       fault[3]::INT AS value_count
FROM judged
"""

ATTACH_CITY = f"""
WITH {_FETCHED}
SELECT run_id, city_id, city_name, country, latitude, longitude, body AS payload
FROM payloads JOIN configured USING (city_id)
"""

FLATTEN_PAYLOADS = (
    f"WITH {_FETCHED} SELECT run_id, position, {_BRONZE_COLUMNS} FROM flat"
)

ISOLATE_FAILURES = f"""
WITH {_FETCHED},
asked AS (SELECT * FROM (SELECT DISTINCT run_id FROM archive_responses), configured)
SELECT run_id, city_id, CASE WHEN fault IS NULL THEN coalesce(dates, 0) ELSE 0 END::BIGINT AS rows_kept,
       {_FAILURE_MESSAGE} AS failure
FROM asked LEFT JOIN payloads USING (run_id, city_id)
"""

BRONZE_WRITE = f"""
WITH {_WINDOWS}, {_FETCHED}
SELECT 'weather_' || start_date || '_' || end_date AS landing, {_BRONZE_COLUMNS}
FROM flat JOIN runs USING (run_id)
QUALIFY rank() OVER (PARTITION BY start_date, end_date ORDER BY started_at DESC, run_id DESC) = 1
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {RESPONSES_CTE},
variables AS (
    SELECT run_id, city_id, doc, unnest(json_keys(doc, '$.daily')) AS variable
    FROM answers WHERE http_status = 200),
mentions AS (
    SELECT run_id, city_id, variable,
           CASE WHEN json_type(doc, '/daily_units/' || variable) = 'VARCHAR'
                THEN doc ->> ('/daily_units/' || variable) ELSE 'unstated' END AS unit
    FROM variables WHERE variable <> 'time')
SELECT run_id, variable, unit, count(*) AS responses, count(DISTINCT city_id) AS cities,
       CASE WHEN variable NOT IN ({render_per_measure("'{m}'")}) THEN 'new_variable'
            WHEN unit = CASE variable WHEN '{RAIN}' THEN 'mm' WHEN '{WIND}' THEN 'km/h' ELSE '°C' END
            THEN 'none' ELSE 'unit_changed' END AS drift
FROM mentions GROUP BY run_id, variable, unit
"""

SOURCE_RELIABILITY = """
SELECT run_id, count(DISTINCT city_id) AS cities, count(*) AS attempts,
       count(DISTINCT city_id) FILTER (attempt > 1) AS retried_cities,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) + 1) // 2] AS median_ms,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 19 + 19) // 20] AS p95_ms
FROM (SELECT DISTINCT * FROM archive_responses) GROUP BY run_id
"""
