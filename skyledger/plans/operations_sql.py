"""DuckDB SQL equivalents of the queries in ``operations``."""

from skyledger.plans.shared_sql import (
    ARCHIVE_QUERY,
    CONFIGURED_CITIES_CTE,
    TODAY,
    utc_day,
)

STATUS_SUMMARY = f"""
SELECT count(*) AS fact_rows, (SELECT count(*) FROM dim_city) AS cities, max(observed_date) AS latest_date,
       ({TODAY} - max(observed_date))::INT AS freshness_days
FROM fact_daily_weather
"""

LATEST_DATE = f"SELECT latest_date FROM ({STATUS_SUMMARY})"

FRESHNESS_DAYS = f"SELECT freshness_days FROM ({STATUS_SUMMARY})"

RECENT_RUNS = """
SELECT row_number() OVER (ORDER BY started_at DESC, run_id)::INT AS position, run_id,
       strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d %H:%M') AS run_started, status,
       rows_loaded::BIGINT AS rows_loaded, CASE WHEN quality_passed THEN 'pass' ELSE 'FAIL' END AS quality
FROM run_log QUALIFY position <= 5
"""

STATUS_REPORT = f"SELECT * FROM ({RECENT_RUNS}), ({STATUS_SUMMARY})"

CITY_FRESHNESS = f"""
SELECT city_id, max(observed_date) AS latest_date, ({TODAY} - latest_date)::INT AS freshness_days,
       (({LATEST_DATE}) - max(observed_date))::INT AS days_behind_warehouse,
       freshness_days IS NULL OR freshness_days > 6 AS stale
FROM dim_city LEFT JOIN fact_daily_weather USING (city_id) GROUP BY city_id
"""

MISSING_DATES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(observed_date), max(observed_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_daily_weather)
SELECT city_id, day AS missing_date FROM dim_city, calendar
EXCEPT SELECT city_id, observed_date FROM fact_daily_weather
"""

BACKFILL_PLAN = f"""
WITH {CONFIGURED_CITIES_CTE},
wanted AS (
    SELECT city_id,
           unnest(generate_series(coalesce(min(observed_date), {TODAY} - 6 - 119), {TODAY} - 6, INTERVAL 1 DAY))
               ::DATE AS day
    FROM configured LEFT JOIN fact_daily_weather USING (city_id) GROUP BY city_id),
missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY city_id ORDER BY day)::INT AS gap
    FROM (SELECT * FROM wanted EXCEPT SELECT city_id, observed_date FROM fact_daily_weather))
SELECT city_id, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
FROM missing GROUP BY city_id, gap
"""

BACKFILL_REQUESTS = f"""
WITH {CONFIGURED_CITIES_CTE},
openers AS (
    SELECT *, CASE WHEN start_date - lag(end_date) OVER in_order <= 31 THEN NULL ELSE start_date END AS opens
    FROM ({BACKFILL_PLAN}) WINDOW in_order AS (PARTITION BY city_id ORDER BY start_date)),
windows AS (
    SELECT city_id, opened AS start_date, max(end_date) AS end_date, sum(days)::BIGINT AS missing_days
    FROM (SELECT *, max(opens) OVER (PARTITION BY city_id ORDER BY start_date) AS opened FROM openers)
    GROUP BY city_id, opened)
SELECT windows.*, {ARCHIVE_QUERY} AS query FROM windows JOIN configured USING (city_id)
"""

ORPHANS_AND_IDLE_CITIES = """
WITH ids AS (
    SELECT city_id, city_id IN (SELECT city_id FROM dim_city) AS in_dimension,
           city_id IN (SELECT city_id FROM city_config) AS in_config
    FROM (SELECT city_id FROM fact_daily_weather UNION SELECT city_id FROM dim_city
          UNION SELECT city_id FROM city_config))
SELECT ids.*, count(observed_date) AS fact_rows,
       min(observed_date) AS first_date, max(observed_date) AS last_date
FROM ids LEFT JOIN fact_daily_weather USING (city_id)
GROUP BY ALL HAVING NOT in_dimension OR NOT in_config OR fact_rows = 0
"""

RUN_HEALTH = f"""
WITH days AS (
    SELECT {utc_day("started_at")} AS day, count(*) AS runs,
           count(*) FILTER (status = 'succeeded') AS succeeded,
           count(*) FILTER (status = 'succeeded' AND message <> 'ok') AS partial,
           count(*) FILTER (NOT quality_passed) AS blocked, count(*) - count(finished_at) AS unfinished,
           sum(coalesce(rows_loaded, 0))::BIGINT AS rows_loaded,
           max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS longest_seconds
    FROM run_log GROUP BY day)
SELECT *, sum(succeeded) OVER week / sum(runs) OVER week AS success_rate_7d
FROM days WINDOW week AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
"""

RUN_FAILURE_CAUSES = f"""
WITH failures AS (
    SELECT *, starts_with(message, 'blocked by ') AS is_check,
           list_filter(['failed to fetch', 'missing variable', 'length mismatch'],
                       lambda kind: contains(message, kind)) AS kinds
    FROM run_log WHERE message NOT IN ('', 'ok')),
causes AS (
    SELECT run_id, {utc_day("started_at")} AS day, if(is_check, 'check', 'source') AS kind,
           unnest(if(is_check, string_split(message[12:], ', '), if(kinds = [], ['other'], kinds))) AS cause
    FROM failures)
SELECT kind, cause, count(DISTINCT run_id) AS runs, min(day) AS first_day, max(day) AS last_day
FROM causes WHERE cause <> '' GROUP BY kind, cause
"""
