"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``landing_zone``."""

from skyledger.plans.shared_sql import (
    HAS_INVALID_VALUES,
    VALID_DATES_CTE,
    MAX_BELOW_MIN,
    MEAN,
    MEASURES,
    OUT_OF_RANGE,
    WIND,
    accepted_landings_cte,
    render_per_measure,
    unpivot_measures,
    try_parse_date,
    utc_day,
)

LANDING_WINDOW_AUDIT = f"""
WITH marked AS (
    SELECT *, coalesce({try_parse_date()} BETWEEN range_start AND range_end, false) AS is_asked
    FROM bronze_weather JOIN landings USING (landing_id)),
cities AS (
    SELECT landing_id, count(*) FILTER (NOT is_asked) AS strays,
           greatest(range_end - range_start + 1, 0) - count(DISTINCT observed_date) FILTER (is_asked) AS lacking
    FROM marked GROUP BY landing_id, range_start, range_end, city_id)
SELECT landing_id, sum(strays)::BIGINT AS stray_rows, count(nullif(lacking, 0)) AS short_cities,
       sum(lacking)::BIGINT AS missing_days
FROM cities GROUP BY landing_id HAVING stray_rows > 0 OR short_cities > 0
"""

SETTLING_LAG = f"""
WITH {VALID_DATES_CTE},
aged AS (
    SELECT *, ({utc_day("landed_at")} - observed_date)::INT AS age_days,
           first({MEAN}) OVER (PARTITION BY city_id, observed_date, isfinite({MEAN})
                               ORDER BY landed_at DESC, landing_id DESC, {MEAN} DESC) AS final_value
    FROM dated)
SELECT age_days, count(*) AS row_count, count(*) FILTER (coalesce({MEASURES}) IS NULL) AS empty_rows,
       count(*) FILTER (isfinite({MEAN})) AS valued_rows,
       count(*) FILTER (isfinite({MEAN}) AND {MEAN} <> final_value) AS changed_rows
FROM aged GROUP BY age_days
"""

OBSERVATION_REVISIONS = f"""
WITH {accepted_landings_cte()}
SELECT city_id, observed_date, landing_id, measure, lag(landing_id) OVER history AS previous_landing_id,
       lag(value) OVER history AS old_value, value AS new_value
FROM {unpivot_measures("accepted", "city_id, observed_date, landing_id, landed_at")}
WINDOW history AS (PARTITION BY city_id, observed_date, measure ORDER BY landed_at, landing_id)
QUALIFY previous_landing_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

GATE_COST_BY_CHECK = f"""
WITH counts AS (
    SELECT landing_id, count(*) AS size, count(*) - count(DISTINCT (city_id, observed_date)) AS unique_city_date,
           {render_per_measure("count(*) FILTER (" + OUT_OF_RANGE + ") AS range_{m}")},
           count(*) FILTER ({MAX_BELOW_MIN}) AS max_not_below_min, count(*) - count({try_parse_date()}) AS real_dates
    FROM bronze_weather GROUP BY landing_id),
broken AS (
    SELECT *, count(*) OVER (PARTITION BY landing_id) = 1 AS is_only
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (landing_id, size)) INTO NAME name VALUE faults) WHERE faults > 0)
SELECT name, count(*) AS landings_rejected, sum(size)::BIGINT AS rows_rejected,
       sum(faults)::BIGINT AS rows_at_fault, sum(if(is_only, size, 0))::BIGINT AS rows_freed
FROM broken GROUP BY name
"""

DAYS_LOST_TO_GATE = f"""
WITH {accepted_landings_cte()}
SELECT city_id, observed_date, count(DISTINCT landing_id) AS rejected_landings,
       bool_or(coalesce({MEASURES}) IS NOT NULL AND NOT {HAS_INVALID_VALUES}) AS recoverable
FROM dated
ANTI JOIN accepted USING (city_id, observed_date)
ANTI JOIN fact_daily_weather USING (city_id, observed_date)
GROUP BY city_id, observed_date
"""

_BY_MONTH = "city_id, month(observed_date) AS month"

UNIT_CHANGE_SUSPECTS = f"""
WITH {VALID_DATES_CTE},
normals AS (
    SELECT city_id, month, measure, avg(value) AS normal
    FROM {unpivot_measures("fact_daily_weather", _BY_MONTH, [MEAN, WIND])} WHERE plausible GROUP BY ALL)
SELECT landing_id, measure, count(*) AS pairs, avg(value) AS landed_mean, avg(normal) AS normal_mean,
       round(abs(landed_mean - if(measure = '{WIND}', normal_mean / 3.6, 1.8 * normal_mean + 32)), 6)
           < round(abs(landed_mean - normal_mean), 6) AS suspect
FROM {unpivot_measures("dated", f"landing_id, {_BY_MONTH}", [MEAN, WIND])} JOIN normals USING (city_id, month, measure)
WHERE isfinite(value) GROUP BY landing_id, measure
"""
