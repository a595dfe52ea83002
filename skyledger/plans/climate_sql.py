"""DuckDB SQL equivalents of the ``climate`` queries that have an exact expected result."""

from skyledger.plans.shared_sql import (
    HIGH,
    LOW,
    MEAN,
    MEAN_TEMPS_CTE,
    RAIN,
    VALID_EXTREMES,
    to_exact_decimal,
    unpivot_measures,
    mean_two_places,
)

SEASONAL_NORMALS = f"""
SELECT city_id, month(observed_date)::INT AS month_of_year, measure, count(*) AS days,
       count(DISTINCT year(observed_date)) AS years, avg(value) AS mean_value, stddev_samp(value) AS sd_value,
       list(value ORDER BY value)[ceil(5 * days / 100)::INT] AS p05,
       list(value ORDER BY value)[ceil(50 * days / 100)::INT] AS p50,
       list(value ORDER BY value)[ceil(95 * days / 100)::INT] AS p95
FROM {unpivot_measures("fact_daily_weather", "city_id, observed_date")}
WHERE plausible GROUP BY city_id, month_of_year, measure
"""

HEAT_SPELLS = f"""
WITH highs AS (
    SELECT city_id, observed_date, {HIGH} AS high FROM fact_daily_weather
    WHERE {HIGH} BETWEEN -60 AND 60 AND NOT isnan({HIGH})),
thresholds AS (
    SELECT city_id, list(high ORDER BY high)[ceil(9 * count(*) / 10)::INT] AS threshold FROM highs GROUP BY 1),
hot AS (
    SELECT *, observed_date - row_number() OVER (PARTITION BY city_id ORDER BY observed_date)::INT AS spell
    FROM highs JOIN thresholds USING (city_id) WHERE high > threshold)
SELECT city_id, min(observed_date) AS start_date, max(observed_date) AS end_date, count(*)::INT AS days,
       threshold, max(high) AS peak_temp
FROM hot GROUP BY city_id, threshold, spell HAVING days >= 3
"""

ANNUAL_CLIMATE_INDICES = f"""
WITH days AS (
    SELECT *, year(observed_date)::INT AS year, {RAIN} >= 0 AND {RAIN} < 1 AS is_dry,
           observed_date - row_number() OVER (PARTITION BY city_id, is_dry ORDER BY observed_date)::INT AS run
    FROM fact_daily_weather),
sized AS (SELECT *, count(*) OVER (PARTITION BY city_id, year, is_dry, run) AS run_days FROM days)
SELECT city_id, year, count(*) AS days_observed,
       count(*) FILTER ({LOW} >= -70 AND {LOW} < 0) AS frost_days,
       count(*) FILTER ({HIGH} > 25 AND {HIGH} <= 60) AS summer_days,
       count(*) FILTER ({LOW} > 20 AND {LOW} <= 50) AS tropical_nights,
       count(*) FILTER ({RAIN} BETWEEN 1 AND 500) AS wet_days,
       max({RAIN}) FILTER ({RAIN} BETWEEN 0 AND 500) AS wettest_day_mm,
       max(if(is_dry, run_days, 0))::INT AS longest_dry_spell
FROM sized GROUP BY city_id, year
"""

DIURNAL_RANGE_DRIVERS = f"""
WITH ranges AS (
    SELECT city_id, {mean_two_places(f"{to_exact_decimal(HIGH)} - {to_exact_decimal(LOW)}")} AS y
    FROM fact_daily_weather WHERE {VALID_EXTREMES} GROUP BY city_id),
pairs AS (
    SELECT unnest(['coast_km', 'elevation_m', 'abs_latitude']) AS factor,
           unnest([coast_km, elevation_m, abs(latitude)]) AS x, y
    FROM ranges JOIN dim_city USING (city_id) LEFT JOIN city_sites USING (city_id)),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY factor ORDER BY x) + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY factor ORDER BY y) + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS ry
    FROM pairs WHERE isfinite(x))
SELECT factor AS driver, count(x) AS cities,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN corr(rx, ry) END AS rank_correlation
FROM (SELECT unnest(['coast_km', 'elevation_m', 'abs_latitude']) AS factor) LEFT JOIN ranked USING (factor)
GROUP BY factor
"""

_INDEX_ITERATION = """,
levels_{this} AS MATERIALIZED (
    SELECT country, month, count(*) AS cities, avg(value) AS raw_mean, avg(value - city_offset) AS adjusted_mean
    FROM cells JOIN offsets_{previous} USING (city_id) GROUP BY ALL),
offsets_{this} AS MATERIALIZED (
    SELECT city_id, avg(value - adjusted_mean) AS city_offset
    FROM cells JOIN levels_{this} USING (country, month) GROUP BY ALL)"""

COUNTRY_TEMPERATURE_INDEX = f"""
WITH {MEAN_TEMPS_CTE},
cells AS MATERIALIZED (
    SELECT city_id, country, date_trunc('month', observed_date)::DATE AS month, avg(value) AS value
    FROM means JOIN dim_city USING (city_id) GROUP BY ALL HAVING count(*) >= 15),
offsets_0 AS (SELECT DISTINCT city_id, 0 AS city_offset FROM cells)
{"".join(_INDEX_ITERATION.format(previous=i, this=i + 1) for i in range(10))}
SELECT * FROM levels_10
"""

# Regress t on x and y per ``part`` by first partialling x out of both y and t.
_LEAST_SQUARES = """netted AS (
    SELECT *, regr_slope(y, x) OVER whole AS y_on_x, regr_slope(t, x) OVER whole AS t_on_x
    FROM samples WINDOW whole AS (PARTITION BY part)),
models AS (
    SELECT part, regr_slope(t - t_on_x * x, y - y_on_x * x) AS c, t_on_x - c * y_on_x AS b,
           avg(t) - b * avg(x) - c * avg(y) AS a
    FROM netted GROUP BY part, y_on_x, t_on_x HAVING max(y - y_on_x * x) - min(y - y_on_x * x) BETWEEN 1e-6 AND 1e9)"""

SEASONAL_BASELINE_FIT = f"""
WITH {MEAN_TEMPS_CTE},
samples AS (
    SELECT city_id AS part, value AS t, (observed_date - DATE '1970-01-01') * 2 * pi() / 365.25 AS angle,
           cos(angle) AS x, sin(angle) AS y
    FROM means),
{_LEAST_SQUARES}
SELECT part AS city_id, count(*) AS days, a AS annual_mean, sqrt(b * b + c * c) AS amplitude,
       sqrt(avg((t - a - b * x - c * y) ** 2)) AS rmse
FROM samples JOIN models USING (part) GROUP BY part, a, b, c HAVING days >= 365
"""

IMPUTE_MEAN_TEMPERATURE = f"""
WITH usable AS (SELECT *, 0 AS part FROM fact_daily_weather WHERE {VALID_EXTREMES}),
samples AS (SELECT part, {HIGH} AS x, {LOW} AS y, {MEAN} AS t FROM usable WHERE t BETWEEN y AND x),
{_LEAST_SQUARES}
SELECT city_id, observed_date, {HIGH}, {LOW},
       coalesce(a + b * {HIGH} + c * {LOW}, ({HIGH} + {LOW}) / 2) AS estimated_mean
FROM usable LEFT JOIN models USING (part) WHERE {MEAN} IS NULL OR isnan({MEAN})
"""
