"""DuckDB SQL equivalents of the ``gold`` queries."""

from skyledger.plans.shared_sql import (
    HIGH,
    LOW,
    MEAN,
    MEASURES,
    RAIN,
    accepted_landings_cte,
    render_per_measure,
    to_exact_decimal,
    mean_two_places,
    merged,
    monthly_gold,
    summary_gold,
    round_two_places,
)

FACT_CITY_JOIN = f"""
SELECT city_id, city_name, country, latitude, longitude, observed_date, {MEASURES}
FROM fact_daily_weather JOIN dim_city USING (city_id)
"""

GOLD_MONTHLY_CITY = monthly_gold()

GOLD_CITY_SUMMARY = summary_gold()

GOLD_REBUILD = f"""
SELECT city_id, strftime(month, '%Y-%m') AS period, city_name, country, days_observed, avg_temp_mean,
       total_precipitation, max_temp, min_temp, avg_max_windspeed
FROM ({GOLD_MONTHLY_CITY})
UNION ALL BY NAME
SELECT *, 'all' AS period FROM ({GOLD_CITY_SUMMARY})
"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {accepted_landings_cte()}, {merged("landed_at, landing_id", new="true", old="false", name="is_loaded")}
{monthly_gold("merged", extra=", bool_or(is_loaded) AS refreshed")}
"""

COUNTRY_ROLLUP = f"""
SELECT country, coalesce(month, year, 'all') AS period, count(DISTINCT city_id) AS cities,
       count(*) AS days_observed,
       {mean_two_places(to_exact_decimal(MEAN))} AS avg_temp_mean,
       {mean_two_places(to_exact_decimal(RAIN))} AS avg_daily_precipitation,
       {round_two_places(f"max({to_exact_decimal(HIGH)})")} AS max_temp,
       {round_two_places(f"min({to_exact_decimal(LOW)})")} AS min_temp
FROM (SELECT *, strftime(observed_date, '%Y') AS year, strftime(observed_date, '%Y-%m') AS month
      FROM fact_daily_weather JOIN dim_city USING (city_id))
GROUP BY country, ROLLUP (year, month)
"""

WARMEST_CITIES = f"""
SELECT row_number() OVER (ORDER BY avg_temp_mean DESC NULLS LAST, city_id) AS position,
       city_id, city_name, country, avg_temp_mean, avg_diurnal_range, total_precipitation
FROM ({GOLD_CITY_SUMMARY})
"""

DIURNAL_RANKING = f"""
SELECT row_number() OVER (ORDER BY avg_diurnal_range NULLS LAST, city_id) AS position,
       city_id, city_name || ' (' || country || ')' AS label, avg_diurnal_range, avg_temp_mean,
       (avg_temp_mean - min(avg_temp_mean) OVER ())
           / coalesce(nullif(max(avg_temp_mean) OVER () - min(avg_temp_mean) OVER (), 0), 1) AS warmth
FROM ({GOLD_CITY_SUMMARY})
"""

MONTHLY_SERIES = f"""
SELECT city_name, count(DISTINCT city_id) AS cities,
       list(struct_pack(month, avg_temp_mean) ORDER BY month, city_id) AS series
FROM ({GOLD_MONTHLY_CITY}) GROUP BY city_name
"""

_VALID_VALUE = "CASE WHEN {m} BETWEEN {low} AND {high} AND NOT isnan({m}) THEN {m} END"
_PROVIDER_DIFF = "stored_{m} - peer_{m}"
_MEDIAN_OFFSET = f"if(count({_PROVIDER_DIFF}) < 30 OR {{i}} > 2, 0, list({_PROVIDER_DIFF} ORDER BY {_PROVIDER_DIFF} NULLS LAST)[(count({_PROVIDER_DIFF}) + 1) // 2])"

BLENDED_DAILY_WEATHER = f"""
WITH ours AS (SELECT city_id, observed_date, {render_per_measure(_VALID_VALUE + " AS stored_{m}")} FROM fact_daily_weather),
theirs AS (
    SELECT city_id, observed_date, {render_per_measure(_VALID_VALUE + " AS peer_{m}")} FROM peer_weather
    QUALIFY row_number() OVER (PARTITION BY city_id, observed_date ORDER BY published_at DESC) = 1),
days AS (SELECT * FROM ours FULL JOIN theirs USING (city_id, observed_date)),
offsets AS (SELECT city_id, {render_per_measure(_MEDIAN_OFFSET + " AS offset_{m}")} FROM days GROUP BY city_id)
SELECT city_id, observed_date, {render_per_measure("coalesce(stored_{m}, peer_{m} + offset_{m}) AS {m}")},
       nullif(concat_ws(', ', {render_per_measure("if(stored_{m} IS NULL AND peer_{m} IS NOT NULL, '{m}', NULL)")}), '') AS from_peer
FROM days JOIN offsets USING (city_id) SEMI JOIN dim_city USING (city_id)
"""
