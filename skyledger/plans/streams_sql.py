"""DuckDB SQL for the expected output of the jobs in ``streams`` after all input has been processed."""

from skyledger.plans.gold_sql import GOLD_MONTHLY_CITY
from skyledger.plans.loading_sql import GATED_LOAD
from skyledger.plans.shared_sql import (
    RESPONSES_CTE,
    ANY_OUT_OF_RANGE,
    VALID_DATES_CTE,
    MAX_BELOW_MIN,
    MEAN,
    MEAN_TEMPS_CTE,
    MEASURES,
    explode_response_days,
    render_per_measure,
)

INCREMENTAL_LOAD = GATED_LOAD

STREAM_MONTHLY_GOLD = GOLD_MONTHLY_CITY

STREAM_FLATTEN_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT run_id, city_id, attempt, position, observed_date, {MEASURES} FROM {explode_response_days("answers")}
"""

STREAM_CITY_COVERAGE = f"""
WITH {VALID_DATES_CTE},
covered AS (
    SELECT *, observed_date - lag(observed_date) OVER (PARTITION BY city_id ORDER BY observed_date) AS step
    FROM (SELECT DISTINCT city_id, observed_date FROM dated WHERE coalesce({MEASURES}) IS NOT NULL))
SELECT city_id, min(observed_date) AS first_date, max(observed_date) AS latest_date, count(*) AS days_covered,
       latest_date - first_date + 1 - days_covered AS days_missing, count(*) FILTER (step > 1) AS gaps
FROM covered GROUP BY city_id
"""

STREAM_SOURCE_OUTAGES = """
SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start, count(*) AS attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) - count(http_status) AS timeouts, failures > attempts / 2 AS outage
FROM (SELECT DISTINCT * FROM archive_responses) GROUP BY window_start
"""

STREAM_QUALITY_COUNTERS = f"""
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, country, count(*) AS row_count,
       count(*) FILTER ({ANY_OUT_OF_RANGE}) AS out_of_range_rows,
       count(*) FILTER ({render_per_measure("{m} IS NULL", " OR ")}) AS rows_with_nulls,
       count(*) FILTER ({MAX_BELOW_MIN}) AS inverted_rows
FROM bronze_weather GROUP BY hour_start, country
"""

STREAM_ANOMALY_ALERTS = f"""
WITH {MEAN_TEMPS_CTE}, {VALID_DATES_CTE},
baselines AS (
    SELECT city_id, month(observed_date) AS month, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM means GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT value) > 1)
SELECT DISTINCT d.city_id, observed_date, {MEAN} AS value, ({MEAN} - mean) / deviation AS z_score
FROM dated d JOIN baselines b ON b.city_id = d.city_id AND month = month(observed_date)
WHERE {MEAN} BETWEEN -65 AND 55 AND NOT isnan({MEAN}) AND round(abs(z_score), 6) > 3
"""

STREAM_PROVIDER_CHECK = f"""
WITH {VALID_DATES_CTE}
SELECT DISTINCT landing_id, city_id, observed_date, published_at,
       d.{MEAN} AS landed_value, p.{MEAN} AS peer_value
FROM dated d JOIN peer_weather p USING (city_id, observed_date)
WHERE abs(epoch_us(landed_at) - epoch_us(published_at)) <= 168 * 3600000000
  AND isfinite(landed_value) AND isfinite(peer_value) AND round(abs(landed_value - peer_value), 6) > 2
"""
