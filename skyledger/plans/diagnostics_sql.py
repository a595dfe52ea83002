"""DuckDB SQL equivalents of the ``diagnostics`` queries, except ``level_shifts``."""

from skyledger.plans.shared_sql import (
    HIGH,
    LOW,
    MEAN,
    MEAN_TEMPS_CTE,
    RAIN,
    WIND,
    render_per_measure,
    unpivot_measures,
)

_KEY = "city_id, observed_date"
_READINGS = unpivot_measures("fact_daily_weather", _KEY)

_PEER = f"""peer AS (
    SELECT * FROM peer_weather QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY published_at DESC) = 1)"""

_PAIRS = f"""{_PEER},
pairs AS (
    SELECT {_KEY}, measure, s.value AS ours, p.value AS theirs, s.plausible AND p.plausible AS plausible,
           s.measure IS NOT NULL AS is_stored, p.measure IS NOT NULL AS is_published
    FROM {_READINGS} s FULL JOIN {unpivot_measures("peer", _KEY)} p USING ({_KEY}, measure))"""

_DISTANCES = """placed AS (
    SELECT city_id, radians(latitude) AS north, radians(longitude) AS east FROM dim_city
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
distances AS (
    SELECT a.city_id, b.city_id AS other_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
           )))) AS metres
    FROM placed a JOIN placed b ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01)"""

SPARSE_STATIONS = f"""
WITH runs AS (
    SELECT *, observed_date
              - row_number() OVER (PARTITION BY city_id, measure, value IS NULL ORDER BY observed_date)::INT AS run
    FROM {_READINGS}),
sized AS (SELECT *, count(*) OVER (PARTITION BY city_id, measure, value IS NULL, run) AS run_days FROM runs)
SELECT city_id, measure, count(*) AS days_observed, count(*) - count(value) AS null_days,
       null_days / days_observed AS null_ratio, max(run_days) FILTER (value IS NULL) AS longest_null_run,
       max(observed_date) FILTER (value IS NOT NULL) AS last_value_date
FROM sized GROUP BY city_id, measure HAVING null_days * 10 > days_observed
"""

STUCK_SENSORS = f"""
WITH runs AS (
    SELECT *, observed_date
              - row_number() OVER (PARTITION BY city_id, measure, value ORDER BY observed_date)::INT AS run
    FROM {_READINGS} WHERE isfinite(value) AND NOT (measure = '{RAIN}' AND value = 0))
SELECT city_id, measure, min(observed_date) AS start_date, max(observed_date) AS end_date,
       count(*)::INT AS days, value
FROM runs GROUP BY city_id, measure, value, run HAVING days >= 5
"""

HISTORY_ANOMALIES = f"""
SELECT {_KEY}, measure, value, count(*) OVER history AS history_days, avg(value) OVER history AS history_mean,
       stddev_samp(value) OVER history AS history_sd, (value - history_mean) / history_sd AS z_score
FROM {unpivot_measures("fact_daily_weather", _KEY, [HIGH, LOW, MEAN])} WHERE plausible
WINDOW history AS (PARTITION BY city_id, measure ORDER BY observed_date
                   RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_days >= 20 AND min(value) OVER history < max(value) OVER history AND round(abs(z_score), 6) > 3
"""

GAP_FILL = f"""
WITH {MEAN_TEMPS_CTE},
steps AS (
    SELECT city_id, observed_date AS previous_date, lead(observed_date) OVER by_day AS next_date,
           value, lead(value) OVER by_day AS next_value, next_date - previous_date AS apart
    FROM means WINDOW by_day AS (PARTITION BY city_id ORDER BY observed_date) QUALIFY apart <= 7),
days AS (SELECT *, unnest(range(1, apart))::INT AS step FROM steps)
SELECT d.city_id, previous_date + step AS observed_date, previous_date, next_date,
       (value * (apart - step) + next_value * step) / apart AS estimate, f.city_id IS NOT NULL AS row_exists
FROM days d LEFT JOIN fact_daily_weather f ON f.city_id = d.city_id AND f.observed_date = previous_date + step
"""

NEIGHBOUR_CHECK = f"""
WITH {MEAN_TEMPS_CTE}, {_DISTANCES},
nearest AS (
    SELECT * FROM distances WHERE city_id <> other_id AND metres <= 50000
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY metres, other_id) <= 5)
SELECT own.*, count(*)::INT AS neighbours, median(other.value) AS neighbour_median
FROM means own
JOIN nearest ON nearest.city_id = own.city_id
JOIN means other ON other.city_id = other_id AND other.observed_date = own.observed_date
GROUP BY ALL HAVING neighbours >= 2 AND round(abs(own.value - neighbour_median), 6) > 5
"""

COLOCATED_CITY_GROUPS = f"""
WITH RECURSIVE {_DISTANCES},
links AS MATERIALIZED (SELECT city_id, other_id FROM distances WHERE metres <= 5000),
reached AS (
    SELECT city_id, city_id AS member FROM dim_city
    UNION
    SELECT r.city_id, other_id FROM reached r JOIN links ON links.city_id = member)
SELECT city_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY city_id
"""

PROVIDER_RECONCILIATION = f"""
WITH {_PAIRS},
judged AS (
    SELECT *, CASE WHEN isfinite(ours) AND isfinite(theirs) THEN round(abs(ours - theirs), 6)
                   > CASE measure WHEN '{RAIN}' THEN 5 WHEN '{WIND}' THEN 10 ELSE 2 END END AS differs
    FROM pairs)
SELECT {_KEY},
       CASE WHEN NOT is_published THEN 'stored_only' WHEN NOT is_stored THEN 'peer_only'
            WHEN bool_or(differs) THEN 'differ' WHEN count(differs) = 0 THEN 'incomparable'
            ELSE 'agree' END AS status,
       count(differs)::INT AS compared,
       string_agg(measure, ', ' ORDER BY list_position([{render_per_measure("'{m}'")}], measure)) FILTER (differs) AS differing
FROM judged GROUP BY {_KEY}, is_stored, is_published
"""

PROVIDER_BIAS = f"""
WITH {_PAIRS}
SELECT city_id, measure, count(*) AS pairs, avg(ours) AS stored_mean, avg(theirs) AS peer_mean,
       avg(abs(ours - theirs)) AS mean_abs_diff, sqrt(avg((ours - theirs) ** 2)) AS rms_diff,
       CASE WHEN count(DISTINCT ours) > 1 AND count(DISTINCT theirs) > 1 THEN corr(ours, theirs) END AS correlation
FROM pairs WHERE plausible GROUP BY city_id, measure
"""

DATE_MISALIGNMENT = f"""
WITH {MEAN_TEMPS_CTE}, {_PEER},
errors AS (
    SELECT s.city_id, date_trunc('month', s.observed_date)::DATE AS month, shift, avg(abs(value - {MEAN})) AS error
    FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS shift FROM means) s
    JOIN peer p ON p.city_id = s.city_id AND p.observed_date = s.observed_date + shift
    WHERE {MEAN} BETWEEN -65 AND 55 AND NOT isnan({MEAN}) GROUP BY ALL HAVING count(*) >= 15)
SELECT city_id, month, best.shift AS best_shift, best.error AS best_error, plain.error AS unshifted_error
FROM errors best JOIN (SELECT * FROM errors WHERE shift = 0) plain USING (city_id, month)
QUALIFY row_number() OVER (PARTITION BY city_id, month
                           ORDER BY round(best.error, 6), abs(best.shift), best.shift) = 1
"""
