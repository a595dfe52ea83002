"""DuckDB SQL equivalents of the queries in ``loading``."""

from skyledger.plans.landing_zone_sql import UNIT_CHANGE_SUSPECTS
from skyledger.plans.operations_sql import BACKFILL_REQUESTS
from skyledger.plans.shared_sql import (
    HAS_INVALID_VALUES,
    CONFIGURED_CITIES_CTE,
    VALID_DATES_CTE,
    JSON_NUMBER_TYPES,
    MEASURES,
    VALID_KEYS,
    UNIQUE_KEYS,
    accepted_landings_cte,
    render_per_measure,
    try_parse_json_object,
    merged,
    monthly_gold,
    try_parse_date,
)

_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)"""

_SNAPSHOT = f"""split AS (
    SELECT *, {_FIELDS} AS fields, first({_FIELDS}) OVER file AS header, row_number() OVER file AS place
    FROM snapshot_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_no)),
named AS (
    SELECT file_name, line_no, fields[list_position(header, 'city_id')] AS city_id,
           fields[list_position(header, 'observed_date')] AS observed_date,
           {render_per_measure("fields[list_position(header, '{m}')] AS {m}")}
    FROM split WHERE place > 1 AND len(fields) = len(header)),
accepted AS (
    SELECT file_name, line_no, city_id, {try_parse_date()} AS observed_date, {render_per_measure("try_cast({m} AS DOUBLE) AS {m}")}
    FROM named
    WHERE city_id <> '' AND {try_parse_date("named.observed_date")} IS NOT NULL
      AND {render_per_measure("regexp_full_match(named.{m}, '|NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')", " AND ")}),
{merged("file_name, line_no")}"""

UPSERT_CITIES = f"""
WITH {CONFIGURED_CITIES_CTE}
SELECT c.* EXCLUDE (entry_no),
       CASE WHEN d.city_id IS NULL THEN 'inserted'
            WHEN (c.city_name, c.country, c.latitude, c.longitude)
               = (d.city_name, d.country, d.latitude, d.longitude) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM configured c LEFT JOIN dim_city d ON c.city_id = d.city_id
UNION ALL
SELECT *, 'kept' FROM dim_city ANTI JOIN configured USING (city_id)
"""

CONFORM_FACTS = f"""
WITH {VALID_DATES_CTE} SELECT landing_id, city_id, observed_date, {MEASURES}, landed_at AS loaded_at FROM dated
"""

UPSERT_FACTS = f"""
WITH {accepted_landings_cte(VALID_KEYS)},
{merged("landed_at, landing_id", new="landed_at", old="loaded_at", name="loaded_at")}
SELECT * FROM merged
"""

GATED_LOAD = f"""
WITH {accepted_landings_cte()}, {merged("landed_at, landing_id", new="landing_id", name="landing_id")}
SELECT * FROM merged
"""

LANDING_ROLLBACK = f"""
WITH {accepted_landings_cte()},
suspects AS (SELECT landing_id FROM ({UNIT_CHANGE_SUSPECTS}) WHERE suspect),
runners_up AS (
    SELECT * FROM accepted ANTI JOIN suspects USING (landing_id)
    QUALIFY row_number() OVER (PARTITION BY city_id, observed_date ORDER BY landed_at DESC, landing_id DESC) = 1)
SELECT city_id, observed_date, loaded.landing_id AS withdrawn_landing_id,
       CASE WHEN new.landing_id IS NOT NULL THEN 'reverted' WHEN old.city_id IS NOT NULL THEN 'restored'
            ELSE 'deleted' END AS action,
       new.landing_id, {render_per_measure("if(new.landing_id IS NULL, old.{m}, new.{m}) AS {m}")}
FROM (SELECT * FROM ({GATED_LOAD}) SEMI JOIN suspects USING (landing_id)) loaded
LEFT JOIN runners_up new USING (city_id, observed_date)
LEFT JOIN fact_daily_weather old USING (city_id, observed_date)
"""

GAP_BACKFILL_RUN = f"""
WITH {VALID_DATES_CTE},
served AS (
    SELECT * FROM dated
    QUALIFY rank() OVER (PARTITION BY city_id, observed_date ORDER BY landed_at DESC, landing_id DESC) = 1),
batches AS (
    SELECT * FROM served JOIN ({BACKFILL_REQUESTS}) USING (city_id)
    WHERE observed_date BETWEEN start_date AND end_date),
sound AS (SELECT city_id, start_date FROM batches GROUP BY ALL HAVING {UNIQUE_KEYS} AND NOT bool_or({HAS_INVALID_VALUES})),
accepted AS (SELECT * FROM batches SEMI JOIN sound USING (city_id, start_date)),
{merged("start_date", new="start_date", name="request_start")}
SELECT merged.* EXCLUDE (request_start),
       CASE WHEN request_start IS NULL THEN 'kept' WHEN old.city_id IS NULL THEN 'filled'
            ELSE 'replaced' END AS outcome,
       request_start
FROM merged LEFT JOIN fact_daily_weather old USING (city_id, observed_date)
"""

BRONZE_READ = f"""
WITH parsed AS (SELECT *, {try_parse_json_object("line")} AS doc FROM bronze_lines),
judged AS (
    SELECT *, CASE
        WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc, '$.city_id') IS DISTINCT FROM 'VARCHAR'
          OR {try_parse_date("(doc ->> '$.observed_date')")} IS NULL THEN 'bad_key'
        WHEN NOT list_has_all({JSON_NUMBER_TYPES}, [{render_per_measure("json_type(doc, '$.{m}')")}]) THEN 'bad_measure'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN doc END AS sound
    FROM parsed)
SELECT file_name, line_no, status, sound ->> '$.city_id' AS city_id,
       (sound ->> '$.observed_date')::DATE AS observed_date, {render_per_measure("(sound ->> '$.{m}')::DOUBLE AS {m}")}
FROM judged
"""

BRONZE_REPLAY = f"""
WITH readable AS (SELECT * FROM ({BRONZE_READ}) WHERE status = 'ok'),
accepted AS (
    SELECT * FROM readable
    WHERE file_name IN (SELECT file_name FROM readable GROUP BY 1 HAVING {UNIQUE_KEYS} AND NOT bool_or({HAS_INVALID_VALUES}))),
{merged("file_name", new="file_name", name="file_name")}
SELECT * FROM merged
"""

EXPORT_FACTS = f"""
SELECT row_number() OVER (ORDER BY city_id, observed_date) AS position, city_id, observed_date, {MEASURES}
FROM fact_daily_weather
"""

IMPORT_FACTS = f"WITH {_SNAPSHOT} SELECT * EXCLUDE (origin) FROM merged"

SNAPSHOT_DIFF = f"""
WITH {_SNAPSHOT}
SELECT new.city_id, new.observed_date, CASE WHEN old.city_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed'
            THEN concat_ws(', ', {render_per_measure("CASE WHEN new.{m} IS DISTINCT FROM old.{m} THEN '{m}' END")})
       END AS changed_measures
FROM merged new LEFT JOIN fact_daily_weather old USING (city_id, observed_date)
WHERE changed_measures IS DISTINCT FROM ''
"""

WAREHOUSE_REHYDRATE = f"WITH {_SNAPSHOT}, {CONFIGURED_CITIES_CTE}" + monthly_gold(
    "(SELECT * FROM merged SEMI JOIN accepted USING (city_id, observed_date))",
    "configured",
)

TABLE_SCAN = """
SELECT 'fact_daily_weather' AS table_name, count(*) AS row_count FROM fact_daily_weather
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT unnest(['run_log', 'gold_monthly_city', 'gold_city_summary']), 0
"""
