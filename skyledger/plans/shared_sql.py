"""SQL fragments shared by the DuckDB reference queries.

The SQL computes each result in the simplest way (windows, self-joins, DECIMAL arithmetic) and defines
its own constants, so that it validates the Spark implementation independently.
"""

from collections.abc import Iterable

# Plausible (low, high) range per measure, in canonical measure order.
RANGES = {
    "temperature_2m_max": (-60, 60),
    "temperature_2m_min": (-70, 50),
    "temperature_2m_mean": (-65, 55),
    "precipitation_sum": (0, 500),
    "windspeed_10m_max": (0, 200),
}
HIGH, LOW, MEAN, RAIN, WIND = RANGES
MEASURES = ", ".join(RANGES)
TODAY = "DATE '2025-06-20'"


def render_per_measure(
    template: str, separator: str = ", ", measures: Iterable[str] = RANGES
) -> str:
    """Render the template for each measure with its name ``{m}``, index ``{i}`` and range ``{low}``, ``{high}``."""
    return separator.join(
        template.format(m=name, i=index, low=RANGES[name][0], high=RANGES[name][1])
        for index, name in enumerate(measures)
    )


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def try_parse_date(column: str = "observed_date") -> str:
    is_iso_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN try_cast({column} AS DATE) END"


def to_exact_decimal(name: str) -> str:
    return f"(CASE WHEN isfinite({name}) THEN {name} END)::DECIMAL(30, 6)"


def round_two_places(decimal_expr: str) -> str:
    return f"round({decimal_expr}, 2)::DOUBLE"


def mean_two_places(decimal_expr: str) -> str:
    total = f"(sum({decimal_expr}) * 1000000)::HUGEINT"
    count = f"count({decimal_expr})"
    return f"(sign({total}) * ((abs({total}) + 5000 * {count}) // (10000 * {count})))::DOUBLE / 100"


OUT_OF_RANGE = "(isnan({m}) OR {m} NOT BETWEEN {low} AND {high})"
ANY_OUT_OF_RANGE = f"({render_per_measure(OUT_OF_RANGE, ' OR ')})"
MAX_BELOW_MIN = f"({HIGH} < {LOW} AND NOT isnan({LOW}))"
HAS_INVALID_VALUES = f"coalesce({ANY_OUT_OF_RANGE} OR {MAX_BELOW_MIN}, false)"
VALID_EXTREMES = (
    f"{HIGH} BETWEEN -60 AND 60 AND {LOW} BETWEEN -70 AND 50 AND {HIGH} >= {LOW}"
)

UNIQUE_KEYS = "count(*) = count(DISTINCT (city_id, observed_date))"
VALID_KEYS = f"{UNIQUE_KEYS} AND count(*) = count({try_parse_date()})"
PASSES_QUALITY_GATE = f"{VALID_KEYS} AND NOT bool_or({HAS_INVALID_VALUES})"

CONFIGURED_CITIES_CTE = """configured AS (
    SELECT * FROM city_config QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY entry_no DESC) = 1)"""

MEAN_TEMPS_CTE = f"""means AS (
    SELECT city_id, observed_date, {MEAN} AS value FROM fact_daily_weather
    WHERE {MEAN} BETWEEN -65 AND 55 AND NOT isnan({MEAN}))"""

VALID_DATES_CTE = f"""dated AS (
    SELECT * REPLACE ({try_parse_date()} AS observed_date) FROM bronze_weather WHERE {try_parse_date()} IS NOT NULL)"""


def accepted_landings_cte(condition: str = PASSES_QUALITY_GATE) -> str:
    return f"""{VALID_DATES_CTE}, accepted AS (
        SELECT * FROM dated
        WHERE landing_id IN (SELECT landing_id FROM bronze_weather GROUP BY 1 HAVING {condition}))"""


def merged(
    order_by: str, new: str = "NULL", old: str = "NULL", name: str = "origin"
) -> str:
    """Build a CTE that upserts ``accepted`` into the facts, keeping the row with the highest ``order_by`` per key.

    The lineage column ``name`` is set to ``new`` for upserted rows and ``old`` for all other rows.
    """
    return f"""merged AS (
        SELECT city_id, observed_date, {MEASURES}, {new} AS {name} FROM accepted
        QUALIFY row_number() OVER (PARTITION BY city_id, observed_date ORDER BY ({order_by}) DESC) = 1
        UNION ALL
        SELECT city_id, observed_date, {MEASURES}, {old}
        FROM fact_daily_weather ANTI JOIN accepted USING (city_id, observed_date))"""


def unpivot_measures(
    table: str, id_columns: str, measures: Iterable[str] = RANGES
) -> str:
    """Build a subquery that unpivots the measures into ``measure``, ``value`` and a ``plausible`` flag."""
    value_columns = "'{m}' AS measure, {m} AS value, {m} BETWEEN {low} AND {high} AND NOT isnan({m}) AS plausible"
    return f"({render_per_measure(f'SELECT {id_columns}, {value_columns} FROM {table}', ' UNION ALL ', measures)})"


def monthly_gold(
    facts: str = "fact_daily_weather", cities: str = "dim_city", extra: str = ""
) -> str:
    return f"""
    SELECT city_id, city_name, country, date_trunc('month', observed_date)::DATE AS month,
           count(*) AS days_observed,
           {mean_two_places(to_exact_decimal(MEAN))} AS avg_temp_mean,
           {round_two_places(f"max({to_exact_decimal(HIGH)})")} AS max_temp,
           {round_two_places(f"min({to_exact_decimal(LOW)})")} AS min_temp,
           {round_two_places(f"sum({to_exact_decimal(RAIN)})")} AS total_precipitation,
           {mean_two_places(to_exact_decimal(WIND))} AS avg_max_windspeed {extra}
    FROM {facts} JOIN {cities} USING (city_id) GROUP BY ALL"""


def summary_gold(facts: str = "fact_daily_weather", cities: str = "dim_city") -> str:
    return f"""
    SELECT city_id, city_name, country, count(*) AS days_observed,
           min(observed_date) AS first_date, max(observed_date) AS last_date,
           {mean_two_places(to_exact_decimal(MEAN))} AS avg_temp_mean,
           {mean_two_places(f"{to_exact_decimal(HIGH)} - {to_exact_decimal(LOW)}")} AS avg_diurnal_range,
           {round_two_places(f"sum({to_exact_decimal(RAIN)})")} AS total_precipitation
    FROM {facts} JOIN {cities} USING (city_id) GROUP BY ALL"""


def _format_coordinate(name: str) -> str:
    return rf"regexp_replace({name}::VARCHAR::DECIMAL(38, 30)::VARCHAR, '(\.[0-9]+?)0*$', '\1')"


ARCHIVE_QUERY = f"""'latitude=' || {_format_coordinate("latitude")} || '&longitude=' || {_format_coordinate("longitude")}
    || '&start_date=' || start_date || '&end_date=' || end_date
    || '&daily={render_per_measure("{m}", "%2C")}&timezone=UTC'"""


def try_parse_json_object(column: str) -> str:
    return f"CASE WHEN json_type(try_cast({column} AS JSON)) = 'OBJECT' THEN try_cast({column} AS JSON) END"


JSON_NUMBER_TYPES = "['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT']"

_MEASURE_ERROR = f"""CASE
    WHEN json_type(doc, '$.daily.{{m}}') IS DISTINCT FROM 'ARRAY' THEN ['missing_variable', '{{m}}']
    WHEN json_array_length(doc, '$.daily.{{m}}') <> dates
        THEN ['length_mismatch', '{{m}}', json_array_length(doc, '$.daily.{{m}}')::VARCHAR]
    WHEN NOT list_has_all({JSON_NUMBER_TYPES}, json_type(doc, '$.daily.{{m}}[*]')) THEN ['not_numeric', '{{m}}']
    END"""

# Deduplicated responses with the parsed JSON (``doc``), date count (``dates``) and first validation error (``fault``).
RESPONSES_CTE = f"""answers AS (
    SELECT *, coalesce({render_per_measure(_MEASURE_ERROR)}) AS fault
    FROM (SELECT *, coalesce(json_array_length(doc, '$.daily.time'), 0)::INT AS dates
          FROM (SELECT DISTINCT *, {try_parse_json_object("body")} AS doc FROM archive_responses)))"""


def explode_response_days(responses: str) -> str:
    """Build a subquery that explodes valid ``responses`` into one row per date, keeping their metadata columns."""
    measure_columns = render_per_measure(
        "try_cast(unnest(doc ->> '$.daily.{m}[*]') AS DOUBLE) AS {m}"
    )
    return f"""(
        SELECT * EXCLUDE (body, doc), unnest(range(1, dates + 1))::INT AS position,
               unnest(doc ->> '$.daily.time[*]') AS observed_date, {measure_columns}
        FROM {responses} WHERE http_status = 200 AND fault IS NULL)"""
