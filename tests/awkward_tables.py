"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately corrupted payloads and lines.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schema import MEASURE_NAMES
from skyledger.sources.tables import SCHEMAS

HIGH, LOW, MEAN, RAIN, WIND = MEASURE_NAMES
NAN, INF = math.nan, math.inf
LAST_DAY = date(2025, 6, 14)
MIDNIGHT = datetime(2025, 6, 21, tzinfo=UTC)

CITY_COORDINATES = {
    "plain": (10.0, 20.0),
    "Plain": (10.0, 20.0),
    "plain ": (10.03, 20.0),
    " padded": (10.07, 20.0),
    'qu"ote': (10.2, 20.1),
    "com,ma": (10.3, 20.0),
    "back\\slash": (10.0, 20.0),
    "line\nbreak": (-0.0004, 179.99),
    "re\r\nturn": (1e-7, -179.99),
    "#hash": (0.0, 180.0),
    "": (90.0, 0.0),
    "null": (89.99, 135.0),
    "￮end": (90.0, -77.0),
    "\U0001f30dglobe": (91.0, 0.0),
    "007": (10.0, 380.0),
}
STUCK_SENSOR = ("Plain", 10.1)
EDGE_CASE_VALUES = [
    None,
    None,
    None,
    NAN,
    INF,
    -INF,
    -999.0,
    999.9,
    1e15,
    60.0,
    0.0,
    1.005,
    -2.675,
    12.3456789,
]
INVALID_DATES = [
    None,
    "",
    "2025-07",
    "2025-02-30",
    " 2025-06-10",
    "2025-06-10\n",
    "2025-6-1",
    "2025-06-10T00:00",
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_weather_values(rng: random.Random, day: date) -> list[float]:
    mean = (
        15
        + 10 * math.sin(day.toordinal() / 58.1)
        + 3 * math.sin(day.toordinal())
        + rng.gauss(0, 1.5)
    )
    values = (
        mean + rng.uniform(2, 7),
        mean - rng.uniform(2, 7),
        mean,
        max(rng.gauss(0, 4), 0),
        rng.uniform(0, 40),
    )
    return [round(float(value), 1) for value in values]


def _corrupt_values(rng: random.Random, values: list, probability: float) -> list:
    return [
        rng.choice(EDGE_CASE_VALUES) if rng.random() < probability else value
        for value in values
    ]


def _generate_facts(rng: random.Random) -> list[tuple]:
    rows = [("future", date(2025, 6, 25), *[None] * 5, None)]
    for city_index, city in enumerate([*list(CITY_COORDINATES)[:-1], "orphan"]):
        for days_ago in range(city_index % 3, 520 if city_index < 6 else 70):
            day = LAST_DAY - timedelta(days_ago)
            values = _corrupt_values(rng, _generate_weather_values(rng, day), 0.04)
            if city == STUCK_SENSOR[0] and 20 < days_ago < 65:
                values = [21.3, 0.0, STUCK_SENSOR[1], 0.0, None]
            if rng.random() > 0.05 and not (city_index == 2 and 100 < days_ago < 240):
                rows.append(
                    (city, day, *values, rng.choice([None, MIDNIGHT + timedelta(400)]))
                )
    return rows


def _generate_peer_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for city_index, city in enumerate([*list(CITY_COORDINATES)[:5], "PLAIN"]):
        for days_ago in range(-5, 90):
            day = LAST_DAY - timedelta(days_ago)
            for delay in rng.sample([0, 7, 14], rng.choice([0, 1, 1, 1, 1, 1, 2])):
                values = _generate_weather_values(rng, day + timedelta(city_index == 3))
                values[2] += 4 * (city_index == 0 and days_ago > 40)
                rows.append(
                    (
                        city,
                        day,
                        *_corrupt_values(rng, values, 0.04),
                        MIDNIGHT + timedelta(delay),
                    )
                )
    return [
        *rows,
        *rows[:20],
        ("plain", date(225, 6, 1), *_generate_weather_values(rng, LAST_DAY), MIDNIGHT),
    ]


def _generate_landings(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    landings, rows = [], []
    for landing_id in range(-2, 70):
        end = LAST_DAY + timedelta(rng.randint(-6, 6) + 20 * (landing_id % 14 == 1))
        days = [
            end - timedelta(days_ago) for days_ago in range(rng.choice([1, 1, 2, 4]))
        ]
        cities = {"plain", *rng.sample(sorted(CITY_COORDINATES), 3)}
        landed_at = MIDNIGHT + timedelta(
            hours=rng.randint(0, 3) * 12, microseconds=-(landing_id % 2)
        )
        batch = [
            [
                landing_id,
                landed_at,
                city,
                "Name",
                rng.choice(["XA", "xa", ""]),
                1.0,
                2.0,
                str(day),
                *_generate_weather_values(rng, day),
            ]
            for city in sorted(cities)
            for day in days
        ]
        if landing_id % 7 == 1:
            batch[0][7] = INVALID_DATES[landing_id // 7 % len(INVALID_DATES)]
        if landing_id % 14 in (1, 2):
            batch += [batch[0]] * 12
        if landing_id % 7 in (3, 4):
            batch[-1][8:] = _corrupt_values(rng, batch[-1][8:], 0.3)
        if landing_id % 14 == 5:
            batch[0][8:] = [None] * 5
        if landing_id != 13:
            landings.append(
                (landing_id, landed_at, days[-1], end, rng.choice([None, 0, 4, 4, 9]))
            )
        if landing_id != 20:
            rows += map(tuple, batch)
    return landings, rows


def _build_payload(
    dates: list | None, values: list, units: object = None, **overrides: object
) -> str:
    daily = {
        name: [value] * len(dates or []) for name, value in zip(MEASURE_NAMES, values)
    }
    daily |= {"time": dates} | overrides
    return json.dumps(
        {"daily_units": units or {HIGH: "°C", LOW: "°F", RAIN: 5}, "daily": daily}
    )


def _build_malformed_payloads(
    valid_json: str, dates: list[str], values: list
) -> list[str | None]:
    return [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"daily"',
            "[]",
            f"[{valid_json}]",
            "{}",
            "<html>",
        ),
        *(
            valid_json[:-1],
            valid_json + "}",
            valid_json + " trailing",
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            valid_json + "]",
        ),
        *(
            valid_json.replace('"', "'"),
            valid_json.replace('"daily"', '"Daily"'),
            valid_json.replace("[", "[1,,", 1),
        ),
        *(
            '{"daily": null}',
            '{"daily": [1]}',
            '{"daily": "{}"}',
            '{"daily": {}}',
            '{"a": {"daily": {}}}',
        ),
        *(
            _build_payload([], values),
            _build_payload(None, values),
            _build_payload(dates, values, time="2025-06-15"),
        ),
        *(
            _build_payload(dates, values, **{LOW: bad_value})
            for bad_value in (None, 5, "[1]", {}, [], [1.0] * 9)
        ),
        *(
            _build_payload(dates, values, **{WIND: [bad_value] * len(dates)})
            for bad_value in ("1.5", "NaN", True, [1], {})
        ),
        *(
            _build_payload(dates, values, **{LOW: ["x"] * len(dates), RAIN: []}),
            _build_payload(dates, values, "none"),
        ),
        *(
            f"\n {valid_json}\t",
            _build_payload(dates, [3, -1, None, 1e-7, 10], snow_depth=None),
        ),
    ]


def _generate_runs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    args_by_run = {
        "001e5": (None, None, None),
        "same/window": (None, None, 1),
        "a=b": (None, None, 3),
        "range": (date(2024, 2, 28), date(2024, 3, 1), 1),
        "too hot": (None, date(2025, 6, 10), 2),
        "bad date": (None, date(2025, 6, 8), 2),
        "reversed": (None, None, 0),
        "unanswered": (None, None, None),
    }
    requests = [
        (run_id, MIDNIGHT + timedelta(hours=len(run_id) % 3), *args)
        for run_id, args in args_by_run.items()
    ]
    responses, malformed_count = [], 0
    for run_id, (start, end, days) in list(args_by_run.items())[:-1]:
        end = end or date(2025, 6, 15)
        dates = [
            str(end - timedelta(days_ago))
            for days_ago in range((end - start).days + 1 if start else days or 1)
        ]
        for city_index, city in enumerate([*CITY_COORDINATES, "stranger"]):
            values = _generate_weather_values(rng, end)
            valid_json = _build_payload(dates, values)
            if city_index == 0:
                snow_depths = {
                    "a=b": [51] * len(dates),
                    "range": [0.5, None, 50],
                    "001e5": ["deep"],
                }
                valid_json = _build_payload(
                    dates, values, snow_depth=snow_depths.get(run_id)
                ).replace("{", '{"_checksum": 7, ', 1)
            if city_index == 1 and run_id in ("too hot", "bad date"):
                valid_json = (
                    _build_payload(dates * 2, [99, 100, 0, 0, 0])
                    if run_id == "too hot"
                    else _build_payload([None, 5], values)
                )
            malformed_payloads = _build_malformed_payloads(valid_json, dates, values)
            attempts = [(1, 200, valid_json)]
            if city_index > 2:
                malformed_count += 1
                malformed_payload = malformed_payloads[
                    malformed_count % len(malformed_payloads)
                ]
                malformed_attempt, valid_attempt = rng.sample([2, 3, 4, 4, 5], 2)
                attempts = [
                    (1, rng.choice([None, 429, 503]), valid_json),
                    (malformed_attempt, 200, malformed_payload),
                ]
                attempts += [(valid_attempt, 200, valid_json)] * (
                    valid_attempt != malformed_attempt
                )
            for attempt, status, body in attempts:
                received_at = MIDNIGHT + timedelta(
                    seconds=rng.choice([0, 299.999999, 300, 4000])
                )
                response = (
                    run_id,
                    city,
                    attempt,
                    received_at,
                    rng.choice([None, 5, 5, 80, 30000]),
                    status,
                    body,
                )
                responses += [response] * rng.choice([1, 1, 1, 3])
    return requests, responses + [("001e5", "late", 5, MIDNIGHT, None, 200, "{}")]


def _generate_bronze_lines(rng: random.Random) -> list[tuple]:
    def build_line(
        city: object = "plain", day: object = "2025-06-13", **overrides: object
    ) -> str:
        values = dict(zip(MEASURE_NAMES, _generate_weather_values(rng, LAST_DAY)))
        return json.dumps(
            {"city_id": city, "observed_date": day, "latitude": "north"}
            | values
            | overrides
        )

    files = {
        "a/weather.jsonl": [
            *(build_line(city) for city in CITY_COORDINATES),
            *(
                "",
                " \t",
                " ",
                "[]",
                "null",
                "{}",
                build_line()[:-1],
                build_line() + "x",
                build_line() + build_line(),
            ),
            *(build_line(city) for city in (None, 7, ["plain"], {"a": 1})),
            *(build_line(day=day) for day in [*INVALID_DATES, 20250613]),
            *(
                build_line(**{RAIN: bad_value})
                for bad_value in ("1.5", "", "NaN", True, [1], {})
            ),
            *(
                build_line("checked", _checksum=7),
                build_line("twice", **{RAIN: "?"}).replace('"?"', '{"a": 1, "a": 2}'),
            ),
            '{"observed_date": "2025-06-20", "city_id": "\\u00e9", "Temperature_2m_max": 5}',
        ],
        "b/weather.jsonl": [
            build_line(**{HIGH: 60, LOW: None, RAIN: 1e-5}),
            build_line("new"),
        ],
        "B/weather.jsonl": [build_line(), build_line("new", "2025-06-12")],
        "c/repeated.jsonl": [build_line()] * 2,
        "d/swapped.jsonl": [build_line("new"), build_line(**{HIGH: 1, LOW: 2})],
    }
    return [
        (name, line_no * 2, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_snapshot_lines() -> list[tuple]:
    header = ",".join(["city_id", "observed_date", *MEASURE_NAMES])
    files = {
        "a.csv": [
            header,
            *(
                "plain,2025-06-10,1,2,3,4,5",
                "plain,2025-06-10,-999,NaN,,0.5,+7",
                "plain ,2025-06-11,,,,,",
            ),
            *(
                '"com,ma",2025-06-10,"1.5","",3,4,5',
                '"qu""ote","2025-06-30",1,2,3,4,5',
                "new,2021-01-31,1,2,3,4,",
            ),
            *(
                "",
                "=======",
                header,
                ",2025-06-10,1,2,3,4,5",
                '"",2025-06-10,1,2,3,4,5',
            ),
            *(
                f"plain,2025-06-09,1,2,3,4,{bad_value}"
                for bad_value in ("n/a", "5,5", '"5,5"', " 5", "5d", "nan", "Infinity")
            ),
            *(f"plain,{day},1,2,3,4,5" for day in INVALID_DATES),
            "plain,2025-06-09,1,2,3,4",
        ],
        "b.csv": [
            ",".join(['"observed_date"', "note", *reversed(MEASURE_NAMES), "city_id"]),
            *('2021-01-31,"a, b",5,4,3,2,1,new', "2025-05-01,,,0,10.1,0,21.3,Plain"),
        ],
        "c.csv": [header.removesuffix(f",{WIND}"), "plain,2025-06-10,1,2,3,4"],
        "d.csv": [header],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 3)
    ]


def _generate_run_log(rng: random.Random) -> list[tuple]:
    messages = [
        *(
            None,
            "",
            "ok",
            "ok ",
            "blocked by ",
            "blocked by a, , a, b,c",
            "Blocked by a",
        ),
        "X: failed to fetch X; Y: length mismatch for z; Z: failed to fetch Z",
    ]
    rows = []
    for run_index in range(60):
        started_at = MIDNIGHT - timedelta(
            days=rng.choice([0, 1, 6, 7, 20]), microseconds=run_index % 2
        )
        finished_at = rng.choice(
            [None, started_at + timedelta(seconds=rng.uniform(-1, 90))]
        )
        outcome = rng.choice([None, 0, 2**31 - 1]), rng.choice(
            ["succeeded", "failed", "Succeeded"]
        )
        check_result = rng.choice([None, True, False]), rng.choice(messages)
        rows.append(
            (
                f"run{run_index}",
                started_at,
                finished_at,
                None,
                None,
                *outcome,
                *check_result,
            )
        )
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    cities = [
        (city, f"Näme, {len(city) % 4} ", f"X{len(city) % 3}", *coords)
        for city, coords in CITY_COORDINATES.items()
    ]
    config_cities = [
        *cities[1:],
        ("new", "New", "XN", -12.0, 0.00001234),
        ("Plain", "Renamed %s", "X2", 10.0, 20.0),
    ]
    coast_distances = [None, NAN, INF, 0.0, 50.0, 50.0, 50.1, 700.0]
    landings, landed_rows = _generate_landings(rng)
    requests, responses = _generate_runs(rng)
    return {
        "dim_city": cities,
        "city_config": [(index * 3, *city) for index, city in enumerate(config_cities)],
        "city_sites": [
            (city, coast_distances[index % 8], 12.0)
            for index, city in enumerate(["orphan", *CITY_COORDINATES])
        ],
        "fact_daily_weather": _generate_facts(rng),
        "peer_weather": _generate_peer_rows(rng),
        "landings": landings,
        "bronze_weather": landed_rows,
        "run_requests": requests,
        "archive_responses": responses,
        "bronze_lines": _generate_bronze_lines(rng),
        "snapshot_lines": _generate_snapshot_lines(),
        "run_log": _generate_run_log(rng),
    }
