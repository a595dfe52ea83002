"""Small hand-computed examples covering each query's tie-breaking, boundary values and null handling."""

import math
from datetime import date, timedelta

import pytest

from skyledger.plans import (
    climate,
    diagnostics,
    gold,
    ingest,
    landing_zone,
    loading,
    operations,
)
from skyledger.schema import OBSERVATION
from skyledger.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.builders import (
    HIGH,
    LOW,
    MEAN,
    NOON,
    RAIN,
    WIND,
    make_fact,
    landed_row,
    march,
    collect_sorted_rows,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on given rows; ``facts`` and ``landed`` alias the fact and bronze tables."""

    def run_query(query, *columns, facts=(), landed=(), **tables):
        tables |= {"fact_daily_weather": facts, "bronze_weather": landed}
        rows_by_table = {
            name: [tuple(map(row.get, SCHEMAS[name].names)) for row in table]
            for name, table in tables.items()
        }
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, rows_by_table)), *columns
        )

    return run_query


def city(city_id, name="Name", country="XA"):
    return {
        "entry_no": 1,
        "city_id": city_id,
        "city_name": name,
        "country": country,
        "latitude": 1.0,
        "longitude": 2.0,
    }


def mean(city_id, day, value, **overrides):
    return make_fact(city_id, day, **{MEAN: value}, **overrides)


def close(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_warmest_cities_tie_after_rounding_and_sort_nulls_last(answer):
    means_by_city = {"a": 9.995, "B": 10.004, "c": 10.005, "0": None, "unlisted": 50.0}
    facts = [mean(name, 1, value) for name, value in means_by_city.items()]
    cities = list(map(city, ["a", "B", "c", "0", "idle"]))
    ranking = answer(
        gold.warmest_cities,
        "position",
        "city_id",
        "avg_temp_mean",
        facts=facts,
        dim_city=cities,
    )
    assert ranking == [(1, "c", 10.01), (2, "B", 10.0), (3, "a", 10.0), (4, "0", None)]


def test_cities_with_same_name_share_a_series_ordered_by_month_and_id(answer):
    facts = [
        mean("b", 1, 1.0),
        mean("a", 2, 5.0),
        mean("a", 40, None),
        mean("b", 0, 3.0),
        mean("c", 1, 7.0),
    ]
    series = answer(
        gold.monthly_series,
        facts=facts,
        dim_city=[city("a"), city("b"), city("c", "Name ")],
    )
    assert [
        (name, city_count, list(map(tuple, points)))
        for name, city_count, points in series
    ] == [
        (
            "Name",
            2,
            [
                (date(2025, 2, 1), 3.0),
                (march(1), 5.0),
                (march(1), 1.0),
                (march(32), None),
            ],
        ),
        ("Name ", 1, [(march(1), 7.0)]),
    ]


def test_country_rollup_weights_by_day_not_by_city_or_month(answer):
    facts = [
        mean("a", 1, 10.0),
        mean("a", 2, 10.0),
        mean("b", 1, 1.0),
        mean("a", 32, 3.0),
        mean("b", -70, math.nan),
    ]
    columns = "period", "cities", "days_observed", "avg_temp_mean"
    assert answer(
        gold.country_rollup, *columns, facts=facts, dim_city=[city("a"), city("b")]
    ) == [
        ("2024", 1, 1, None),
        ("2024-12", 1, 1, None),
        ("2025", 2, 4, 6.0),
        ("2025-03", 2, 3, 7.0),
        ("2025-04", 1, 1, 3.0),
        ("all", 2, 5, 6.0),
    ]


def test_anomaly_requires_twenty_recent_values_nonzero_variance_and_z_score_above_three(
    answer,
):
    # Ten 9s, ten 11s and one 10 have mean 10 and standard deviation 1.
    baseline = [9.0, 11.0] * 10 + [10.0]
    cases = {
        "far": (baseline, 30, 13.1),
        "on the limit": (baseline, 30, 13.0),
        "late": (baseline, 32, 40.0),
    }
    cases["constant"] = ([10.0] * 21, 30, 40.0)
    facts = [
        mean(name, *reading)
        for name, (prior_values, *latest) in cases.items()
        for reading in (*enumerate(prior_values), latest)
    ]
    anomalies = answer(diagnostics.history_anomalies, facts=facts)
    assert anomalies == close(("far", march(30), MEAN, 13.1, 21, 10.0, 1.0, 3.1))


def test_date_misalignment_breaks_ties_by_smallest_then_negative_shift(answer):
    series = {
        "late": lambda day: day,
        "alternating": lambda day: day % 2,
        "short": lambda day: day,
    }
    facts = [
        mean(name, day, float(f(day)))
        for name, f in series.items()
        for day in range(1, 16 - (name == "short"))
    ]
    peer_days = range(-4, 19)
    peer_rows = [
        mean(name, day + 1, float(f(day)), published_at=NOON)
        for name, f in series.items()
        for day in peer_days
    ]
    assert answer(
        diagnostics.date_misalignment, facts=facts, peer_weather=peer_rows
    ) == [
        ("alternating", march(1), -1, 0.0, 1.0),
        ("late", march(1), 1, 0.0, 1.0),
    ]


def test_provider_bias_uses_only_latest_publication_and_plausible_pairs(answer):
    facts = [
        mean("a", day, value) for day, value in enumerate([1.0, 2.0, 3.0, 55.1, 5.0])
    ]
    peer_rows = [
        mean("a", day, value, published_at=NOON)
        for day, value in enumerate([2.0, 1.0, 6.0, 4.0, None])
    ]
    peer_rows.append(mean("a", 4, 5.0, published_at=NOON - timedelta(1)))
    stats_by_measure = {
        row[1]: row[2:]
        for row in answer(
            diagnostics.provider_bias, facts=facts, peer_weather=peer_rows
        )
    }
    assert [stats_by_measure[MEAN]] == close(
        (3, 2.0, 3.0, 5 / 3, math.sqrt(11 / 3), 4 / math.sqrt(2 * 14))
    )
    assert stats_by_measure[RAIN] == (5, 1.5, 1.5, 0.0, 0.0, None)


def test_unit_change_is_not_flagged_at_midpoint_between_units(answer):
    # Baselines of 10 degrees Celsius and 36 km/h convert to 50 degrees Fahrenheit and 10 m/s.
    facts = [mean("aa", 1, 10.0, **{WIND: 36.0}), mean("aa", 2, 99.0, **{WIND: None})]
    landed = [
        landed_row(1, **{MEAN: 30.0, WIND: 22.9}),
        landed_row(2, **{MEAN: 30.1, WIND: None}),
    ]
    landed.append(landed_row(3, day=40))
    suspects = answer(
        landing_zone.unit_change_suspects,
        "landing_id",
        "measure",
        "suspect",
        facts=facts,
        landed=landed,
    )
    assert suspects == [(1, MEAN, False), (1, WIND, True), (2, MEAN, True)]


def test_adding_a_warm_city_does_not_bias_temperature_index(answer):
    city_months = [
        ("a", 1, 15, 10.0),
        ("a", 32, 15, 10.0),
        ("b", 32, 15, 22.0),
        ("b", 1, 14, 22.0),
    ]
    facts = [
        mean(name, start_day + offset, value)
        for name, start_day, num_days, value in city_months
        for offset in range(num_days)
    ]
    index = answer(
        climate.country_temperature_index, facts=facts, dim_city=[city("a"), city("b")]
    )
    # Both levels converge to 14. They are 10 and 16 after the first iteration; each further one divides the error by 4.
    assert index == close(
        ("XA", march(1), 1, 10.0, 14 - 4 / 4**9),
        ("XA", march(32), 2, 16.0, 14 + 2 / 4**9),
    )
    assert 14 - index[0][-1] == pytest.approx(4 / 4**9)


def test_snapshot_diff_uses_null_safe_and_nan_safe_equality(answer):
    facts = [mean("same", 1, math.nan, **{RAIN: None}), mean("differs", 1, math.nan)]
    records = [
        ("same", "1,1"),
        ("same", "NaN,"),
        ("differs", ",2"),
        ("new", ","),
        ("broken", "n/a,"),
    ]
    lines = [
        ",".join(OBSERVATION.names),
        *(
            f"{name},2025-03-01,19,8.50,{mean_and_rain},22"
            for name, mean_and_rain in records
        ),
    ]
    snapshot = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    assert answer(loading.snapshot_diff, facts=facts, snapshot_lines=snapshot) == [
        ("differs", march(1), "changed", f"{MEAN}, {RAIN}"),
        ("new", march(1), "added", None),
    ]


def test_run_health_uses_six_day_lookback(answer):
    def make_run(day, status, **fields):
        return {
            "run_id": f"{day}{status}",
            "started_at": NOON + timedelta(day),
            "status": status,
        } | fields

    runs = [
        make_run(
            0,
            "succeeded",
            message="Aa: failed",
            rows_loaded=5,
            finished_at=NOON + timedelta(seconds=1.5),
        ),
        make_run(0, "failed", quality_passed=False),
        make_run(6, "failed"),
        make_run(7, "succeeded"),
    ]
    assert answer(operations.run_health, run_log=runs) == close(
        (march(20), 2, 1, 1, 1, 1, 5, 1.5, 1 / 2),
        (march(26), 1, 0, 0, 0, 1, 0, None, 1 / 3),
        (march(27), 1, 1, 0, 0, 1, 0, None, 1 / 2),
    )


def test_climate_indices_exclude_boundary_values_and_split_dry_spells_by_year(answer):
    boundary_values = {LOW: 0.0, HIGH: 25.0, RAIN: 0.9}
    above_boundary_values = {LOW: 20.1, HIGH: 25.1, RAIN: 1.0}
    # Day -58 is New Year's Day, and day -55 is missing.
    facts = [make_fact(day=day, **boundary_values) for day in (-59, -58, -57, -56, -54)]
    facts += [
        make_fact(day=-53, **above_boundary_values),
        make_fact(day=-52, **{LOW: -0.1, RAIN: 999.9}),
    ]
    assert answer(climate.annual_climate_indices, facts=facts) == [
        ("aa", 2024, 1, 0, 0, 0, 0, 0.9, 1),
        ("aa", 2025, 6, 1, 1, 1, 1, 1.0, 3),
    ]


def test_backfill_merges_gaps_up_to_thirty_stored_days_apart(answer):
    # The last settled day is day 106.
    facts = [make_fact(day=day) for day in range(1, 107) if day not in (2, 33, 65)]
    columns = "start_date", "end_date", "missing_days"
    requests = answer(
        operations.backfill_requests, *columns, facts=facts, city_config=[city("aa")]
    )
    assert requests == [(march(2), march(33), 2), (march(65), march(65), 1)]


def test_dropping_a_check_unblocks_only_landings_that_fail_no_other_check(answer):
    landed = [
        landed_row(1, **{HIGH: 61.0}),
        landed_row(1, "bb"),
        landed_row(1, "cc"),
        landed_row(3),
    ]
    landed += [landed_row(2, **{HIGH: 61.0}), landed_row(2)]
    costs = answer(landing_zone.gate_cost_by_check, landed=landed)
    assert costs == [(f"range_{HIGH}", 2, 5, 2, 3), ("unique_city_date", 1, 2, 1, 0)]


def test_duplicate_or_out_of_window_dates_do_not_offset_missing_dates(answer):
    landings = [
        {"landing_id": landing_id, "range_start": march(1), "range_end": march(2)}
        for landing_id in (1, 2)
    ]
    landed = [landed_row(1, day=1), landed_row(1, day=2), landed_row(2), landed_row(2)]
    landed += [landed_row(2, "bb", day=3), landed_row(2, "bb", observed_date=None)]
    assert answer(
        landing_zone.landing_window_audit, landed=landed, landings=landings
    ) == [(2, 2, 2, 3)]


def test_run_window_is_computed_per_city(answer):
    runs = [
        {"run_id": "old", "started_at": NOON - timedelta(9)},
        {"run_id": "new", "started_at": NOON, "days_arg": 3},
    ]
    facts = [make_fact("behind", 5), make_fact("current", 14)]
    cities = list(map(city, ["behind", "current", "empty"]))
    assert answer(
        ingest.run_window, facts=facts, run_requests=runs, city_config=cities
    ) == [
        ("new", "behind", march(6), march(14), None),
        (
            "new",
            "current",
            march(15),
            march(14),
            "end 2025-03-14 precedes start 2025-03-15",
        ),
        ("new", "empty", march(12), march(14), None),
    ]
