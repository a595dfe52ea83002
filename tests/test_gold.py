import math
import random
from decimal import ROUND_HALF_UP, Decimal

from skyledger.jobs.gold import rebuild_gold, refresh_gold
from skyledger.jobs.restore import restore_export, restore_facts_if_missing
from skyledger.operators.coverage import compute_freshness, missing_dates
from skyledger.operators.rollups import build_city_summary, build_monthly_city
from skyledger.schema import GOLD_MONTHLY
from skyledger.sources.snapshot import write_export
from tests.builders import (
    HIGH,
    LOW,
    MEAN,
    RAIN,
    make_city_list,
    make_fact,
    facts,
    march,
    collect_sorted_rows,
)


def test_rollups_ignore_null_and_non_finite_values_but_count_their_days(spark):
    facts_df = facts(
        make_fact(day=1, **{MEAN: 10.0, RAIN: None}),
        make_fact(day=2, **{MEAN: math.nan, RAIN: math.inf, LOW: None, HIGH: 40.0}),
        make_fact(day=3, **{MEAN: 11.0, RAIN: None, HIGH: 1.0, LOW: 3.5}),
        make_fact("not listed"),
    )
    cities_df = make_city_list("aa", "idle")
    assert collect_sorted_rows(build_monthly_city(facts_df, cities_df)) == [
        ("aa", "AA", "XA", march(1), 3, 10.5, 40.0, 3.5, None, 22.0)
    ]
    assert collect_sorted_rows(build_city_summary(facts_df, cities_df)) == [
        ("aa", "AA", "XA", 3, march(1), march(3), 10.5, 4.0, None)
    ]


def test_means_and_totals_match_decimal_half_up_rounding(spark):
    rng = random.Random(3)
    series = {
        f"c{n:03}": [
            rng.randint(-9999, 9999) / 200 for _ in range(rng.choice([1, 2, 4]))
        ]
        for n in range(400)
    }
    series |= {"large": [1e12 + 0.125, -1e12, 0.01], "tie": [1.005], "tiny": [-0.001]}
    rows = [
        make_fact(city, day, **{MEAN: x, RAIN: x})
        for city, xs in series.items()
        for day, x in enumerate(xs)
    ]

    def divide_sum_and_round(values, divisor):
        exact = sum(Decimal(repr(value)) for value in values) / divisor
        return float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))

    summary_df = build_city_summary(
        facts(*rows).repartition(5), make_city_list(*series)
    )
    expected = [
        (city, divide_sum_and_round(xs, len(xs)), divide_sum_and_round(xs, 1))
        for city, xs in series.items()
    ]
    assert (
        collect_sorted_rows(
            summary_df, "city_id", "avg_temp_mean", "total_precipitation"
        )
        == expected
    )


def test_rollup_handles_fill_values_that_overflow_decimal(spark):
    facts_df = facts(
        make_fact(day=1, **{MEAN: 1.5e308, HIGH: 9.96921e36}), make_fact(day=2)
    )
    assert collect_sorted_rows(
        build_monthly_city(facts_df, make_city_list("aa")), "avg_temp_mean", "max_temp"
    ) == [(7.5e307, 9.96921e36)]


def assert_matches_full_rebuild(warehouse):
    def collect_gold_tables():
        return collect_sorted_rows(
            warehouse.gold_monthly.read(), *GOLD_MONTHLY.names
        ), collect_sorted_rows(warehouse.gold_summary.read())

    after_refresh = collect_gold_tables()
    rebuild_gold(warehouse)
    assert collect_gold_tables() == after_refresh


def test_refresh_recomputes_only_affected_months_and_matches_full_rebuild(warehouse):
    warehouse.cities.replace(make_city_list("aa", "bb"))
    warehouse.facts.replace(
        facts(*(make_fact(city, day) for city in ("aa", "bb") for day in (1, 2, 40)))
    )
    rebuild_gold(warehouse)
    refresh_gold(
        warehouse,
        warehouse.facts.upsert(
            facts(make_fact("aa", 2, **{MEAN: 15.0}), make_fact("bb", 70))
        ),
    )

    monthly_df = warehouse.gold_monthly.read()
    refreshed = collect_sorted_rows(
        monthly_df.filter("refreshed"), "city_id", "month", "avg_temp_mean"
    )
    assert refreshed == [("aa", march(1), 14.5), ("bb", march(62), 14.0)]
    assert_matches_full_rebuild(warehouse)


def test_refresh_includes_restored_facts(warehouse):
    warehouse.cities.replace(make_city_list("aa"))
    write_export(
        facts(*(make_fact(day=day) for day in (1, 40, 80, 120))),
        warehouse.export_folder,
    )
    restore_facts_if_missing(warehouse)
    refresh_gold(warehouse, warehouse.facts.upsert(facts(make_fact(day=160))))
    assert collect_sorted_rows(warehouse.gold_summary.read(), "days_observed") == [(5,)]

    restore_export(warehouse, warehouse.export_folder)
    refresh_gold(warehouse, warehouse.facts.upsert(facts(make_fact(day=2))))
    assert_matches_full_rebuild(warehouse)


def test_refresh_handles_renamed_city_and_new_city_with_existing_facts(warehouse):
    warehouse.cities.replace(make_city_list("aa", "bb"))
    warehouse.facts.replace(
        facts(*(make_fact(city, day) for city in ("aa", "bb", "cc") for day in (1, 40)))
    )
    rebuild_gold(warehouse)
    warehouse.cities.upsert(make_city_list("aa", "cc").replace("AA", "Renamed"))
    refresh_gold(warehouse, warehouse.facts.upsert(facts(make_fact("aa", 41))))
    assert collect_sorted_rows(
        warehouse.gold_monthly.read().filter("NOT refreshed"), "city_id"
    ) == [("bb",), ("bb",)]
    assert_matches_full_rebuild(warehouse)


def test_missing_dates_returns_days_in_range_without_facts(spark):
    rng = random.Random(4)
    coverage_by_city = {"full": 1.0, "idle": 0.0, "patchy": 0.5, "sparse": 0.02}
    stored_keys = {
        (city, day)
        for city, coverage in coverage_by_city.items()
        for day in range(-20300, -20000)
        if rng.random() < coverage
    }
    facts_df = facts(*(make_fact(*key) for key in stored_keys))
    cities_df = make_city_list(*coverage_by_city)

    # The range crosses the Unix epoch (1970-01-01) and spans several day-bitmask blocks.
    day_range = range(-20250, -20049)
    expected = [
        (city, march(day))
        for city in coverage_by_city
        for day in day_range
        if (city, day) not in stored_keys
    ]
    assert (
        collect_sorted_rows(
            missing_dates(
                facts_df, cities_df, march(day_range[0]), march(day_range[-1])
            )
        )
        == expected
    )
    assert missing_dates(facts_df, cities_df, march(2), march(1)).isEmpty()


def test_freshness_is_null_without_facts_and_negative_for_future_dates(spark):
    assert collect_sorted_rows(compute_freshness(facts(), march(9))) == [
        (0, None, None)
    ]
    assert collect_sorted_rows(
        compute_freshness(facts(make_fact(day=3), make_fact(day=11)), march(9))
    ) == [(2, march(11), -2)]
