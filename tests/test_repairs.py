"""Tests for gap backfills, landing rollbacks and filling values from the peer provider. All responses are synthetic."""

from datetime import timedelta
from urllib.parse import parse_qs

from skyledger.analytics.comparisons import blend_providers
from skyledger.jobs.backfill import BackfillJob
from skyledger.jobs.load import load_landings
from skyledger.jobs.rollback import roll_back_landings
from skyledger.sources.live import LiveArchive
from skyledger.sources.snapshot import read_export
from skyledger.sources.tables import SCHEMAS
from skyledger.sources.windows import ArchiveWindowSource
from tests.builders import (
    HIGH,
    MEAN,
    NOON,
    RAIN,
    make_city_list,
    make_fact,
    facts,
    make_df,
    landed,
    landed_row,
    march,
    payload,
    collect_sorted_rows,
)


def test_backfill_fetches_and_validates_each_gap_independently(spark, warehouse):
    missing_days = {2, 4, 50, 100}
    warehouse.facts.replace(
        facts(*(make_fact(day=day) for day in range(1, 121) if day not in missing_days))
    )
    response_by_start_date = {
        str(march(2)): payload(1, 2, 3, 4, **{MEAN: 1.0}),
        str(march(50)): payload(50, **{HIGH: 99.0}),
    }

    def fake_get(url, _):
        if (start_date := parse_qs(url)["start_date"][0]) not in response_by_start_date:
            raise TimeoutError
        return response_by_start_date[start_date].encode()

    archive = LiveArchive("", tasks=1, get=fake_get, sleep=lambda _: None)
    job = BackfillJob(warehouse, make_city_list("aa"), ArchiveWindowSource(archive))
    assert job.close_gaps(march(126)) == 2
    assert collect_sorted_rows(
        warehouse.backfill_log.read(),
        "start_date",
        "end_date",
        "rows_loaded",
        "message",
    ) == [
        (march(2), march(4), 3, "ok"),
        (march(50), march(50), 0, f"blocked by range_{HIGH}"),
        (march(100), march(100), 0, "AA: failed to fetch AA"),
    ]
    assert collect_sorted_rows(
        warehouse.facts.read().filter(f"{MEAN} = 1"), "observed_date"
    ) == [(march(n),) for n in (2, 3, 4)]
    assert collect_sorted_rows(warehouse.gold_summary.read(), "days_observed") == [
        (118,)
    ]
    assert read_export(spark, warehouse.export_folder).count() == 118


def test_rollback_reverts_to_earlier_landing_or_initial_facts(spark, warehouse):
    initial_facts_df = facts(make_fact("stored", **{MEAN: 1.0}), make_fact("untouched"))
    cities_by_landing = {
        1: ["shared"],
        2: ["shared", "stored"],
        3: ["shared", "stored", "new"],
    }
    bronze_rows = [
        landed_row(landing_id, city, **{MEAN: 10.0 + landing_id})
        for landing_id, cities in cities_by_landing.items()
        for city in cities
    ]
    bronze_rows = landed(
        *bronze_rows, landed_row(0, "new"), landed_row(0, "rejected", **{HIGH: 99.0})
    )
    warehouse.facts.replace(initial_facts_df)
    load_landings(warehouse, bronze_rows)

    for landing_ids in ([2], [3, 2, 0]):
        roll_back_landings(
            warehouse,
            landed(*map(landed_row, landing_ids)),
            bronze_rows,
            initial_facts_df,
            "wrong units",
        )
    assert collect_sorted_rows(warehouse.facts.read(), "city_id", MEAN) == [
        ("shared", 11.0),
        ("stored", 1.0),
        ("untouched", 14.0),
    ]
    assert collect_sorted_rows(
        warehouse.rollbacks.read(),
        "city_id",
        "withdrawn_landing_id",
        "action",
        "landing_id",
        MEAN,
    ) == [
        ("new", 3, "deleted", None, None),
        ("shared", 3, "reverted", 1, 11.0),
        ("stored", 3, "restored", None, 1.0),
    ]
    assert collect_sorted_rows(
        warehouse.batch_log.read().filter("status = 'withdrawn'"), "landing_id"
    ) == [(2,), (3,)]


def test_peer_temperatures_are_bias_corrected_by_lower_median_given_thirty_overlapping_days(
    spark,
):
    overlap_days_by_city = {"enough": 30, "too few": 29}
    overlap_keys = [
        (city, day)
        for city, num_days in overlap_days_by_city.items()
        for day in range(num_days)
    ]
    stored_facts = [
        make_fact(city, day, **{MEAN: 15.0 + day % 2, RAIN: 9.0})
        for city, day in overlap_keys
    ]
    peer_rows = [
        make_fact(*key, published_at=NOON)
        for key in (*overlap_keys, ("enough", 40), ("too few", 40), ("unknown", 40))
    ]
    superseded_row = make_fact(
        "enough", 40, published_at=NOON - timedelta(1), **{MEAN: 0.0}
    )

    stored_facts = facts(
        *stored_facts, make_fact("enough", 40, **{MEAN: -999.0, RAIN: None})
    )
    blended_df = blend_providers(
        stored_facts,
        make_df([*peer_rows, superseded_row], SCHEMAS["peer_weather"]),
        make_city_list(*overlap_days_by_city),
    )
    filled_rows = collect_sorted_rows(
        blended_df.filter("from_peer IS NOT NULL"), "city_id", MEAN, RAIN, "from_peer"
    )
    assert [row[:3] for row in filled_rows] == [
        ("enough", 15.0, 1.5),
        ("too few", 14.0, 1.5),
    ]
    assert filled_rows[0][3] == f"{MEAN}, {RAIN}"
