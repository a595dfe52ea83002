"""Tests for streaming queries with late, duplicate and reprocessed input, restarting between deliveries."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators.coverage import summarize_coverage
from skyledger.schema import LANDED_ROW, OBSERVATION, RESPONSE
from skyledger.sources.tables import SCHEMAS
from skyledger.streaming import alerts, loading, monitors
from skyledger.streaming.replay import read_inbox
from tests.builders import (
    HIGH,
    MEAN,
    NOON,
    make_city_list,
    make_fact,
    facts,
    make_df,
    landed_row,
    march,
    payload,
    collect_sorted_rows,
)


class Inbox:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.stream = read_inbox(spark, str(folder), schema)
        self._schema = schema
        self._deliveries = (str(folder / f"delivery-{index}") for index in count())

    def deliver(self, *rows):
        make_df(list(rows), self._schema).repartition(2).write.parquet(
            next(self._deliveries)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    inbox_ids = count()
    return lambda schema: Inbox(spark, tmp_path / f"inbox-{next(inbox_ids)}", schema)


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash after the sink write, so the micro-batch is replayed."""
    last_commit = max(
        Path(warehouse.root).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_response(city, attempt=1, status=200, body=None, minute=0):
    response_fields = {
        "received_at": NOON + timedelta(minutes=minute),
        "http_status": status,
        "body": body,
    }
    return {"run_id": "r1", "city_id": city, "attempt": attempt} | response_fields


def test_each_landing_is_loaded_and_logged_exactly_once(warehouse, inbox):
    landing_inbox = inbox(LANDED_ROW)
    newer_rows = [landed_row(2), landed_row(2, "bb")]
    invalid_rows = [landed_row(3, **{HIGH: 99.0})]
    landing_inbox.deliver(*newer_rows, *invalid_rows)
    landing_inbox.deliver(*newer_rows, landed_row(4, day=9), landed_row(4, day=9))
    loading.load_new_landings(landing_inbox.stream, warehouse).drain()

    delete_last_commit(warehouse)
    landing_inbox.deliver(landed_row(1), landed_row(1, "cc"), *invalid_rows)
    loading.load_new_landings(landing_inbox.stream, warehouse).drain()

    assert collect_sorted_rows(warehouse.facts.read(), "city_id", "landing_id") == [
        ("aa", 2),
        ("bb", 2),
        ("cc", 1),
    ]
    log_rows = collect_sorted_rows(
        warehouse.batch_log.read(), "landing_id", "rows_loaded"
    )
    assert log_rows == [(1, 2), (2, 2), (3, 0), (4, 0)]


def test_standalone_file_delivered_twice_is_loaded_once(warehouse, inbox, tmp_path):
    landing_inbox = inbox(LANDED_ROW)
    arrow_table = make_df([landed_row(1), landed_row(1, "bb")], LANDED_ROW).toArrow()
    for name in ("first.parquet", "the same again.parquet"):
        pq.write_table(arrow_table, tmp_path / "inbox-0" / name)
    loading.load_new_landings(landing_inbox.stream, warehouse).drain()
    assert collect_sorted_rows(
        warehouse.batch_log.read(), "landing_id", "rows_loaded"
    ) == [(1, 2)]


def test_each_response_is_flattened_or_quarantined_exactly_once(warehouse, inbox):
    response_inbox = inbox(RESPONSE)
    first_attempts = make_response("aa", body=payload(1, 2)), make_response(
        "bb", status=503, body=payload(1)
    )
    response_inbox.deliver(*first_attempts, *first_attempts)
    loading.flatten_responses(response_inbox.stream, warehouse).drain()

    delete_last_commit(warehouse)
    response_inbox.deliver(
        *first_attempts,
        make_response("bb", 2, body=payload(1)),
        make_response("cc", body="<made-up page>"),
    )
    loading.flatten_responses(response_inbox.stream, warehouse).drain()

    flattened = collect_sorted_rows(
        loading.get_response_rows_table(warehouse).read(),
        "city_id",
        "attempt",
        "position",
    )
    assert flattened == [("aa", 1, 1), ("aa", 1, 2), ("bb", 2, 1)]
    quarantined = collect_sorted_rows(
        loading.get_quarantined_responses_table(warehouse).read(), "city_id", "verdict"
    )
    assert quarantined == [("bb", "http_error"), ("cc", "bad_json")]


def test_monthly_gold_includes_late_rows_without_double_counting(warehouse, inbox):
    warehouse.cities.replace(make_city_list("aa"))
    fact_inbox = inbox(OBSERVATION)
    fact_inbox.deliver(make_fact(day=1), make_fact(day=800))
    loading.maintain_monthly_gold(fact_inbox.stream, warehouse).drain()

    delete_last_commit(warehouse)
    fact_inbox.deliver(make_fact(day=2, **{MEAN: 15.0}))
    loading.maintain_monthly_gold(fact_inbox.stream, warehouse).drain()
    assert collect_sorted_rows(
        warehouse.gold_monthly.read(), "days_observed", "avg_temp_mean"
    ) == [(1, 14.0), (2, 14.5)]


def test_late_backfill_closes_coverage_gap(warehouse, inbox):
    landing_inbox = inbox(LANDED_ROW)

    def deliver_and_get_coverage(*days):
        landing_inbox.deliver(*(landed_row(day=day) for day in days))
        monitors.track_coverage(landing_inbox.stream, warehouse).drain()
        return collect_sorted_rows(
            summarize_coverage(monitors.get_coverage_blocks_table(warehouse).read())
        )

    assert deliver_and_get_coverage(1, 4, 4, 400) == [
        ("aa", march(1), march(400), 3, 397, 2)
    ]
    assert deliver_and_get_coverage(1, 2, 3) == [
        ("aa", march(1), march(400), 5, 395, 1)
    ]


def test_late_responses_are_counted_once_in_their_event_time_window(warehouse, inbox):
    response_inbox = inbox(RESPONSE)

    def deliver_and_get_windows(*rows):
        response_inbox.deliver(*rows)
        monitors.monitor_outages(response_inbox.stream, warehouse).drain()
        return [
            row[1:]
            for row in collect_sorted_rows(
                monitors.get_outage_windows_table(warehouse).read()
            )
        ]

    timeout_response = make_response("aa", status=None)
    assert deliver_and_get_windows(
        timeout_response, make_response("bb", minute=9000)
    ) == [(1, 1, 1, True), (1, 0, 0, False)]
    assert deliver_and_get_windows(timeout_response, make_response("cc", minute=4)) == [
        (2, 1, 1, False),
        (1, 0, 0, False),
    ]


def test_hourly_counters_stay_correct_after_micro_batch_replay(warehouse, inbox):
    landing_inbox = inbox(LANDED_ROW)
    landing_inbox.deliver(
        landed_row(1, **{HIGH: -99.0, MEAN: None}), landed_row(90_000)
    )
    monitors.monitor_quality(landing_inbox.stream, warehouse).drain()

    delete_last_commit(warehouse)
    landing_inbox.deliver(landed_row(59))
    monitors.monitor_quality(landing_inbox.stream, warehouse).drain()
    assert [
        row[2:]
        for row in collect_sorted_rows(
            monitors.get_hourly_quality_table(warehouse).read()
        )
    ] == [(2, 1, 1, 1), (1, 0, 0, 0)]


def test_state_store_uses_rocksdb_and_configured_partitions_without_changing_session(
    spark, configure, warehouse, inbox
):
    configure({"spark.skyledger.statePartitions": "3"})
    landing_inbox = inbox(LANDED_ROW)
    conf_before = spark.conf.getAll
    landing_inbox.deliver(landed_row())
    query = monitors.track_coverage(landing_inbox.stream, warehouse).start(
        availableNow=True
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.getAll == conf_before


def test_anomaly_alerts_are_deduplicated(warehouse, inbox):
    baselines_df = alerts.compute_monthly_baselines(
        facts(*(make_fact(day=day, **{MEAN: 10.0 + day % 2}) for day in range(1, 21)))
    )
    landing_inbox = inbox(LANDED_ROW)
    for means in ((30.0, 30.0, 10.5), (30.0, 31.0, 99.0)):
        landing_inbox.deliver(*(landed_row(day=25, **{MEAN: mean}) for mean in means))
        alerts.alert_on_anomalies(landing_inbox.stream, baselines_df, warehouse).drain()
    assert collect_sorted_rows(alerts.anomalies(warehouse).read(), "value") == [
        (30.0,),
        (31.0,),
    ]


def test_provider_streams_are_joined_regardless_of_arrival_order(warehouse, inbox):
    landing_inbox = inbox(LANDED_ROW)
    peer_inbox = inbox(SCHEMAS["peer_weather"])

    def make_peer_row(city, offset_hours):
        return make_fact(
            city, published_at=NOON + timedelta(hours=offset_hours), **{MEAN: 16.1}
        )

    landing_inbox.deliver(landed_row(0, "aa"))
    peer_inbox.deliver(make_peer_row("bb", -168))
    alerts.cross_check_providers(
        landing_inbox.stream, peer_inbox.stream, warehouse
    ).drain()

    delete_last_commit(warehouse)
    landing_inbox.deliver(landed_row(0, "bb"), landed_row(0, "bb"))
    peer_inbox.deliver(
        make_peer_row("aa", 168), make_peer_row("aa", 169), make_peer_row("bb", -168)
    )
    alerts.cross_check_providers(
        landing_inbox.stream, peer_inbox.stream, warehouse
    ).drain()
    assert collect_sorted_rows(alerts.disagreements(warehouse).read(), "city_id") == [
        ("aa",),
        ("bb",),
    ]
