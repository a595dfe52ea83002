"""Tests for the ingest job and the live archive client. All responses are synthetic; no test uses the network."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.error import HTTPError, URLError
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.ingest import IngestJob, land_windows
from skyledger.jobs.restore import import_snapshot
from skyledger.operators.coverage import compute_backfill_ranges, compute_city_freshness
from skyledger.operators.requests import with_date_window
from skyledger.plans import ingest
from skyledger.schema import BRONZE, KEY, REQUEST_KEY, RUN_REQUEST, Measure
from skyledger.sources.archive import RecordedArchive
from skyledger.sources.lines import read_lines
from skyledger.sources.live import LiveArchive
from skyledger.sources.snapshot import read_export, write_export
from skyledger.sources.tables import Tables
from skyledger.storage.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.builders import (
    HIGH,
    MEAN,
    NOON,
    RAIN,
    make_city_list,
    list_data_files,
    make_fact,
    facts,
    make_df,
    march,
    payload,
    plan_of,
    make_recorded_archive,
    collect_sorted_rows,
)


def make_run_requests(*run_ids):
    rows = [
        {"run_id": run_id, "started_at": NOON + timedelta(minutes=i)}
        for i, run_id in enumerate(run_ids)
    ]
    return make_df(rows, RUN_REQUEST)


@contextmanager
def stopping_at(step):
    with patch.object(
        IngestJob, step, side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        yield


def collect_run_log(warehouse):
    return collect_sorted_rows(
        warehouse.run_log.read().selectExpr(
            "run_id", "finished_at IS NOT NULL", "message"
        )
    )


def test_rejected_run_is_landed_reported_and_logged_but_not_loaded(warehouse):
    archive = make_recorded_archive(
        {("r1", "aa"): payload(1), ("r1", "bb"): payload(1, **{HIGH: 95.0})}
    )
    IngestJob(warehouse, make_city_list("aa", "bb"), archive).run(
        make_run_requests("r1")
    )

    assert not any(
        table.exists()
        for table in (warehouse.facts, warehouse.gold_monthly, warehouse.gold_summary)
    )
    assert not Path(warehouse.export_folder).exists()
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in list_data_files(warehouse.bronze_folder)
        )
        == 2
    )
    assert (
        json.loads(
            (Path(warehouse.reports_folder) / "latest_quality.json").read_text()
        )["passed"]
        is False
    )
    log_rows = collect_sorted_rows(
        warehouse.run_log.read(), "status", "rows_loaded", "quality_passed", "message"
    )
    assert log_rows == [("failed", 0, False, f"blocked by range_{HIGH}")]


def test_crash_after_load_is_logged_and_resumed_without_refetching(warehouse):
    cities_df = make_city_list("aa")
    runs_df = make_run_requests("r1", "r2")
    archive = make_recorded_archive(
        {("r1", "aa"): payload(1, 2), ("r2", "aa"): payload(2, 3, **{MEAN: 17.0})}
    )
    job = IngestJob(warehouse, cities_df, archive)
    job.run(runs_df.filter("run_id = 'r1'"))
    for _ in range(2):
        with stopping_at("publish"):
            job.resume(runs_df)
    assert collect_run_log(warehouse) == [
        ("r1", True, "ok"),
        ("r2", False, "OSError: made-up failure"),
    ]

    resumed_df = IngestJob(warehouse, cities_df, make_recorded_archive({})).resume(
        runs_df
    )
    assert collect_sorted_rows(resumed_df, "run_id", "status") == [("r2", "succeeded")]
    assert collect_sorted_rows(
        warehouse.gold_summary.read(), "days_observed", "avg_temp_mean"
    ) == [(3, 16.0)]
    assert collect_sorted_rows(
        read_export(warehouse.spark, warehouse.export_folder), MEAN
    ) == [(14.0,), (17.0,), (17.0,)]
    assert collect_run_log(warehouse) == [("r1", True, "ok"), ("r2", True, "ok")]


def test_resumed_run_does_not_overwrite_later_run(warehouse):
    archive = make_recorded_archive(
        {
            ("r1", "aa"): payload(1, 2, **{MEAN: 10.0}),
            ("r2", "aa"): payload(2, **{MEAN: 17.0}),
        }
    )
    job = IngestJob(
        warehouse, make_city_list("aa"), archive, gold="refresh", export=False
    )
    runs_df = make_run_requests("r1", "r2")
    with stopping_at("_land"):
        job.run(runs_df.filter("run_id = 'r1'"))
    job.run(runs_df.filter("run_id = 'r2'"))
    job.resume()
    assert collect_sorted_rows(warehouse.facts.read(), "observed_date", MEAN) == [
        (march(1), 10.0),
        (march(2), 17.0),
    ]
    assert collect_sorted_rows(warehouse.gold_summary.read(), "avg_temp_mean") == [
        (13.5,)
    ]
    assert collect_run_log(warehouse) == [("r1", True, "ok"), ("r2", True, "ok")]


def test_reused_run_id_resumes_run_even_if_id_is_empty_string(warehouse):
    job = IngestJob(
        warehouse,
        make_city_list("aa"),
        make_recorded_archive({("", "aa"): payload(1)}),
        gold=False,
        export=False,
    )
    with stopping_at("_land"):
        job.run_window(end=march(1), run_id="")
    retries = [
        replace(job, archive=make_recorded_archive({})).run_window(run_id="")
        for _ in range(2)
    ]
    assert [(outcome.rows_loaded, outcome.target_end) for outcome in retries] == [
        (1, march(1))
    ] * 2
    assert collect_run_log(warehouse) == [("", True, "ok")]


def test_custom_measure_needs_only_config_and_is_preserved_by_unconfigured_writers(
    spark, warehouse, tmp_path
):
    warehouse.facts.replace(facts(make_fact("old")))
    bodies = {
        ("r1", "aa"): payload(1, humidity=80),
        ("r1", "bb"): payload(1, Humidity=500),
        ("r1", "cc"): payload(1, humidity="damp"),
        ("r2", "aa"): payload(1, humidity=101),
    }
    measures = (Measure("humidity", 0, 100),)
    job = IngestJob(
        warehouse,
        make_city_list("aa", "bb", "cc"),
        make_recorded_archive(bodies),
        measures=measures,
        gold=False,
    )
    job.run(make_run_requests("r1", "r2"))
    messages = [message for _, _, message in collect_run_log(warehouse)]
    assert messages == ["CC: bad value in humidity for CC", "blocked by range_humidity"]
    report = json.loads(
        (Path(warehouse.reports_folder) / "latest_quality.json").read_text()
    )
    assert {"range_humidity", "nulls_humidity"} < {
        result["name"] for result in report["results"]
    }

    reopened = Warehouse(spark, warehouse.root)
    restored = Warehouse(spark, str(tmp_path / "copy"))
    reopened.facts.upsert(facts(make_fact("bb")))
    restored.declare(measures)
    import_snapshot(restored, read_lines(spark, warehouse.export_folder))
    for target in (reopened, restored):
        assert collect_sorted_rows(target.facts.read(), "city_id", "humidity") == [
            ("aa", 80.0),
            ("bb", None),
            ("old", None),
        ]
    with pytest.raises(ValueError, match="no other column"):
        warehouse.declare([Measure("Latitude", 0, 1)])


def test_archive_lag_setting_applies_to_ingest_backfill_and_freshness(spark, configure):
    configure({"spark.skyledger.archiveLagDays": "2"})
    facts_df = facts(make_fact(day=15))
    cities_df = make_city_list("aa")
    assert collect_sorted_rows(
        with_date_window(make_run_requests("r1")), "end_date"
    ) == [(march(18),)]
    assert collect_sorted_rows(
        compute_backfill_ranges(facts_df, cities_df, march(20))
    ) == [("aa", march(16), march(18), 3)]
    assert collect_sorted_rows(
        compute_city_freshness(facts_df, cities_df, march(20)), "stale"
    ) == [(True,)]


def test_recorded_archive_parses_json_only_after_joining_requests(spark):
    requests_df = spark.range(1).selectExpr(
        "string(id) AS run_id", "hex(id) AS city_id"
    )
    plan = plan_of(make_recorded_archive({("r1", "aa"): payload(1)}).fetch(requests_df))
    above_join, _, below_join = plan.partition("Join")
    assert "from_json" in above_join and "from_json" not in below_join


def test_ingest_restores_missing_facts_from_export_and_truncates_long_message(
    warehouse,
):
    write_export(facts(make_fact("old", 1)), warehouse.export_folder)
    failing_cities = [f"s{i}" for i in range(40)]
    job = IngestJob(
        warehouse,
        make_city_list("aa", *failing_cities),
        make_recorded_archive({("r1", "aa"): payload(2)}),
        gold=False,
    )
    outcome = job.run(make_run_requests("r1")).first()

    assert collect_sorted_rows(warehouse.facts.read(), *KEY) == [
        ("aa", march(2)),
        ("old", march(1)),
    ]
    assert (outcome.status, outcome.failed_cities) == ("succeeded", 40)
    assert (
        outcome.message
        == "; ".join(f"S{i}: failed to fetch S{i}" for i in range(40))[:500]
    )


def test_land_windows_overwrites_partition_unless_batch_is_empty(spark, tmp_path):
    archive = make_recorded_archive(
        {("r1", "aa"): payload(1, 2), ("r2", "aa"): payload(3, **{RAIN: None})}
    )
    for run_id in ("r1", "r2", "r3"):
        land_windows(
            make_run_requests(run_id), make_city_list("aa"), archive, str(tmp_path)
        )
    (file,) = list_data_files(str(tmp_path))
    row = json.loads(file.read_text())
    assert file.parent.name == "landing=weather_2025-03-14_2025-03-14"
    assert (list(row), row["observed_date"], row[RAIN]) == (
        BRONZE.names,
        "2025-03-03",
        None,
    )


def test_live_archive_retries_only_failed_requests_with_exponential_backoff():
    responses_by_query = {
        "quick": [b'{"daily": {}}'],
        "third": [
            TimeoutError(),
            HTTPError("", 503, "", None, None),
            b'{"daily": null}',
        ],
        "never": [b"\xff", b"{}", b"[]", URLError(ConnectionRefusedError())],
    }
    delays, timeouts = [], set()

    def fake_get(url, timeout):
        timeouts.add(timeout)
        response = responses_by_query[url.removeprefix("archive?")].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    with ThreadPoolExecutor(2) as pool:
        outcomes = LiveArchive("archive", get=fake_get, sleep=delays.append).settle(
            list(responses_by_query), pool
        )
    assert [tuple(outcome.values()) for outcome in outcomes] == [
        (1, 0, '{"daily": {}}', None),
        (3, 6, '{"daily": null}', None),
        (4, 14, None, "connection_error"),
    ]
    assert timeouts == {30.0}
    assert all(
        base_delay <= delay <= 1.25 * base_delay
        for delay, base_delay in zip(delays, (2, 4, 8), strict=True)
    )


def test_live_archive_matches_recorded_archive_for_same_responses(spark, odd_tables):
    responses_df = Tables(spark, odd_tables)["archive_responses"]
    response_by_attempt = {
        (f"?{row.run_id}|{row.city_id}", row.attempt): row
        for row in responses_df.collect()
    }
    attempts_by_url = {}

    def fake_get(url, _):
        attempts_by_url[url] = attempts_by_url.get(url, 0) + 1
        response = response_by_attempt.get((url, attempts_by_url[url]))
        if response is None or response.http_status is None:
            raise TimeoutError
        if response.http_status != 200:
            raise HTTPError(url, response.http_status, "", None, None)
        return (response.body or "").encode()

    requests_df = responses_df.select(
        *REQUEST_KEY, F.concat_ws("|", *REQUEST_KEY).alias("query")
    ).distinct()
    live_df = LiveArchive("", tasks=3, get=fake_get, sleep=lambda _: None).fetch(
        requests_df
    )
    assert live_df.rdd.getNumPartitions() == 3
    assert collect_sorted_rows(live_df) == collect_sorted_rows(
        RecordedArchive(responses_df).fetch(requests_df)
    )


def test_live_archive_fetch_uses_configured_url(spark, configure, tmp_path):
    inputs = {
        "run_requests": [("r1", NOON, None, None, None)],
        "city_config": [(1, "aa", "Aa", "XA", 1.0, 2.0)],
    }
    tables_dir = write_tables(tmp_path, inputs)
    # Stub the archive with a local file named after the request URL.
    query = ingest.request_table(spark, tables_dir).first().query
    (tmp_path / f"archive?{unquote(query)}").write_text(payload(14))
    configure({ingest.ARCHIVE_URL_SETTING: (tmp_path / "archive").as_uri()})
    assert collect_sorted_rows(
        ingest.live_archive_fetch(spark, tables_dir), "attempts", "payload", "error"
    ) == [(1, payload(14), None)]
