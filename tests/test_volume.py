"""Shuffle, sort and write volume tests on a synthetic history of 100 cities and 1,000 days."""

from pathlib import Path

import pytest

from skyledger.analytics.landing_zone import compute_settling_lag, audit_date_windows
from skyledger.jobs.gold import rebuild_gold, refresh_gold
from skyledger.jobs.load import load_landings
from skyledger.jobs.rollback import roll_back_landings
from skyledger.operators import checks, gate, joins
from skyledger.operators.keyed import conform_to_schema
from skyledger.plans import quality
from skyledger.schema import FACT, KEY, LANDED_ROW, MEASURES
from skyledger.sources.landing import read_landings, write_landings
from skyledger.sources.tables import SCHEMAS
from skyledger.sources.windows import LandedWindowSource
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import alerts, loading
from skyledger.streaming.replay import read_inbox, replay
from tests.builders import (
    LARGE_SCALE_CONF,
    MEAN,
    make_city_list,
    list_data_files,
    landed,
    landed_row,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)

NUM_ROWS = 100_000


def measure_shuffle_bytes_per_row(spark, action):
    """Return the shuffle bytes written by ``action`` per history row. A shuffled row takes at least six bytes."""
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()

    def get_shuffle_file_sizes():
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        ):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return (
        sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )
        / NUM_ROWS
    )


@pytest.fixture(scope="module")
def history(spark):
    """Synthetic landed rows in which landing n contains 200 days for city ``n div 5``."""
    df = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id div 200 AS landing_id",
        "timestamp_seconds(id div 200) AS landed_at",
        "string(id div 1000) AS city_id",
        "string(date_add(DATE '2022-01-01', int(id % 1000))) AS observed_date",
        f"10 + id / 1e5 AS {MEAN}",
    )
    return stage(conform_to_schema(df, LANDED_ROW))


@pytest.fixture
def stocked(spark, tmp_path, history):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "year")
    warehouse.facts.replace(history.drop("landing_id", "landed_at"))
    return warehouse


def test_file_lookup_by_key_avoids_per_key_shuffle(spark, configure, history, stocked):
    configure(LARGE_SCALE_CONF)
    keys_df = conform_to_schema(history.filter("observed_date NOT LIKE '2023%'"), FACT)
    files = []
    assert (
        measure_shuffle_bytes_per_row(
            spark, lambda: files.extend(stocked.facts._files_holding(keys_df, KEY))
        )
        < 2
    )
    assert {file.partition("/")[0] for file in files} == {
        "year_from=2022-01-01",
        "year_from=2024-01-01",
    }


def test_load_new_landings_avoids_shuffle_join(
    spark, configure, history, stocked, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    history.write.parquet(str(tmp_path / "inbox" / "first"))
    stream_df = read_inbox(spark, str(tmp_path / "inbox"), LANDED_ROW)
    batches = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            loading,
            "load_landings",
            lambda _, df, **__: batches.append((df.count(), plan_of(df))),
        )
        loading.load_new_landings(stream_df, stocked).drain()
    assert [(row_count, "hashpartitioning" in plan) for row_count, plan in batches] == [
        (NUM_ROWS, False)
    ]


def test_window_audit_shuffles_bitmasks_and_counts_out_of_window_duplicates(
    spark, configure, history
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    landed_df = history.selectExpr("1L AS landing_id", *KEY).filter(
        "city_id != '7' OR observed_date != '2023-01-01'"
    )
    landed_df = landed_df.union(
        landed_df.filter("city_id = '7' AND observed_date <= '2022-01-02'")
    )
    windows_df = spark.sql(
        "SELECT 1L landing_id, DATE '2022-01-02' range_start, date_add('2022-01-01', 997) range_end"
    )
    results = []
    assert (
        measure_shuffle_bytes_per_row(
            spark,
            lambda: results.extend(
                collect_sorted_rows(audit_date_windows(windows_df, landed_df))
            ),
        )
        < 3
    )
    assert results == [(1, 301, 1, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_lookup_matches_plain_join_with_saturated_filter(
    spark, configure, monkeypatch, how
):
    configure(LARGE_SCALE_CONF)
    monkeypatch.setattr(joins, "FILTER_BLOCKS", 2)
    df = spark.range(500).selectExpr("nullif(id % 400, 9) AS key", "id")
    lookup_df = spark.range(0, 200, 3).selectExpr(
        "int(nullif(id, 9)) AS key", "-id AS found"
    )
    assert collect_sorted_rows(
        joins.LookupTable(lookup_df, ["key"]).join_few(df, how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_rollback_does_not_shuffle_rows_of_unaffected_keys(
    spark, configure, history, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    first_landing_df = history.filter("landing_id = 0")
    prior_facts_df = conform_to_schema(history, FACT)
    load_landings(warehouse, first_landing_df)
    assert (
        measure_shuffle_bytes_per_row(
            spark,
            lambda: roll_back_landings(
                warehouse, first_landing_df, history, prior_facts_df, "a test"
            ),
        )
        < 3
    )
    assert (
        collect_sorted_rows(warehouse.rollbacks.read(), "action")
        == [("restored",)] * 200
    )


def test_landing_files_are_compressed_and_round_trip(spark, history, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    write_landings(history.selectExpr("*", "'all' AS landing"), bronze_dir)
    assert (
        sum(file.stat().st_size for file in list_data_files(bronze_dir)) < 20 * NUM_ROWS
    )
    assert collect_sorted_rows(
        read_landings(spark, bronze_dir), *KEY, MEAN
    ) == collect_sorted_rows(history, *KEY, MEAN)


def test_hot_key_detection_avoids_per_key_shuffle(spark):
    keys_df = spark.range(0, 10 * NUM_ROWS, 1, 1).selectExpr("md5(string(id)) AS key")
    assert (
        measure_shuffle_bytes_per_row(
            spark, lambda: joins.find_hot_keys(keys_df, ["key"])
        )
        < 10
    )


def test_matching_providers_are_compared_in_one_shuffle(spark, configure, history):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    landed_df = conform_to_schema(history, FACT).selectExpr(
        *KEY, "landing_id", "landed_at", f"{MEAN} AS landed_value"
    )
    peer_value_expr = (
        "if(observed_date = DATE '2022-01-05', 20, landed_value) AS peer_value"
    )
    peer_df = landed_df.filter("landing_id = 0").selectExpr(
        *KEY, "landed_at AS published_at", peer_value_expr
    )
    mismatches = []
    assert (
        measure_shuffle_bytes_per_row(
            spark,
            lambda: mismatches.extend(
                alerts._find_mismatches(landed_df, peer_df).collect()
            ),
        )
        < 45
    )
    assert [(row.landing_id, row.peer_value) for row in mismatches] == [(0, 20.0)]


@pytest.fixture(scope="module")
def with_repeats(history):
    """The history plus landing -1, which contains duplicates of a valid date, a malformed date and null."""
    dates = ["2025-03-01"] * 3 + ["2025-3-1", None] * 2 + ["2025-03-02", ""]
    return history.union(landed(*(landed_row(-1, observed_date=day) for day in dates)))


def test_failing_rows_are_found_without_shuffling_valid_rows(
    spark, configure, with_repeats
):
    configure(LARGE_SCALE_CONF)
    failures = []
    assert (
        measure_shuffle_bytes_per_row(
            spark,
            lambda: failures.extend(
                gate.failing_rows(with_repeats, ["landing_id"]).collect()
            ),
        )
        < 2
    )
    assert [(row.landing_id, row.failed_checks) for row in failures] == [
        (-1, "unique_city_date")
    ] * 7


@pytest.fixture(scope="module")
def shuffled_by(spark, history, tmp_path_factory):
    """Return a function that measures a named query's shuffle bytes per row on tables built from the history."""
    data_dir = tmp_path_factory.mktemp("history")
    tables = {
        "bronze_weather": history,
        "fact_daily_weather": history,
        "landings": history.selectExpr(
            "landing_id", "landed_at AS started_at"
        ).distinct(),
        "dim_city": history.select("city_id").distinct(),
    }
    for name, df in tables.items():
        conform_to_schema(df, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return lambda query: measure_shuffle_bytes_per_row(
        spark, lambda: query(spark, str(data_dir)).collect()
    )


def test_bitmasks_distinguish_date_string_variants(with_repeats):
    profile_df = checks.profile_batches(with_repeats, ["landing_id"]).filter(
        "landing_id <= 0"
    )
    assert collect_sorted_rows(
        profile_df, "row_count", "unique_city_date", "completeness_cities"
    ) == [(9, 5, 1), (200, 200, 1)]


def test_check_failure_trend_avoids_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.check_failure_trend) < 2


def test_quality_report_json_avoids_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.quality_report_json) < 2


def test_quality_suite_avoids_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.quality_suite) < 2


def test_quality_verdict_avoids_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.quality_verdict) < 2


def test_key_constraints_avoid_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.key_constraints) < 2


def test_only_valid_dates_count_as_duplicate_keys(with_repeats):
    assert collect_sorted_rows(
        gate.find_key_violations(with_repeats, ["landing_id"])
    ) == [(-1, 9, 2, 3, 1, 2)]


def test_window_source_does_not_shuffle_out_of_window_rows(spark, configure, history):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    requests_df = make_city_list("7").selectExpr(
        "*", "DATE '2022-03-01' AS start_date", "DATE '2022-03-09' AS end_date"
    )
    source, results = LandedWindowSource(history), []
    assert (
        measure_shuffle_bytes_per_row(
            spark,
            lambda: results.extend(source.serve(requests_df, MEASURES).rows.collect()),
        )
        < 2
    )
    assert sorted(row.observed_date for row in results) == [
        f"2022-03-0{day}" for day in range(1, 10)
    ]


def test_replay_writes_increments_separately_instead_of_sorting_all_rows(history):
    class NoOpStream:
        def drain(self):
            pass

    with recorded_writes() as written_dfs:
        replay(history, ["landing_id"], lambda _: NoOpStream())
    row_counts = [df.count() for df in written_dfs]
    assert len(row_counts) == 3 and sum(row_counts) == NUM_ROWS


def test_stored_facts_audit_avoids_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.stored_facts_audit) < 2


def test_gold_refresh_does_not_shuffle_facts(spark, configure, history, stocked):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stocked.cities.replace(make_city_list("7", "8"))
    rebuild_gold(stocked)
    upserted = stocked.facts.upsert(
        conform_to_schema(history.filter("city_id = '7'"), FACT)
    )
    assert (
        measure_shuffle_bytes_per_row(spark, lambda: refresh_gold(stocked, upserted))
        < 2
    )
    assert (
        collect_sorted_rows(stocked.gold_monthly.read(), "city_id", "refreshed")
        == [("7", True)] * 33 + [("8", False)] * 33
    )


def test_settling_lag_does_not_aggregate_or_sort_before_shuffle(history):
    plan = plan_of(compute_settling_lag(history))
    assert plan.count("FileScan") == 1
    assert not any(
        operator in plan.rpartition("Exchange")[2] for operator in ("Aggregate", "Sort")
    )


def test_settling_lag_handles_hot_keys(configure):
    configure(LARGE_SCALE_CONF)
    means_by_city = {"aa": [1.0] * 12 + [2.0, None], "bb": [1.0, 2.0, None]}
    landed_df = landed(
        *(
            landed_row(n, city, **{MEAN: mean})
            for city in means_by_city
            for n, mean in enumerate(means_by_city[city])
        )
    )
    assert collect_sorted_rows(compute_settling_lag(landed_df)) == [(19, 17, 0, 15, 13)]


def test_uniqueness_check_avoids_per_key_shuffle(shuffled_by):
    assert shuffled_by(quality.unique_city_date) < 2


def test_rewritten_landing_keeps_current_and_superseded_copies_compressed(
    history, tmp_path
):
    for _ in range(2):
        write_landings(
            history.selectExpr("*", "'all' AS landing"), str(tmp_path / "bronze")
        )
    for dir_name in ("bronze", "_superseded"):
        assert (
            0
            < sum(
                file.stat().st_size
                for file in list_data_files(str(tmp_path / dir_name))
            )
            < 20 * NUM_ROWS
        )
