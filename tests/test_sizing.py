"""Tests for steps that adapt to input size, using synthetic histories and a per-task input target of a few KB."""

import uuid

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import ingest
from skyledger.jobs.restore import export_facts, restore_export
from skyledger.operators import checks, gate
from skyledger.operators.keyed import conform_to_schema, latest, with_date_blocks
from skyledger.operators.ordering import with_range_label
from skyledger.plans import landing_zone, quality
from skyledger.schema import KEY, OBSERVATION
from skyledger.sources import snapshot
from skyledger.sources.landing import read_landings, write_landings
from skyledger.sources.tables import SCHEMAS, Tables
from skyledger.storage.sizing import with_settings
from skyledger.storage.warehouse import Warehouse
from tests.builders import (
    MEAN,
    make_city_list,
    list_data_files,
    march,
    payload,
    plan_of,
    recorded_writes,
    make_recorded_archive,
    collect_sorted_rows,
)

SMALL_TASK_CONF = {
    "spark.skyledger.taskInputBytes": "8192",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(scope="module")
def two_sizes(spark, tmp_path_factory):
    """Write datasets of 1,000 and 4,000 rows and return their folders.

    Each city has two dates in different months, so no two keys share a date bitmask.
    """
    folders = []
    for num_rows in (1000, 4000):
        df = spark.range(0, num_rows, 1, 2).selectExpr(
            "id div 10 AS landing_id",
            "md5(string(id div 2)) AS city_id",
            "date_add(DATE '2022-01-01', int(id % 2 * 100)) AS observed_date",
            f"nullif(id % 70, 3) AS {MEAN}",
        )
        tables = {
            "bronze_weather": df.union(df.filter("landing_id = 7")),
            "fact_daily_weather": df,
            "landings": df.selectExpr(
                "landing_id", "timestamp_seconds(landing_id) AS started_at"
            ).distinct(),
            "dim_city": df.select("city_id").distinct(),
        }
        folders.append(str(tmp_path_factory.mktemp("sized")))
        for name, table_df in tables.items():
            conform_to_schema(table_df, SCHEMAS[name]).write.parquet(
                f"{folders[-1]}/{name}.parquet"
            )
    return folders


@pytest.fixture
def task_growth(spark, configure, two_sizes):
    """Return a function that measures the growth factor of a query's max tasks per stage for 4x the rows.

    The function also asserts that the small-task config does not change the query result.
    """
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_query(query, folder):
        job_group = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            rows = sorted(map(str, query(spark, folder).collect()))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = (
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return rows, max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    def measure_task_growth(query):
        expected, _ = run_query(query, two_sizes[1])
        configure(
            SMALL_TASK_CONF
            | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        )
        (_, small_input_tasks), (rows, large_input_tasks) = (
            run_query(query, folder) for folder in two_sizes
        )
        assert rows == expected
        return large_input_tasks / small_input_tasks

    return measure_task_growth


def test_with_settings_inherits_caller_config_without_modifying_it(spark, configure):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    configure({partitions_key: "2", timezone_key: "America/St_Johns"})
    with with_settings(spark.range(3), {partitions_key: 5}) as df:
        assert [
            df.sparkSession.conf.get(key) for key in (partitions_key, timezone_key)
        ] == ["5", "America/St_Johns"]
        assert spark.conf.get(partitions_key) == "2"
        assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'skyledger_*'").collect()


def test_stored_reports_task_count_scales_with_input(task_growth):
    assert task_growth(quality.quality_report_json) >= 2


def test_quality_suite_task_count_scales_with_input(task_growth):
    assert task_growth(quality.quality_suite) >= 2


def test_quality_verdict_task_count_scales_with_input(task_growth):
    assert task_growth(quality.quality_verdict) >= 2


def test_large_export_is_restored_without_shuffle_or_sort(
    spark, configure, two_sizes, warehouse
):
    source = Warehouse.scratch(spark, Tables(spark, two_sizes[0])["fact_daily_weather"])
    export_facts(source, 300)
    configure(SMALL_TASK_CONF)
    with recorded_writes() as written_dfs:
        restore_export(warehouse, source.export_folder)
    assert ["Exchange" in plan_of(df) for df in written_dfs] == [False]
    assert (
        written_dfs[0].sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        != "0"
    )
    assert collect_sorted_rows(
        warehouse.facts.read(), *OBSERVATION.names
    ) == collect_sorted_rows(source.facts.read(), *OBSERVATION.names)


def test_export_shuffles_facts_once_regardless_of_city_count(
    spark, configure, monkeypatch, two_sizes, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(snapshot, "_UNBUFFERED_TASKS", 3)
    facts_df = Tables(spark, two_sizes[0])["fact_daily_weather"]
    with recorded_writes() as written_dfs:
        snapshot.write_export(facts_df, str(tmp_path), 100)
    assert "Join" not in plan_of(written_dfs[-1])
    lines_per_file = [
        file.read_text().splitlines()[1:] for file in list_data_files(str(tmp_path))
    ]
    assert list(map(len, lines_per_file)) == [100] * 10
    keys = [line.split(",")[:2] for lines in lines_per_file for line in lines]
    assert keys == [
        [city, str(day)] for city, day in collect_sorted_rows(facts_df, *KEY)
    ]


@pytest.mark.parametrize(("ranges", "most"), [(1, 1), (2, 2), (4, 4), (5, 5), (3, 40)])
def test_with_range_label_assigns_each_value_to_its_range(spark, ranges, most):
    range_starts_df = spark.range(ranges).selectExpr("id * 10 AS value", "-id AS label")
    labeled_df = with_range_label(spark.range(60).toDF("value"), range_starts_df, most)
    assert collect_sorted_rows(labeled_df) == [
        (value, -min(value // 10, ranges - 1)) for value in range(60)
    ]


def test_facts_audit_task_count_scales_with_input(task_growth):
    assert task_growth(quality.stored_facts_audit) >= 2


def test_uniqueness_check_task_count_scales_with_input(task_growth):
    assert task_growth(quality.unique_city_date) >= 2


def test_large_fact_table_is_copied_to_warehouse_without_shuffle(
    spark, configure, two_sizes
):
    configure(SMALL_TASK_CONF)
    facts_df = Tables(spark, two_sizes[0])["fact_daily_weather"]
    with recorded_writes() as written_dfs:
        fact_table = Warehouse.scratch(spark, facts_df).facts
    assert ["Exchange" in plan_of(df) for df in written_dfs] == [False]
    assert collect_sorted_rows(
        fact_table.read(), *facts_df.columns
    ) == collect_sorted_rows(facts_df)
    assert {file.parent.name for file in list_data_files(fact_table.path)} == {
        "month_from=2022-01-01",
        "month_from=2022-04-01",
    }


@pytest.mark.parametrize("landings", [3, 90])
def test_large_landing_write_uses_concurrent_writers_and_keeps_all_rows(
    spark, configure, two_sizes, tmp_path, landings
):
    configure(SMALL_TASK_CONF)
    landing_expr = f"concat('n', pmod(hash(city_id), {landings})) AS landing"
    folder = str(tmp_path / "bronze")
    bronze_df = (
        Tables(spark, two_sizes[0])["bronze_weather"]
        .coalesce(1)
        .selectExpr("*", landing_expr)
    )
    with recorded_writes() as written_dfs:
        write_landings(bronze_df, folder)
    assert (
        written_dfs[0].sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        != "0"
    )
    assert collect_sorted_rows(
        read_landings(spark, folder), "landing", *KEY, MEAN
    ) == collect_sorted_rows(bronze_df, "landing", *KEY, MEAN)


def test_accepted_rows_are_not_sorted_before_shuffle(warehouse, monkeypatch):
    latest_dfs = []
    monkeypatch.setattr(
        ingest,
        "latest",
        lambda *args: latest_dfs.append(latest(*args)) or latest_dfs[-1],
    )
    archive = make_recorded_archive({("first", "aa"): payload(1, 2)})
    job = ingest.IngestJob(
        warehouse, make_city_list("aa"), archive, gold=False, export=False
    )
    assert job.run_window(march(1), march(2), run_id="first").rows_loaded == 2
    assert "Sort" not in plan_of(latest_dfs[0]).partition("Exchange")[2]


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def many_files(spark, two_sizes, tmp_path_factory):
    """Rewrite the 4,000-row dataset with at most 100 rows per file and return its folder."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("bronze_weather", "fact_daily_weather", "landings", "dim_city"):
        Tables(spark, two_sizes[1])[name].write.option(
            "maxRecordsPerFile", 100
        ).parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def keys_per_scan(spark, configure, monkeypatch, many_files):
    """Return a function that measures the maximum number of keys a single scan task reads and counts.

    The config used would otherwise make Spark read all files in one task. The function also asserts
    that the query result is unchanged.
    """

    def measure_max_keys_per_task(query, operator_module=checks):
        expected = collect_sorted_rows(query(spark, many_files))
        scanned_dfs = []
        configure(
            SMALL_TASK_CONF
            | {
                "spark.sql.files.minPartitionNum": "1",
                "spark.sql.files.openCostInBytes": "1",
            }
        )
        monkeypatch.setattr(
            operator_module,
            "with_date_blocks",
            lambda df: scanned_dfs.append(df) or with_date_blocks(df),
        )
        result_df = query(spark, many_files)
        assert collect_sorted_rows(result_df) == expected
        assert (
            result_df.sparkSession is spark
            and spark.conf.get("spark.sql.files.minPartitionNum") == "1"
        )
        return get_max_partition_rows(scanned_dfs[0])

    return measure_max_keys_per_task


@pytest.mark.parametrize(
    "query",
    [
        quality.quality_suite,
        quality.quality_verdict,
        quality.check_failure_trend,
        landing_zone.gate_cost_by_check,
        landing_zone.observation_revisions,
        landing_zone.days_lost_to_gate,
    ],
)
def test_landed_row_checks_limit_rows_per_task(keys_per_scan, query):
    assert keys_per_scan(query) <= 200


def test_quality_verdict_landings_per_task_stay_bounded_as_input_grows(
    spark, configure, two_sizes
):
    configure(SMALL_TASK_CONF)
    small_input_max, large_input_max = (
        get_max_partition_rows(quality.quality_verdict(spark, folder))
        for folder in two_sizes
    )
    assert large_input_max < 2 * small_input_max


def test_profile_reports_duplicate_null_and_empty_batches_for_large_input(
    spark, configure, two_sizes
):
    configure(SMALL_TASK_CONF)
    batches_df = spark.sql("SELECT explode(array(6L, 7L, 7L, -1L, NULL)) AS landing_id")
    profile_df = checks.profile_batches(
        Tables(spark, two_sizes[1])["bronze_weather"],
        ["landing_id"],
        batches=batches_df,
    )
    actual = collect_sorted_rows(
        profile_df, "landing_id", "row_count", "unique_city_date"
    )
    assert actual == [(None, 0, 0), (-1, 0, 0), (6, 10, 10), (7, 20, 10), (7, 20, 10)]


def test_facts_audit_limits_rows_per_task(keys_per_scan):
    assert keys_per_scan(quality.stored_facts_audit) <= 200


@pytest.mark.parametrize(
    ("query", "operator"),
    [
        (quality.unique_city_date, checks),
        (quality.key_constraints, gate),
        (quality.failing_rows_quarantine, gate),
    ],
)
def test_duplicate_key_detection_limits_rows_per_task(keys_per_scan, query, operator):
    assert keys_per_scan(query, operator) <= 200
