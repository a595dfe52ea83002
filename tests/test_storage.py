from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.load import KeyViolationError, load_batch, load_landings
from skyledger.jobs.reports import write_status
from skyledger.schema import FACT, KEY
from skyledger.session import run_concurrently
from skyledger.sources.landing import read_landings, write_landings
from skyledger.storage.files import Location
from skyledger.storage.journal import Journal
from skyledger.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    stage,
)
from skyledger.storage.warehouse import Warehouse
from tests.builders import (
    HIGH,
    RAIN,
    WIND,
    make_city_list,
    list_data_files,
    make_fact,
    facts,
    landed,
    landed_row,
    march,
    collect_sorted_rows,
)


def test_missing_tables_read_as_empty_with_schema(warehouse):
    assert warehouse.facts.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT
    ]
    assert {count for _, count in warehouse.row_counts().collect()} == {0}
    assert load_batch(warehouse, facts()) == 0
    assert not Path(warehouse.root).exists()


def test_reload_replaces_all_columns_of_matching_rows_only(warehouse):
    batch_df = facts(make_fact("aa", 1), make_fact("aa", 2), make_fact("bb", 1))
    assert [load_batch(warehouse, batch_df), load_batch(warehouse, batch_df)] == [3, 3]
    load_batch(warehouse, facts(make_fact("aa", 1, **{HIGH: 120.0})).drop(RAIN))
    assert collect_sorted_rows(warehouse.facts.read(), *KEY, HIGH, RAIN) == [
        ("aa", march(1), 120.0, None),
        ("aa", march(2), 19.0, 1.5),
        ("bb", march(1), 19.0, 1.5),
    ]


def test_upsert_appends_new_dates_and_rewrites_only_affected_partitions(warehouse):
    warehouse.facts.replace(facts(make_fact(day=-10), make_fact(day=1)))
    february_file, march_file = list_data_files(warehouse.facts.path)

    warehouse.facts.upsert(facts(make_fact(day=2)))
    assert february_file.exists() and march_file.exists()

    warehouse.facts.upsert(facts(make_fact(day=1)))
    assert february_file.exists() and not march_file.exists()
    assert warehouse.facts.read().count() == 3


def test_upsert_appends_new_keys_on_existing_date_and_rewrites_only_affected_files(
    warehouse,
):
    warehouse.facts.upsert(facts(make_fact("aa"), make_fact("bb")))
    (first_file,) = list_data_files(warehouse.facts.path)
    warehouse.facts.upsert(facts(make_fact("cc"), make_fact("dd")))
    (second_file,) = set(list_data_files(warehouse.facts.path)) - {first_file}
    assert first_file.exists()

    warehouse.facts.upsert(facts(make_fact("cc", **{WIND: 3.0})))
    assert first_file.exists() and not second_file.exists()
    assert collect_sorted_rows(warehouse.facts.read(), "city_id", WIND) == [
        ("aa", 22.0),
        ("bb", 22.0),
        ("cc", 3.0),
        ("dd", 22.0),
    ]


@pytest.mark.parametrize(
    ("write", "is_new", "all_moves"),
    [("upsert", False, 6), ("replace", False, 4), ("replace", True, 3)],
)
def test_recovery_completes_write_interrupted_after_any_move(
    spark, tmp_path, monkeypatch, write, is_new, all_moves
):
    old_df = facts(make_fact(day=1), make_fact(day=40))
    new_df = facts(make_fact(day=1, **{WIND: 3.0}), make_fact(day=40, **{WIND: 4.0}))
    original_move_to = Location.move_to
    # The first move commits the change.
    for num_moves in range(1, all_moves):
        table, allowed_moves = Warehouse(
            spark, str(tmp_path / str(num_moves))
        ).facts, iter(range(num_moves))
        if not is_new:
            table.replace(old_df)
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(
                Location,
                "move_to",
                lambda source, target: (
                    next(allowed_moves),
                    original_move_to(source, target),
                ),
            )
            getattr(table, write)(new_df)
        table.recover()
        assert collect_sorted_rows(table.read(), WIND) == [(3.0,), (4.0,)]


def test_failed_replace_leaves_table_unchanged(warehouse):
    warehouse.facts.replace(facts(make_fact()))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.facts.replace(
            warehouse.facts.read().withColumn(WIND, F.raise_error("made-up failure"))
        )
    assert collect_sorted_rows(warehouse.facts.read(), WIND) == [(22.0,)]


def test_recovery_completes_interrupted_landing_and_keeps_superseded_files(
    spark, tmp_path, monkeypatch
):
    def write_city_landings(folder, wind, *cities):
        landed_df = landed(*(landed_row(city=city, **{WIND: wind}) for city in cities))
        write_landings(
            landed_df.withColumn("landing", F.lit("march")).withColumn(
                "run", F.col("city_id")
            ),
            folder,
            partition_cols,
        )

    partition_cols = ("landing", "run")
    original_move_to = Location.move_to
    for num_moves in range(1, 5):
        folder, allowed_moves = f"{tmp_path}/{num_moves}/bronze/", iter(
            range(num_moves)
        )
        write_city_landings(folder, 1.0, "bb", "cc")
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(
                Location,
                "move_to",
                lambda source, target: (
                    next(allowed_moves),
                    original_move_to(source, target),
                ),
            )
            write_city_landings(folder, 2.0, "aa", "bb")
        Journal(spark, folder).recover()
        assert collect_sorted_rows(
            read_landings(spark, folder, partition_cols), "city_id", WIND
        ) == [("aa", 2.0), ("bb", 2.0), ("cc", 1.0)]
        assert [
            file.parent.name
            for file in list_data_files(f"{tmp_path}/{num_moves}/_superseded")
        ] == ["run=bb"]


def test_failed_report_write_preserves_previous_report(warehouse):
    write_status(warehouse, march(9), facts(make_fact()))
    files_before = list_data_files(f"{warehouse.reports_folder}/status")
    failing_df = (
        facts(make_fact())
        .repartition(2)
        .filter(F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull())
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_status(warehouse, march(10), failing_df)
    assert (
        files_before
        and list_data_files(f"{warehouse.reports_folder}/status") == files_before
    )


def test_concurrent_steps_overlap_and_share_scratch_scope(spark):
    barrier = Barrier(2, timeout=30)

    def run_step():
        barrier.wait()
        return create_scratch_folder(spark, "step")

    with scratch_scope():
        folders = run_concurrently(spark, run_step, run_step)
        assert [folder.exists() for folder in folders] == [True, True]
    assert not any(folder.exists() for folder in folders)


def test_partition_grain_depends_on_config_not_data_size(spark, configure):
    assert Warehouse.scratch(spark, facts(make_fact())).facts.grain == "month"
    configure({"spark.skyledger.factGrain": "day"})
    assert Warehouse.scratch(spark, facts(make_fact())).facts.grain == "day"


@pytest.mark.parametrize(
    "bad_row", [{}, {"city_id": None}, {"observed_date": "2025-03"}]
)
def test_key_violation_rejects_entire_batch(warehouse, bad_row):
    with pytest.raises(KeyViolationError):
        load_batch(warehouse, landed(landed_row(), landed_row(**bad_row)))
    assert not warehouse.facts.exists()


def test_failure_during_partition_swap_loses_no_rows(warehouse, monkeypatch, tmp_path):
    warehouse.facts.replace(facts(make_fact("aa"), make_fact("bb")))
    correction_df = facts(make_fact("aa", **{WIND: 3.0}))

    def remove_partition_and_fail(*_):
        next(Path(warehouse.facts.path).glob("month_from=*")).rename(tmp_path / "lost")
        raise OSError("made-up storage failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "_publish", remove_partition_and_fail)
        warehouse.facts.upsert(correction_df)

    warehouse.facts.upsert(correction_df)
    assert collect_sorted_rows(warehouse.facts.read(), "city_id", WIND) == [
        ("aa", 3.0),
        ("bb", 22.0),
    ]
    warehouse.facts.upsert(facts(make_fact("bb", **{WIND: 4.0})))
    warehouse.facts.recover()
    assert collect_sorted_rows(warehouse.facts.read(), "city_id", WIND) == [
        ("aa", 3.0),
        ("bb", 4.0),
    ]


def test_append_does_not_commit_temporary_files_from_killed_append(warehouse):
    new_day_df = facts(make_fact(day=2))
    warehouse.facts.replace(facts(make_fact(day=1)))
    new_day_df.write.parquet(
        f"{warehouse.facts.path}/_temporary/0/task_1_0001_m_000000/month_from=2025-03-01"
    )
    warehouse.facts.upsert(new_day_df)
    assert collect_sorted_rows(warehouse.facts.read(), "observed_date") == [
        (march(1),),
        (march(2),),
    ]


def test_out_of_order_landing_does_not_overwrite_newer_rows(warehouse):
    load_landings(
        warehouse,
        landed(landed_row(2), landed_row(3, day=2), landed_row(3, **{HIGH: 99.0})),
    )
    load_landings(warehouse, landed(landed_row(1), landed_row(1, day=2)))
    assert collect_sorted_rows(
        warehouse.facts.read(), "observed_date", "landing_id"
    ) == [(march(1), 2), (march(2), 1)]
    assert collect_sorted_rows(
        warehouse.batch_log.read().drop("file_name", "logged_at")
    ) == [
        (1, "succeeded", 2, "ok"),
        (2, "succeeded", 1, "ok"),
        (3, "failed", 0, f"blocked by range_{HIGH}"),
    ]


def test_calendar_boundary_dates_can_be_reloaded(warehouse):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    for _ in range(2):
        load_batch(warehouse, landed(*(landed_row(observed_date=day) for day in days)))
    assert [
        str(day)
        for (day,) in collect_sorted_rows(warehouse.facts.read(), "observed_date")
    ] == days


def test_city_dimension_upsert_keeps_cities_missing_from_source(warehouse):
    for city_ids in (("aa", "bb"), ("bb", "cc"), ("bb", "cc")):
        warehouse.cities.upsert(make_city_list(*city_ids))
    assert collect_sorted_rows(warehouse.cities.read(), "city_id") == [
        ("aa",),
        ("bb",),
        ("cc",),
    ]


def test_reopened_fact_table_keeps_original_partition_grain(spark, warehouse):
    Warehouse(spark, warehouse.root, "day").facts.replace(
        facts(make_fact(day=1), make_fact(day=2))
    )
    reopened = Warehouse(spark, warehouse.root)
    reopened.facts.upsert(facts(make_fact(day=2)))
    assert [file.parent.name for file in list_data_files(reopened.facts.path)] == [
        "day_from=2025-03-01",
        "day_from=2025-03-02",
    ]


def test_scratch_uses_shared_folder_and_scope_removes_only_its_own_data(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    unscoped_df = stage(spark.range(3))
    with scratch_scope():
        stage(spark.range(2))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
