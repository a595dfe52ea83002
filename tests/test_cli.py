import json
from unittest.mock import patch

import pytest

from skyledger.cli import main
from skyledger.jobs.ingest import IngestJob
from skyledger.schema import OBSERVATION
from skyledger.sources.snapshot import read_export, write_export
from skyledger.storage.warehouse import Warehouse
from tests.builders import (
    HIGH,
    MEAN,
    list_data_files,
    make_fact,
    facts,
    landed,
    landed_row,
    payload,
    make_recorded_archive,
    collect_sorted_rows,
)

CSV_HEADER = "city_id,city_name,country,latitude,longitude\n"


@pytest.fixture
def cities(tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text(f"{CSV_HEADER}aa,Old,XA,1,2\naa,Aa,XA,1,2\nbb,Bb,XA,3,4\n")
    return str(path)


def test_ingest_reports_outcome_and_exits_nonzero_on_failure(
    warehouse, cities, tmp_path, capsys
):
    responses_path = str(tmp_path / "responses")
    make_recorded_archive({("r1", "aa"): payload(1, 2)}).responses.write.parquet(
        responses_path
    )
    ingest_args = [
        "ingest",
        "--warehouse",
        warehouse.root,
        "--cities",
        cities,
        "--responses",
        responses_path,
    ]

    assert (
        main([*ingest_args, "--run-id", "r1", "--end", "2025-03-02", "--days", "2"])
        == 0
    )
    assert "run r1 loaded 2 rows: Bb: failed to fetch Bb" in capsys.readouterr().out
    assert main([*ingest_args, "--start", "2025-03-09", "--end", "2025-03-02"]) == 1
    assert "end 2025-03-02 precedes start 2025-03-09" in capsys.readouterr().err

    def read_report(name):
        files = list_data_files(f"{warehouse.reports_folder}/{name}")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert main(["report", "--warehouse", warehouse.root, "--today", "2025-03-08"]) == 0
    assert read_report("status") == [
        {"fact_rows": 2, "cities": 2, "latest_date": "2025-03-02", "freshness_days": 6}
    ]
    assert [(bar["label"], bar["warmth"]) for bar in read_report("diurnal_range")] == [
        ("Aa (XA)", 0.0)
    ]


def test_resume_preserves_custom_measure_of_interrupted_ingest(
    warehouse, cities, tmp_path, capsys
):
    responses_path = str(tmp_path / "responses")
    make_recorded_archive({("r1", "aa"): payload(1, snow=2)}).responses.write.parquet(
        responses_path
    )
    common_args = [
        "--warehouse",
        warehouse.root,
        "--cities",
        cities,
        "--responses",
        responses_path,
        "--no-export",
    ]
    with patch.object(
        IngestJob, "_land", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        main(["ingest", *common_args, "--run-id", "r1", "--measure", "snow:0:9"])

    assert main(["resume", *common_args]) == 0
    assert "finished 1 runs" in capsys.readouterr().out
    assert collect_sorted_rows(warehouse.run_log.read(), "run_id", "status") == [
        ("r1", "succeeded")
    ]
    assert collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.root).facts.read(), "snow"
    ) == [(2.0,)]


def test_replay_validates_part_files_of_a_landing_as_one_batch(warehouse, tmp_path):
    row_by_file = {
        "rejected/part-00000.json": landed_row(city="aa"),
        "rejected/part-00001.json": landed_row(city="bb", **{HIGH: 99.0}),
        "sound/part-00000.json": landed_row(city="cc"),
    }
    for name, row in row_by_file.items():
        file = tmp_path / "bronze" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(row, default=str))
    assert (
        main(
            [
                "replay",
                "--warehouse",
                warehouse.root,
                "--files",
                str(tmp_path / "bronze"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(warehouse.facts.read(), "city_id") == [("cc",)]


def test_load_export_restore_round_trip(spark, warehouse, cities, tmp_path):
    for landing_id, mean_temp in ((1, 14.0), (2, 15.0)):
        landed(landed_row(landing_id, day=landing_id, **{MEAN: mean_temp})).write.json(
            str(tmp_path / "inbox" / str(landing_id))
        )
        inbox_args = ["--inbox", str(tmp_path / "inbox"), "--format", "json"]
        assert (
            main(
                ["load", "--warehouse", warehouse.root, "--cities", cities, *inbox_args]
            )
            == 0
        )
    assert collect_sorted_rows(
        warehouse.gold_summary.read(), "city_name", "avg_temp_mean"
    ) == [("Aa", 14.5)]

    restored = Warehouse(spark, str(tmp_path / "copy"))
    assert main(["export", "--warehouse", warehouse.root]) == 0
    assert (
        main(
            [
                "restore",
                "--warehouse",
                restored.root,
                "--cities",
                cities,
                "--snapshot",
                warehouse.export_folder,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        restored.facts.read(), *OBSERVATION.names
    ) == collect_sorted_rows(warehouse.facts.read(), *OBSERVATION.names)
    assert collect_sorted_rows(restored.gold_summary.read()) == collect_sorted_rows(
        warehouse.gold_summary.read()
    )


def test_export_preserves_previous_export_when_fact_table_is_missing(spark, warehouse):
    write_export(facts(make_fact()), warehouse.export_folder)
    assert main(["export", "--warehouse", warehouse.root]) == 0
    assert collect_sorted_rows(
        read_export(spark, warehouse.export_folder)
    ) == collect_sorted_rows(facts(make_fact()))


def test_city_without_coordinates_is_rejected(warehouse, tmp_path):
    (tmp_path / "cities.csv").write_text(f"{CSV_HEADER}aa,Aa,XA,1,2\nbb,Bb,XA,,4\n")
    with pytest.raises(ValueError, match="entry 2"):
        main(
            [
                "restore",
                "--warehouse",
                warehouse.root,
                "--cities",
                str(tmp_path / "cities.csv"),
                "--snapshot",
                "none",
            ]
        )


def test_query_writes_result_to_parquet(spark, small_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "recent_runs",
                "--tables",
                small_tables,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
