import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.jobs.load import replay_files
from skyledger.jobs.restore import import_snapshot
from skyledger.schema import OBSERVATION
from skyledger.sources.lines import read_lines
from skyledger.sources.snapshot import has_export, read_export, write_export
from tests.builders import (
    HIGH,
    LOW,
    MEAN,
    RAIN,
    WIND,
    list_data_files,
    make_fact,
    facts,
    march,
    collect_sorted_rows,
)


def test_exports_are_globally_sorted_and_byte_identical(spark, tmp_path):
    facts_df = facts(
        *(make_fact(f"c{city}", day) for city in range(12) for day in range(city + 1))
    )
    folder = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not the export's to remove")

    assert write_export(facts_df.repartition(7), folder, min_rows_per_file=20) == 78
    first_export = [file.read_bytes() for file in list_data_files(folder)]
    write_export(
        facts_df.orderBy("observed_date").coalesce(1), folder, min_rows_per_file=20
    )
    assert [file.read_bytes() for file in list_data_files(folder)] == first_export
    assert (tmp_path / "notes.txt").exists()

    records_per_file = [
        list(csv.reader(content.decode().splitlines())) for content in first_export
    ]
    assert [records[0] for records in records_per_file] == [OBSERVATION.names] * 4
    keys = [record[:2] for records in records_per_file for record in records[1:]]
    assert keys == sorted(keys)


def test_failed_export_write_preserves_previous_export(spark, tmp_path, monkeypatch):
    write_export(facts(make_fact("old")), str(tmp_path))
    original_csv = DataFrameWriter.csv
    failing_df = spark.range(9).select(F.raise_error("made-up failure").cast("string"))
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda _, *args, **kwargs: original_csv(failing_df.write, *args, **kwargs),
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_export(facts(make_fact("new")), str(tmp_path))
    assert has_export(spark, str(tmp_path))
    assert collect_sorted_rows(read_export(spark, str(tmp_path)), "city_id") == [
        ("old",)
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    edge_values = {
        HIGH: math.nan,
        LOW: -math.inf,
        MEAN: 0.1 + 0.2,
        RAIN: None,
        WIND: 5e-324,
    }
    facts_df = facts(
        *(
            make_fact(city, **edge_values)
            for city in ("", " a ", '"', '""', "a,b", "a\nb", "\\", "#")
        )
    )
    write_export(facts_df, str(tmp_path))
    assert repr(collect_sorted_rows(read_export(spark, str(tmp_path)))) == repr(
        collect_sorted_rows(facts_df)
    )


def test_snapshot_import_is_idempotent(spark, warehouse, tmp_path):
    facts_df = facts(
        make_fact("aa", 1, **{RAIN: 1e-5}),
        make_fact("aa", 2, **{RAIN: None}),
        make_fact("b,b", 1),
    )
    write_export(facts_df, str(tmp_path / "export"))
    lines_df = read_lines(spark, str(tmp_path / "export"))
    assert [
        import_snapshot(warehouse, lines_df),
        import_snapshot(warehouse, lines_df),
    ] == [3, 3]
    assert collect_sorted_rows(
        warehouse.facts.read(), *OBSERVATION.names
    ) == collect_sorted_rows(facts_df)


def test_importing_missing_snapshot_is_noop(spark, warehouse, tmp_path):
    assert (
        import_snapshot(warehouse, read_lines(spark, str(tmp_path / "absent.csv"))) == 0
    )
    assert not Path(warehouse.root).exists()


def test_line_numbers_continue_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 401)))
    numbered_lines = collect_sorted_rows(
        read_lines(spark, str(tmp_path)), "line_no", "line"
    )
    assert numbered_lines == [
        (number, str(number)) for number in range(1, 401) for _ in "ab"
    ]


def test_replay_is_idempotent_for_loaded_and_quarantined_rows(
    spark, warehouse, tmp_path
):
    # The second line is intentionally truncated.
    (tmp_path / "weather.jsonl").write_text(
        '{"city_id": "aa", "observed_date": "2025-03-01"}\n{"city_id": "a\n'
    )
    lines_df = read_lines(spark, str(tmp_path / "weather.jsonl"))
    replay_files(warehouse, lines_df)
    replay_files(warehouse, lines_df)
    assert collect_sorted_rows(
        warehouse.facts.read(), "city_id", "observed_date", HIGH
    ) == [("aa", march(1), None)]
    quarantined = collect_sorted_rows(
        warehouse.unreadable_lines.read(), "line_no", "line", "status"
    )
    assert quarantined == [(2, '{"city_id": "a', "bad_json")]
