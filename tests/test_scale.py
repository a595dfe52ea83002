"""Tests for code paths specific to large or skewed data, and the query plan properties needed to scale."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.operators import joins
from skyledger.operators.joins import skew_join, find_hot_keys, join_lookup
from skyledger.operators.keyed import conform_to_schema, latest
from skyledger.operators.ordering import (
    exact_percentiles,
    with_position,
    with_previous_row,
)
from skyledger.plans import gold, landing_zone, quality, streams
from skyledger.sources.tables import SCHEMAS, Tables
from skyledger.storage.scratch import stage, staged_bytes
from tests.builders import (
    LARGE_SCALE_CONF,
    MEAN,
    make_fact,
    facts,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)

NUM_ROWS = 30_000


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame where key 0 has a third of the rows and every other key has one or two."""
    configure(
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id div 3 + 1) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS found")
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_join_lookup_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(NUM_ROWS).toDF("key")
    assert collect_sorted_rows(find_hot_keys(skewed, ["key"])) == [(0,)]
    assert get_max_partition_rows(skewed.join(lookup_df, "key")) > NUM_ROWS / 3
    assert (
        get_max_partition_rows(join_lookup(skewed, lookup_df, ["key"])) < NUM_ROWS / 10
    )


def test_skew_join_spreads_hot_keys_on_both_sides(skewed):
    right_df = skewed.selectExpr("if(key <= 1, 1 - key, key) AS key", "id AS other")
    joined_df = skew_join(skewed, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    assert get_max_partition_rows(joined_df) < joined_df.count() / 10


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    df = spark.range(10**9, 10**9 + 1000)
    lookup_df = stage(spark.range(1000))
    assert "BroadcastHashJoin" in plan_of(join_lookup(df, lookup_df, ["id"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in plan_of(join_lookup(df, lookup_df, ["id"]))


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    df = spark.range(10**5).selectExpr("id AS key", "sha2(string(id), 512) AS padding")
    many_rows_df = stage(spark.range(3_000_000).selectExpr("id div 100000 AS key"))
    wide_rows_df = stage(
        spark.range(30).selectExpr(
            "id AS key", "array_repeat(repeat('x', 1000), 1000) AS series"
        )
    )
    assert max(map(staged_bytes, (many_rows_df, wide_rows_df))) < 1 << 20
    assert "Broadcast" not in plan_of(join_lookup(df, wide_rows_df, ["key"]))
    assert "Broadcast" not in plan_of(skew_join(df, many_rows_df, ["key"]))


def test_previous_row_is_correct_across_hot_key_chunks(skewed):
    previous_id_by_key, expected = {}, []
    for key, row_id in collect_sorted_rows(skewed):
        expected.append((key, row_id, previous_id_by_key.get(key)))
        previous_id_by_key[key] = row_id
    assert (
        collect_sorted_rows(
            with_previous_row(skewed, ["key"], ["id"]), "key", "id", "previous.id"
        )
        == expected
    )


def test_global_row_numbering_avoids_single_partition(skewed):
    numbered_df = with_position(skewed, ["key", F.desc("id")])
    sorted_rows = sorted(collect_sorted_rows(skewed), key=lambda row: (row[0], -row[1]))
    assert collect_sorted_rows(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]
    assert "SinglePartition" not in plan_of(numbered_df)


def test_percentiles_are_exact_for_hot_key(skewed):
    percentiles_df = exact_percentiles(
        skewed, ["key"], "id", {"median": 50, "p95": 95}
    ).filter("key <= 1")
    assert collect_sorted_rows(percentiles_df) == [(0, 3 * 4999, 3 * 9499), (1, 1, 2)]


def test_latest_applies_partial_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = plan_of(latest(skewed, ["key"], ["id"])).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_load_reads_only_affected_partitions(warehouse):
    warehouse.facts.replace(
        facts(make_fact(day=1), make_fact(day=2), make_fact(day=40))
    )
    pruned_df = warehouse.facts.read_periods_of(
        facts(make_fact(day=1), make_fact(day=3))
    )
    assert {file.split("/")[-2] for file in pruned_df.inputFiles()} == {
        "month_from=2025-03-01"
    }
    assert pruned_df.count() == 2


def test_checks_share_one_scan_and_stored_reports_share_one_profile(
    spark, small_tables
):
    def count_scans(df):
        return len(re.findall(r"FileScan parquet \[[^]]*observed_date", plan_of(df)))

    assert count_scans(quality.quality_suite(spark, small_tables)) == 1
    with recorded_writes() as written_dfs:
        quality.quality_report_json(spark, small_tables)
    assert [count_scans(df) for df in written_dfs] == [1, 0]


def test_monthly_series_points_are_ordered_before_final_aggregation(
    spark, small_tables
):
    final_stage_plan = plan_of(gold.monthly_series(spark, small_tables)).partition(
        "Exchange"
    )[0]
    assert "collect_list" in final_stage_plan and "city_id" not in final_stage_plan


def test_single_check_prunes_unused_columns(spark, small_tables):
    plan = plan_of(quality.range_precipitation_sum(spark, small_tables))
    assert "ReadSchema: struct<landing_id:bigint,precipitation_sum:double>" in plan


def test_approx_distinct_keys_prunes_unused_columns(spark, small_tables):
    plan = plan_of(landing_zone.approx_distinct_keys(spark, small_tables))
    assert "ReadSchema: struct<city_id:string,observed_date:string>" in plan


def test_stream_reads_all_rows_of_multi_file_table(spark, small_tables, tmp_path):
    bronze_df = Tables(spark, small_tables)["bronze_weather"]
    bronze_df.repartition(3).write.parquet(str(tmp_path / "bronze_weather.parquet"))
    counters_df = streams.stream_quality_counters(spark, str(tmp_path))
    assert counters_df.agg(F.sum("row_count")).first()[0] == bronze_df.count()


def test_monthly_gold_shuffles_only_partial_aggregates(spark, small_tables):
    plan = plan_of(gold.gold_monthly_city(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan.partition("Exchange hashpartitioning")[2]


def write_skewed_tables(
    spark, folder, num_rows, landed_value_expr, published_at_expr, peer_value_expr
):
    base_df = spark.range(num_rows).selectExpr(
        "id", "'aa' AS city_id", "DATE '2025-03-01' AS observed_date"
    )
    columns_by_table = {
        "bronze_weather": [
            "id AS landing_id",
            "timestamp_seconds(id) AS landed_at",
            f"{landed_value_expr} AS {MEAN}",
        ],
        "peer_weather": [
            f"timestamp_seconds({published_at_expr}) AS published_at",
            f"{peer_value_expr} AS {MEAN}",
        ],
    }
    for name, columns in columns_by_table.items():
        conform_to_schema(
            base_df.selectExpr("*", *columns), SCHEMAS[name]
        ).write.parquet(str(folder / f"{name}.parquet"))


def test_provider_check_avoids_join_explosion_when_key_is_hot_on_both_sides(
    spark, tmp_path
):
    # Joining all pairs would produce 40 billion rows. Only the first publication disagrees.
    write_skewed_tables(
        spark, tmp_path, 200_000, "10 + id / 1e6", "id", "if(id = 0, 20, 11)"
    )
    assert streams.stream_provider_check(spark, str(tmp_path)).count() == 200_000


@pytest.mark.parametrize("days_apart", [8, 100])
def test_provider_check_does_not_join_mismatches_outside_time_window(
    spark, tmp_path, monkeypatch, days_apart
):
    write_skewed_tables(
        spark, tmp_path, 1000, "id / 100", f"id + {days_apart} * 86400", "20 + id / 100"
    )
    staged_row_counts = []
    monkeypatch.setattr(
        joins, "stage", lambda df: staged_row_counts.append(df.count()) or stage(df)
    )
    assert streams.stream_provider_check(spark, str(tmp_path)).isEmpty()
    assert 0 < max(staged_row_counts) <= 1000
