"""Tests for queries without reference SQL, validated against exact counts, brute force or holdout accuracy."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.analytics import sketches
from skyledger.analytics.stations import select_mean_temperatures
from skyledger.models import baseline, imputation, maritime, zones
from skyledger.plans import climate, diagnostics, landing_zone
from skyledger.plans.catalog import get_equivalent_sql, get_named_queries
from skyledger.plans.shared_sql import VALID_DATES_CTE, MEAN_TEMPS_CTE, unpivot_measures
from skyledger.schema import MEASURE_NAMES
from skyledger.sources.tables import Tables
from tests.awkward_tables import STUCK_SENSOR
from tests.builders import HIGH, LOW, MEAN, make_fact, facts, collect_sorted_rows
from tests.comparison import database

HOLDOUT_CTE = f"""{MEAN_TEMPS_CTE},
marked AS (SELECT *, observed_date > (SELECT max(observed_date) - 90 FROM fact_daily_weather) AS is_new FROM means),
trained AS (
    SELECT city_id, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM marked WHERE NOT is_new GROUP BY city_id HAVING count(*) >= 365),
held_out AS (SELECT * FROM marked JOIN trained USING (city_id) WHERE is_new)"""


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_sql(tables_dir, sql):
    return database(tables_dir).sql(sql).fetchall()


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    exact_sql = f"""SELECT country, measure, list(value ORDER BY value)
                FROM {unpivot_measures("bronze_weather", "country")} WHERE isfinite(value) GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted_rows(landing_zone.approx_measure_quantiles(spark, tables))
    for row, (*group_key, values) in zip(
        actual, run_sql(tables, exact_sql), strict=True
    ):
        size = len(values)
        assert row[:5] == (*group_key, size, values[0], values[-1])
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[5:]):
            min_rank = math.floor((quantile - 0.001) * size)
            max_rank = math.ceil((quantile + 0.001) * size)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact_sql = f"""WITH {VALID_DATES_CTE}
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT (city_id, observed_date)), count(DISTINCT city_id)
        FROM (SELECT *, strftime(observed_date, '%Y-%m') AS month FROM dated) GROUP BY ROLLUP (month) ORDER BY 1"""
    for row, expected in zip(
        collect_sorted_rows(landing_zone.approx_distinct_keys(spark, tables)),
        run_sql(tables, exact_sql),
        strict=True,
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_heavy_hitters_include_frequent_cities_and_exclude_rare_ones(spark, tables):
    exact_counts = dict(
        run_sql(tables, "SELECT city_id, count(*) FROM bronze_weather GROUP BY 1")
    )
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(landing_zone.approx_most_landed_cities(spark, tables))
    assert {
        city for city, row_count in exact_counts.items() if row_count >= 0.01 * total
    } <= {row[0] for row in actual}
    for city, estimate, reported_total in actual:
        assert exact_counts[city] >= 0.005 * total >= abs(estimate - exact_counts[city])
        assert reported_total == total


def test_sketch_error_bounds_hold_when_input_exceeds_capacity(spark):
    num_rows = 1_000_000
    city_expr = "CASE WHEN id < 10000 THEN 'one percent' WHEN id % 250 = 0 THEN 'too light' ELSE string(id) END"
    measure_exprs = [
        f"double(id * 7919 % {num_rows}) AS {name}" for name in MEASURE_NAMES
    ]
    bronze_df = spark.range(0, num_rows, 1, 8).selectExpr(
        f"{city_expr} AS city_id",
        "'XA' AS country",
        "'2025-03-01' AS observed_date",
        *measure_exprs,
    )
    for quantiles in collect_sorted_rows(
        sketches.estimate_measure_quantiles(bronze_df), "p01", "p50", "p99"
    ):
        assert quantiles == pytest.approx(
            (0.01 * num_rows, 0.5 * num_rows, 0.99 * num_rows), abs=0.001 * num_rows
        )
    for estimates in collect_sorted_rows(
        sketches.distinct_keys(bronze_df), "distinct_keys", "distinct_cities"
    ):
        assert estimates == pytest.approx((986_042, 986_042), rel=0.05)
    heavy_hitters = collect_sorted_rows(sketches.find_heavy_hitter_cities(bronze_df))
    assert heavy_hitters == [
        ("one percent", pytest.approx(10_000, abs=0.005 * num_rows), num_rows)
    ]


def split_by_brute_force(series):
    def mean_shift(split):
        return abs(
            np.mean([x for _, x in series[:split]])
            - np.mean([x for _, x in series[split:]])
        )

    size = len(series)
    candidate_splits = range(15, size - 14)
    best_split = max(
        candidate_splits,
        key=lambda split: round(
            mean_shift(split) * math.sqrt(split * (size - split) / size), 6
        ),
        default=None,
    )
    if best_split is None or round(mean_shift(best_split), 6) < 1:
        return [series]
    return split_by_brute_force(series[:best_split]) + split_by_brute_force(
        series[best_split:]
    )


def test_level_shifts_match_brute_force(spark, tables):
    offsets_sql = f"""WITH {MEAN_TEMPS_CTE},
        peer AS (SELECT city_id, observed_date, first({MEAN} ORDER BY published_at DESC) AS theirs
                 FROM peer_weather GROUP BY ALL)
        SELECT city_id, list((observed_date, value - theirs) ORDER BY observed_date)
        FROM means JOIN peer USING (city_id, observed_date) WHERE theirs BETWEEN -65 AND 55 GROUP BY 1 ORDER BY 1"""
    expected = []
    for city, series in run_sql(tables, offsets_sql):
        segments = split_by_brute_force(series)
        shifts = np.diff([np.mean([x for _, x in segment]) for segment in segments])
        for segment, shift in zip(segments, [None, *map(pytest.approx, shifts)]):
            expected.append((city, segment[0][0], segment[-1][0], len(segment), shift))
    assert any(shift is not None for *_, shift in expected)
    assert collect_sorted_rows(diagnostics.level_shifts(spark, tables)) == expected


def interval_loss(value, low, high):
    return high - low + 40 * max(low - value, value - high, 0)


def test_learned_bounds_outperform_constant_bounds_on_holdout(spark, tables):
    constant_bounds_sql = f"""WITH {HOLDOUT_CTE}
        SELECT city_id, observed_date, value, mean - 2 * deviation, mean + 2 * deviation FROM held_out ORDER BY ALL"""
    learned, constant = collect_sorted_rows(
        climate.learned_quality_bounds(spark, tables)
    ), run_sql(tables, constant_bounds_sql)
    assert [row[:3] for row in learned] == [row[:3] for row in constant]
    assert all(
        low < high and flagged != (low <= value <= high)
        for *_, value, low, high, flagged in learned
    )

    # The edge-case tables include a stuck sensor, whose readings must be flagged as out of bounds.
    stuck_keys = {row[:2] for row in learned if (row[0], row[2]) == STUCK_SENSOR}
    assert all(row[5] for row in learned if row[:2] in stuck_keys)
    learned, constant = (
        [row for row in rows if row[:2] not in stuck_keys]
        for rows in (learned, constant)
    )
    losses = [
        sum(interval_loss(*row[2:5]) for row in rows) for rows in (learned, constant)
    ]
    assert losses[0] <= 0.9 * losses[1]
    assert 0.01 <= np.mean([row[5] for row in learned]) <= 0.15


def test_forecast_outperforms_persistence_baseline(spark, medium_tables):
    persistence_sql = f"""WITH {HOLDOUT_CTE}
        SELECT now.city_id, now.observed_date, now.value, settled.value
        FROM held_out now JOIN means settled
          ON settled.city_id = now.city_id AND settled.observed_date = now.observed_date - 6 ORDER BY ALL"""
    forecasts = collect_sorted_rows(
        climate.unsettled_days_forecast(spark, medium_tables)
    )
    assert [row[:4] for row in forecasts] == run_sql(medium_tables, persistence_sql)
    actual, last_settled, predicted = np.array([row[2:] for row in forecasts]).T
    assert (
        np.abs(predicted - actual).mean() <= 0.95 * np.abs(last_settled - actual).mean()
    )


def test_forecast_has_no_leakage_from_unsettled_days(spark, odd_tables):
    facts_df = Tables(spark, odd_tables)["fact_daily_weather"]
    temps_df = select_mean_temperatures(facts_df)
    holdout_start = baseline.get_holdout_start(facts_df)
    is_unsettled = F.col("observed_date") > holdout_start - timedelta(6)
    perturbed_df = temps_df.withColumn(
        "value", F.when(is_unsettled, -40.0).otherwise(F.col("value"))
    )
    original_predictions, perturbed_predictions = (
        dict(
            collect_sorted_rows(
                forecast_df.filter(F.col("observed_date") == holdout_start),
                "city_id",
                "predicted",
            )
        )
        for forecast_df in (
            baseline.backtest_forecast(df, holdout_start)
            for df in (temps_df, perturbed_df)
        )
    )
    assert original_predictions and perturbed_predictions == pytest.approx(
        original_predictions
    )


def test_imputation_falls_back_to_midpoint_for_collinear_training_data(spark):
    training_rows = [
        make_fact(day=n, **{HIGH: n * 0.3 + 7.1, LOW: n * 0.3, MEAN: n * 0.3 + 1})
        for n in range(50)
    ]
    facts_df = facts(
        *training_rows, make_fact("bb", **{HIGH: 20.0, LOW: 5.0, MEAN: None})
    ).repartition(4)
    assert collect_sorted_rows(
        imputation.impute_means(facts_df), "city_id", "estimated_mean"
    ) == [("bb", 12.5)]


def test_maritime_classifier_meets_out_of_fold_auc_threshold(spark, medium_tables):
    labels_sql = """SELECT city_id, CASE WHEN isfinite(coast_km) THEN coast_km <= 50 END
                FROM fact_daily_weather LEFT JOIN city_sites USING (city_id)
                GROUP BY ALL HAVING count(*) >= 30 ORDER BY 1"""
    predictions = collect_sorted_rows(climate.maritime_classifier(spark, medium_tables))
    assert [row[:2] for row in predictions] == run_sql(medium_tables, labels_sql)
    assert all(0 <= row[2] <= 1 for row in predictions)
    coastal_probs, inland_probs = (
        [row[2] for row in predictions if row[1] is label] for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(coastal_probs, inland_probs)).mean() + 1
    ) / 2 >= 0.85


def test_maritime_probability_has_no_leakage_from_own_label(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    features_df = maritime.build_weather_features(tables["fact_daily_weather"])
    sites_df = tables["city_sites"]

    def predict_probabilities(coast_km):
        relabeled_df = sites_df.withColumn(
            "coast_km", F.expr(f"if(city_id = 'plain', {coast_km}, coast_km)")
        )
        return dict(
            collect_sorted_rows(
                maritime.classify_maritime(features_df, relabeled_df),
                "city_id",
                "probability",
            )
        )

    coastal_probs = predict_probabilities(0)
    inland_probs = predict_probabilities(900)
    assert coastal_probs["plain"] == pytest.approx(inland_probs["plain"])
    assert coastal_probs != pytest.approx(inland_probs)


def test_climate_zone_clusters_are_compact_and_converged(spark, medium_tables):
    actual = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(climate.climate_zones(spark, medium_tables))
        ]
    )
    points = (actual[:, :3] - actual[:, :3].mean(0)) / actual[:, :3].std(0)
    labels = actual[:, 3].astype(int) - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_assigns_one_zone_per_profile_when_few_are_distinct(spark, kinds):
    temp_expr = f"double(if(id < {kinds}, id, 0)) AS avg_temp_mean"
    profiles_df = spark.range(300).selectExpr(
        "id", temp_expr, "1D AS avg_diurnal_range", "2D AS avg_daily_precipitation"
    )
    assignments_df = (
        zones.assign_zones(profiles_df).select("avg_temp_mean", "zone").distinct()
    )
    assert collect_sorted_rows(assignments_df) == [
        (float(i), i + 1) for i in range(kinds)
    ]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_named_queries().items()
        if not get_equivalent_sql(query) and name != "live_archive_fetch"
    ],
)
def test_query_handles_empty_tables(spark, empty_tables, name):
    expected = [("all", 0, 0, 0)] if name == "approx_distinct_keys" else []
    assert (
        collect_sorted_rows(get_named_queries()[name](spark, empty_tables)) == expected
    )
