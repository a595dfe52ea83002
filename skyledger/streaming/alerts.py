"""Streaming alerts on landed temperatures, with each alert emitted only once.

Alerts must be deduplicated however late their source rows are redelivered, and a row may match one from any
earlier batch. This history never expires, so it is stored in month-partitioned tables, and each micro-batch
reads only the partitions it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.comparisons import PEER_TOLERANCES
from skyledger.analytics.stations import select_mean_temperatures
from skyledger.functions.dates import SECONDS_PER_DAY
from skyledger.functions.numbers import abs_exceeds, is_finite, has_multiple_values
from skyledger.operators.joins import (
    LookupTable,
    skew_join,
    join_lookup,
    split_by_bloom_filter,
)
from skyledger.operators.keyed import union_by_name, filter_valid_dates
from skyledger.schema import (
    DOUBLE,
    KEY,
    LONG,
    OBSERVATION_KEY,
    TEMP_MEAN,
    TIMESTAMP,
    build_schema,
)
from skyledger.storage.scratch import stage
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob, create_foreach_batch_job

ANOMALY_SCHEMA = build_schema(OBSERVATION_KEY, value=DOUBLE, z_score=DOUBLE)
MISMATCH_SCHEMA = build_schema(
    build_schema(landing_id=LONG),
    OBSERVATION_KEY,
    published_at=TIMESTAMP,
    landed_value=DOUBLE,
    peer_value=DOUBLE,
)
_LANDED_HISTORY_SCHEMA = build_schema(
    OBSERVATION_KEY, landing_id=LONG, landed_at=TIMESTAMP, landed_value=DOUBLE
)
_PUBLISHED_HISTORY_SCHEMA = build_schema(
    OBSERVATION_KEY, published_at=TIMESTAMP, peer_value=DOUBLE
)

MATCH_WINDOW_MICROS = 7 * SECONDS_PER_DAY * 1_000_000


def anomalies(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "alerts/anomalies", ANOMALY_SCHEMA, (*KEY, "value"), "observed_date", "year"
    )


def disagreements(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "alerts/disagreements",
        MISMATCH_SCHEMA,
        tuple(MISMATCH_SCHEMA.names),
        "observed_date",
    )


def _with_month_of_year(df: DataFrame) -> DataFrame:
    return df.withColumn("month_of_year", F.month("observed_date"))


def compute_monthly_baselines(facts: DataFrame, min_samples: int = 20) -> DataFrame:
    """Compute the temperature ``mean`` and standard ``deviation`` per city and calendar month.

    Groups with fewer than ``min_samples`` values or with zero variance are excluded.
    """
    return (
        _with_month_of_year(select_mean_temperatures(facts))
        .groupBy("city_id", "month_of_year")
        .agg(
            F.avg("value").alias("mean"),
            F.when(
                has_multiple_values("value") & (F.count("*") >= min_samples),
                F.stddev_samp("value"),
            ).alias("deviation"),
        )
        .filter("deviation > 0")
    )


def alert_on_anomalies(
    landed: DataFrame,
    baselines: DataFrame,
    warehouse: Warehouse,
    z_threshold: float = 3.0,
) -> StreamJob:
    """Emit an alert for each plausible mean temperature whose absolute z-score exceeds ``z_threshold``.

    ``baselines`` is the output of ``compute_monthly_baselines``.
    """
    baseline_lookup = LookupTable(baselines, ["city_id", "month_of_year"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scored = baseline_lookup.join(batch_df).selectExpr(
            *KEY, "value", "(value - mean) / deviation AS z_score"
        )
        anomalies(warehouse).insert_new(
            scored.filter(abs_exceeds(F.col("z_score"), z_threshold)).distinct()
        )

    temperatures = _with_month_of_year(
        select_mean_temperatures(filter_valid_dates(landed))
    )
    return create_foreach_batch_job(
        temperatures, warehouse.checkpoint_folder("anomalies"), process_batch
    )


def _filter_finite_means(df: DataFrame, output_column: str) -> DataFrame:
    return df.filter(is_finite(TEMP_MEAN.name)).withColumnRenamed(
        TEMP_MEAN.name, output_column
    )


def _find_mismatch_candidates(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Return the distinct landed rows outside the tolerance of the min or max published value for their key."""
    peer_bounds = published.groupBy(*KEY).agg(
        F.min("peer_value").alias("lowest"), F.max("peer_value").alias("highest")
    )
    value = F.col("landed_value")
    tolerance = PEER_TOLERANCES[TEMP_MEAN]
    is_candidate = abs_exceeds(value - F.col("lowest"), tolerance) | abs_exceeds(
        value - F.col("highest"), tolerance
    )
    return (
        join_lookup(landed, peer_bounds, KEY)
        .filter(is_candidate)
        .select(*landed.columns)
        .distinct()
    )


def _find_mismatches(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Return the landed and published pairs within the match window whose difference exceeds the tolerance.

    Landed rows are pre-filtered with ``_find_mismatch_candidates`` and binned by key, week and degree. Published
    rows are checked against each bin's time and value bounds before the row-level join, so they are joined only
    to bins that can contain a mismatch.
    """
    landed_at = F.unix_micros("landed_at")
    published_at = F.unix_micros("published_at")

    def exceeds_tolerance(column: str) -> Column:
        return abs_exceeds(
            F.col(column) - F.col("peer_value"), PEER_TOLERANCES[TEMP_MEAN]
        )

    def in_match_window(start: Column, end: Column) -> Column:
        return published_at.between(
            start - MATCH_WINDOW_MICROS, end + MATCH_WINDOW_MICROS
        )

    landed = stage(_find_mismatch_candidates(landed, published))
    published, _ = split_by_bloom_filter(published, landed, KEY)
    bin_key = [*KEY, "week", "degree"]
    landed = landed.withColumns(
        {
            "week": F.floor(landed_at / MATCH_WINDOW_MICROS),
            "degree": F.rint("landed_value"),
        }
    )
    bin_bounds = landed.groupBy(*bin_key).agg(
        F.min("landed_value").alias("lowest"),
        F.max("landed_value").alias("highest"),
        F.min(landed_at).alias("first"),
        F.max(landed_at).alias("last"),
    )
    week = F.floor(published_at / MATCH_WINDOW_MICROS)
    candidates = (
        skew_join(
            published.withColumn("week", F.explode(F.sequence(week - 1, week + 1))),
            bin_bounds,
            [*KEY, "week"],
        )
        .filter(
            (exceeds_tolerance("lowest") | exceeds_tolerance("highest"))
            & in_match_window(F.col("first"), F.col("last"))
        )
        .select(*bin_key, "published_at", "peer_value")
    )
    pairs = skew_join(landed, candidates, bin_key)
    return pairs.filter(
        exceeds_tolerance("landed_value") & in_match_window(landed_at, landed_at)
    ).select(*MISMATCH_SCHEMA.names)


def cross_check_providers(
    landed: DataFrame, published: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Report mismatches between landed and published temperatures that share a key and arrived within a week.

    New rows from each stream are joined to the other stream's full history, so either side may arrive first.
    """
    landed_history = warehouse.table(
        "alerts/seen_landed", _LANDED_HISTORY_SCHEMA, time_column="observed_date"
    )
    published_history = warehouse.table(
        "alerts/seen_published", _PUBLISHED_HISTORY_SCHEMA, time_column="observed_date"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_landed = batch_df.select(*_LANDED_HISTORY_SCHEMA.names).dropna(
            subset="landed_value"
        )
        new_published = stage(
            batch_df.select(*_PUBLISHED_HISTORY_SCHEMA.names)
            .dropna(subset="peer_value")
            .distinct()
        )
        # A retried micro-batch leaves duplicates in the history tables, but these produce no extra alerts.
        published_history.append(new_published)
        mismatches = _find_mismatches(
            new_landed, published_history.read_periods_of(new_landed)
        )
        if landed_history.exists():
            mismatches = mismatches.unionByName(
                _find_mismatches(
                    landed_history.read_periods_of(new_published), new_published
                )
            )
        disagreements(warehouse).insert_new(mismatches.distinct())
        landed_history.append(new_landed)

    combined_stream = union_by_name(
        [
            _filter_finite_means(filter_valid_dates(landed), "landed_value").select(
                *_LANDED_HISTORY_SCHEMA.names
            ),
            _filter_finite_means(published, "peer_value").select(
                *_PUBLISHED_HISTORY_SCHEMA.names
            ),
        ]
    )
    return create_foreach_batch_job(
        combined_stream, warehouse.checkpoint_folder("disagreements"), process_batch
    )
