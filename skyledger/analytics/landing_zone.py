"""Source and quality gate diagnostics computed from the landed batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    BLOCK_DAYS,
    date_block_and_mask,
    parse_strict_date,
    utc_date,
)
from skyledger.functions.measures import (
    has_any_value,
    build_measure_structs,
    plausible_or_null,
)
from skyledger.functions.numbers import finite_or_null, is_finite, to_millionths
from skyledger.operators.checks import (
    LOAD_GATE,
    VALUE_CHECKS,
    matches_any_check,
    profile_batches,
    results,
)
from skyledger.operators.coverage import build_day_masks, filter_uncovered_rows
from skyledger.operators.gate import find_rejected_batches, exclude_rejected_batches
from skyledger.operators.joins import (
    LookupTable,
    find_hot_keys,
    join_lookup,
    repartition_by_key,
)
from skyledger.operators.keyed import filter_valid_dates
from skyledger.operators.ordering import with_previous_row
from skyledger.schema import (
    KEY,
    LANDING_ORDER,
    OBSERVATION,
    TEMP_MEAN,
    WINDSPEED,
    Measure,
)
from skyledger.storage.scratch import stage

# (scale, offset) for converting temperature to Fahrenheit and wind speed to metres per second.
UNIT_CONVERSIONS = {TEMP_MEAN: (1.8, 32.0), WINDSPEED: (1 / 3.6, 0.0)}


def compute_check_failure_trend(landings: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the checked and failed landings per UTC day and check."""
    profiles = profile_batches(landed, ["landing_id"], batches=landings).withColumn(
        "day", utc_date("started_at")
    )
    checked_count = F.count("*")
    failed_count = F.count_if(~F.col("passed"))
    return (
        results(profiles, ["day"])
        .groupBy("day", "name")
        .agg(
            checked_count.alias("landings_checked"),
            failed_count.alias("landings_failed"),
            (failed_count / checked_count).alias("failure_rate"),
        )
    )


def compute_rejection_impact(landed: DataFrame) -> DataFrame:
    """Count the rejected landings, rejected rows and failing rows for each quality gate check.

    ``rows_freed`` counts the rows that would load without this check, because their landing fails no other.
    """
    failed_check_count = sum(check.failed().cast("int") for check in LOAD_GATE)
    profiles = profile_batches(landed, ["landing_id"], LOAD_GATE).withColumn(
        "broken_rules", failed_check_count
    )
    return (
        results(profiles, ["row_count", "broken_rules"], LOAD_GATE)
        .filter("NOT passed")
        .groupBy("name")
        .agg(
            F.count("*").alias("landings_rejected"),
            F.sum("row_count").alias("rows_rejected"),
            F.sum("failing_rows").alias("rows_at_fault"),
            F.expr("sum(if(broken_rules = 1, row_count, 0))").alias("rows_freed"),
        )
    )


def audit_date_windows(landings: DataFrame, landed: DataFrame) -> DataFrame:
    """Find landings whose dates do not match the requested range, which no quality check covers.

    ``stray_rows`` counts rows with an invalid or out-of-range date. ``short_cities`` counts cities that are present
    but incomplete, and ``missing_days`` is their total number of missing days. Rows are pre-aggregated into counts
    per date and bitmasks per city before any join.
    """
    requested_ranges = landings.select("landing_id", "range_start", "range_end")
    parsed = landed.select(
        "landing_id", "city_id", parse_strict_date("observed_date").alias("day")
    )
    out_of_range_counts = (
        parsed.groupBy("landing_id", "day")
        .count()
        .join(requested_ranges.hint("merge"), "landing_id")
        .groupBy("landing_id")
        .agg(
            F.expr("sum(if(day BETWEEN range_start AND range_end, 0, count))").alias(
                "stray_rows"
            )
        )
    )

    block, bit = date_block_and_mask("day")
    masks = stage(
        parsed.groupBy("landing_id", "city_id", block.alias("block")).agg(
            F.bit_or(bit).alias("mask")
        )
    )
    days_before = F.greatest(F.datediff("range_start", "block"), F.lit(0))
    days_after = F.greatest(BLOCK_DAYS - 1 - F.datediff("range_end", "block"), F.lit(0))
    full_mask = F.lit(-1).cast("long")
    start_mask = F.call_function("shiftleft", full_mask, days_before)
    range_mask = start_mask.bitwiseAND(
        F.call_function("shiftrightunsigned", full_mask, days_after)
    )
    covered_days = F.when(
        days_before + days_after < BLOCK_DAYS,
        F.bit_count(range_mask.bitwiseAND(F.zeroifnull("mask"))),
    ).otherwise(0)
    missing_days = F.datediff("range_end", "range_start") + 1 - F.col("days")
    missing_counts = (
        join_lookup(masks, requested_ranges.distinct(), ["landing_id"])
        .groupBy(*requested_ranges.columns, "city_id")
        .agg(F.sum(covered_days).alias("days"))
        .groupBy("landing_id")
        .agg(
            F.count_if(missing_days > 0).alias("short_cities"),
            F.sum(F.greatest(missing_days, F.lit(0))).alias("missing_days"),
        )
    )
    return out_of_range_counts.join(missing_counts.hint("merge"), "landing_id").filter(
        "stray_rows + missing_days > 0"
    )


def compute_settling_lag(landed: DataFrame) -> DataFrame:
    """Count empty rows and rows whose mean temperature was later revised, by observation age at fetch time."""
    observations = filter_valid_dates(landed).select(
        *KEY,
        *LANDING_ORDER,
        F.datediff(utc_date("landed_at"), "observed_date").alias("age_days"),
        finite_or_null(TEMP_MEAN.name).alias("value"),
        has_any_value().alias("has_any_value"),
    )
    value = F.col("value")
    final_value = F.max(F.when(value.isNotNull(), F.struct(*LANDING_ORDER, value)))

    def with_final_value(df: DataFrame) -> DataFrame:
        return repartition_by_key(df, KEY).withColumn(
            "final", final_value.over(Window.partitionBy(*KEY))
        )

    # Most keys land only a few times, so map-side aggregation would buffer nearly all of a task's input.
    if (hot_keys := find_hot_keys(observations, KEY)) is None:
        enriched = with_final_value(observations)
    else:
        hot_rows = observations.join(hot_keys, list(KEY), "left_semi")
        hot_enriched = hot_rows.join(
            F.broadcast(hot_rows.groupBy(*KEY).agg(final_value.alias("final"))),
            list(KEY),
        )
        enriched = with_final_value(
            observations.join(hot_keys, list(KEY), "left_anti")
        ).unionByName(hot_enriched)
    return enriched.groupBy("age_days").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("has_any_value")).alias("empty_rows"),
        F.count(value).alias("valued_rows"),
        F.count_if(value != F.col("final.value")).alias("changed_rows"),
    )


def find_revisions(landed: DataFrame) -> DataFrame:
    """Return every value change between consecutive accepted landings of the same key."""
    accepted = exclude_rejected_batches(
        landed, find_rejected_batches(landed, ["landing_id"])
    )
    history = with_previous_row(
        accepted.select(*OBSERVATION.names, *LANDING_ORDER), KEY, LANDING_ORDER
    )
    value_pairs = build_measure_structs(
        lambda m: {"old_value": F.col(f"previous.{m.name}"), "new_value": F.col(m.name)}
    )
    previous_id = F.col("previous.landing_id").alias("previous_landing_id")
    return (
        history.filter("previous IS NOT NULL")
        .select(*KEY, "landing_id", previous_id, F.inline(value_pairs))
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *KEY,
            "landing_id",
            "measure",
            "previous_landing_id",
            "old_value",
            "new_value",
        )
    )


def find_rejected_only_keys(landed: DataFrame, facts: DataFrame) -> DataFrame:
    """Find keys that appear only in rejected landings, and flag those with at least one valid row as recoverable."""
    rejected_batches = LookupTable(
        find_rejected_batches(landed, ["landing_id"]), ["landing_id"]
    )
    is_valid = has_any_value() & ~matches_any_check(VALUE_CHECKS)
    rejected_keys = (
        filter_valid_dates(rejected_batches.join(landed, "left_semi"))
        .groupBy(*KEY)
        .agg(
            F.count_distinct("landing_id").alias("rejected_landings"),
            F.bool_or(is_valid).alias("recoverable"),
        )
    )
    accepted_keys = filter_valid_dates(
        rejected_batches.join(landed, "left_anti")
    ).select(*KEY)
    return filter_uncovered_rows(
        rejected_keys, build_day_masks(accepted_keys.unionByName(facts.select(*KEY)))
    )


def detect_unit_changes(landed: DataFrame, facts: DataFrame) -> DataFrame:
    """Flag each landing and measure whose mean is closer to its cities' normals when those are in another unit."""
    month = F.month("observed_date").alias("month_of_year")
    normal = F.struct(
        *(
            F.avg(plausible_or_null(measure)).alias(measure.name)
            for measure in UNIT_CONVERSIONS
        )
    )
    normals = facts.groupBy("city_id", month).agg(normal.alias("normal"))
    joined = join_lookup(
        filter_valid_dates(landed).select("*", month),
        normals,
        ["city_id", "month_of_year"],
    )

    def build_comparison_aggs(measure: Measure) -> dict[str, Column]:
        value = F.col(measure.name)
        normal_value = F.col(f"normal.{measure.name}")
        is_comparable = is_finite(value) & normal_value.isNotNull()
        landed_mean = F.avg(F.when(is_comparable, value))
        normal_mean = F.avg(F.when(is_comparable, normal_value))
        scale, offset = UNIT_CONVERSIONS[measure]
        converted_error = to_millionths(
            F.abs(landed_mean - (normal_mean * scale + offset))
        )
        return {
            "pairs": F.count_if(is_comparable),
            "landed_mean": landed_mean,
            "normal_mean": normal_mean,
            "suspect": converted_error
            < to_millionths(F.abs(landed_mean - normal_mean)),
        }

    landing_stats = joined.groupBy("landing_id").agg(
        build_measure_structs(build_comparison_aggs, UNIT_CONVERSIONS).alias("measures")
    )
    return landing_stats.select("landing_id", F.inline("measures")).filter("pairs > 0")
