"""Date coverage, gap detection and data freshness per city.

Dates are aggregated into 64-day bitmasks before any shuffle, and gaps are derived from the spans in those
masks. This avoids cross-joining cities with a calendar just to anti-join the facts against it.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import BLOCK_DAYS, date_block_and_mask, date_literal
from skyledger.operators.keyed import union_by_name
from skyledger.settings import ARCHIVE_LAG_DAYS
from skyledger.storage.scratch import stage

INITIAL_BACKFILL_DAYS = 120


def build_day_masks(df: DataFrame) -> DataFrame:
    """Aggregate dates into one ``mask`` per city and 64-day block from ``block_start``. Supports streaming input."""
    block_start, day_bit = date_block_and_mask()
    return df.groupBy("city_id", block_start.alias("block_start")).agg(
        F.bit_or(day_bit).alias("mask")
    )


def filter_uncovered_rows(df: DataFrame, masks_df: DataFrame) -> DataFrame:
    """Return the rows whose city and date are not in ``masks_df``, the output of ``build_day_masks``."""
    block_start, day_bit = date_block_and_mask()
    joined_df = df.withColumn("block_start", block_start).join(
        masks_df, ["city_id", "block_start"], "left"
    )
    return joined_df.filter(F.zeroifnull("mask").bitwiseAND(day_bit) == 0).select(
        *df.columns
    )


def spans(masks_df: DataFrame) -> DataFrame:
    """Return the contiguous date ranges within each mask, as ``first_day`` and ``last_day``."""

    def get_set_bit_positions(bits: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)),
            lambda position: F.getbit(bits, position) == 1,
        )

    mask = F.col("mask")
    start_offsets = get_set_bit_positions(
        mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    ).alias("opening")
    end_offsets = get_set_bit_positions(
        mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
    ).alias("closing")
    return masks_df.select(
        "city_id", "block_start", F.inline(F.arrays_zip(start_offsets, end_offsets))
    ).select(
        "city_id",
        F.date_add("block_start", "opening").alias("first_day"),
        F.date_add("block_start", "closing").alias("last_day"),
    )


def gaps(spans_df: DataFrame, target_ranges_df: DataFrame) -> DataFrame:
    """Return each city's maximal date ranges from ``wanted_from`` to ``wanted_until`` not covered by ``spans_df``.

    ``target_ranges_df`` has one row per city. A reversed or null range has no gaps.
    """
    target_ranges_df = target_ranges_df.filter("wanted_from <= wanted_until")
    overlapping_df = spans_df.join(target_ranges_df, "city_id").filter(
        "last_day >= wanted_from AND first_day <= wanted_until"
    )
    # A sentinel span just after the range ends the trailing gap, which is the only gap for a city with no rows.
    sentinel_df = target_ranges_df.withColumn(
        "first_day", F.date_add("wanted_until", 1)
    )
    prev_span_end = F.lag("last_day").over(
        Window.partitionBy("city_id").orderBy("first_day")
    )
    return (
        union_by_name([overlapping_df, sentinel_df])
        .select(
            "city_id",
            F.coalesce(F.date_add(prev_span_end, 1), "wanted_from").alias("start_date"),
            F.date_sub("first_day", 1).alias("end_date"),
        )
        .withColumn("days", F.datediff("end_date", "start_date") + 1)
        .filter("days > 0")
    )


def missing_dates(
    facts_df: DataFrame, cities_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return one row for each city in ``cities_df`` and date from ``start`` to ``end`` that has no fact."""
    start_lit = date_literal(start)
    end_lit = date_literal(end)
    target_ranges_df = cities_df.select(
        "city_id", start_lit.alias("wanted_from"), end_lit.alias("wanted_until")
    )
    gaps_df = gaps(
        spans(
            build_day_masks(
                facts_df.filter(F.col("observed_date").between(start_lit, end_lit))
            )
        ),
        target_ranges_df,
    )
    return gaps_df.select(
        "city_id", F.explode(F.sequence("start_date", "end_date")).alias("missing_date")
    )


def compute_backfill_ranges(
    facts_df: DataFrame, cities_df: DataFrame, today: date
) -> DataFrame:
    """Return the date ranges to backfill for each city, from its first fact to the archive cutoff.

    The cutoff is ``ARCHIVE_LAG_DAYS`` before ``today``. A city with no facts gets the ``INITIAL_BACKFILL_DAYS``
    days ending at the cutoff.
    """
    cutoff_date = today - timedelta(days=ARCHIVE_LAG_DAYS.of(facts_df.sparkSession))
    initial_backfill_start = cutoff_date - timedelta(days=INITIAL_BACKFILL_DAYS - 1)
    spans_df = stage(spans(build_day_masks(facts_df)))
    first_dates_df = spans_df.groupBy("city_id").agg(
        F.min("first_day").alias("first_date")
    )
    target_ranges_df = cities_df.join(first_dates_df, "city_id", "left").select(
        "city_id",
        F.coalesce("first_date", F.lit(initial_backfill_start)).alias("wanted_from"),
        F.lit(cutoff_date).alias("wanted_until"),
    )
    return gaps(spans_df, target_ranges_df)


def merge_gaps(gaps_df: DataFrame, max_refetched_days: int = 30) -> DataFrame:
    """Merge a city's gaps that are at most ``max_refetched_days`` apart into one range, summing ``missing_days``.

    The archive's rate limit counts requests, not days, and reloading a day is idempotent.
    """
    city_window = Window.partitionBy("city_id").orderBy("start_date")
    days_between_gaps = (
        F.datediff("start_date", F.lag("end_date").over(city_window)) - 1
    )
    return (
        gaps_df.withColumn("is_apart", days_between_gaps > max_refetched_days)
        .withColumn("window", F.count_if("is_apart").over(city_window))
        .groupBy("city_id", "window")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("days").alias("missing_days"),
        )
        .drop("window")
    )


def summarize_coverage(masks_df: DataFrame) -> DataFrame:
    """Return each city's first and latest date, with counts of the covered days, missing days and gaps in between."""
    prev_span_end = F.lag("last_day").over(
        Window.partitionBy("city_id").orderBy("first_day")
    )
    gap_days = F.coalesce(F.datediff("first_day", prev_span_end) - 1, F.lit(0))
    return (
        spans(masks_df)
        .withColumn("skipped", gap_days)
        .groupBy("city_id")
        .agg(
            F.min("first_day").alias("first_date"),
            F.max("last_day").alias("latest_date"),
            F.sum(F.datediff("last_day", "first_day") + 1).alias("days_covered"),
            F.sum("skipped").alias("days_missing"),
            F.count_if(F.col("skipped") > 0).alias("gaps"),
        )
    )


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest ``observed_date``, or ``(None, None)`` if ``df`` is empty."""
    min_date, max_date = df.agg(F.min("observed_date"), F.max("observed_date")).first()
    return min_date, max_date


def compute_freshness(facts_df: DataFrame, today: date) -> DataFrame:
    """Return a single row with the fact count, the ``latest_date`` and its age in days as of ``today``."""
    latest_date = F.max("observed_date")
    return facts_df.agg(
        F.count("*").alias("fact_rows"),
        latest_date.alias("latest_date"),
        F.datediff(F.lit(today), latest_date).alias("freshness_days"),
    )


def compute_warehouse_status(
    facts_df: DataFrame, cities_df: DataFrame, today: date
) -> DataFrame:
    """Return the ``compute_freshness`` row plus the number of cities in the dimension, with or without facts."""
    city_count = cities_df.agg(F.count("*")).scalar().alias("cities")
    return compute_freshness(facts_df, today).select(
        "fact_rows", city_count, "latest_date", "freshness_days"
    )


def compute_city_freshness(
    facts_df: DataFrame, cities_df: DataFrame, today: date
) -> DataFrame:
    """Return each city's lag behind ``today`` and behind the warehouse's latest date.

    A city is ``stale`` if it has no facts or its latest fact is more than ``ARCHIVE_LAG_DAYS`` old.
    """
    latest_dates_df = facts_df.groupBy("city_id").agg(
        F.max("observed_date").alias("latest_date")
    )
    warehouse_latest_date = facts_df.agg(F.max("observed_date")).scalar()
    age_days = F.datediff(F.lit(today), "latest_date")
    return cities_df.join(latest_dates_df, "city_id", "left").select(
        "city_id",
        "latest_date",
        age_days.alias("freshness_days"),
        F.datediff(warehouse_latest_date, "latest_date").alias("days_behind_warehouse"),
        F.coalesce(
            age_days > ARCHIVE_LAG_DAYS.of(facts_df.sparkSession), F.lit(True)
        ).alias("stale"),
    )
