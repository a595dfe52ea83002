"""City and country climate statistics computed from the fact table.

Window partitions and collected lists cover a single city, so their size is bounded by the number of calendar days.
Countries can be arbitrarily large, so they are only used in aggregations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.stations import select_mean_temperatures
from skyledger.functions.dates import month_start
from skyledger.functions.measures import (
    has_valid_extremes,
    is_plausible,
    build_measure_structs,
    plausible_or_null,
)
from skyledger.functions.numbers import (
    is_finite,
    pearson_correlation,
    percentile_rank,
    has_multiple_values,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import with_rows_before
from skyledger.operators.rollups import build_city_summary
from skyledger.operators.streaks import aggregate_consecutive_days, with_streaks
from skyledger.schema import KEY, MEASURES, PRECIPITATION, TEMP_MAX, TEMP_MIN, Measure
from skyledger.storage.scratch import stage

# Thresholds of the ETCCDI climate indices.
SUMMER_DAY_CELSIUS = 25.0
TROPICAL_NIGHT_CELSIUS = 20.0
WET_DAY_MM = 1.0


def compute_seasonal_normals(facts: DataFrame) -> DataFrame:
    """Compute the distribution of plausible values across all years, per city, calendar month and measure."""
    plausible_values = facts.select(
        "city_id",
        F.month("observed_date").alias("month_of_year"),
        F.year("observed_date").alias("year"),
        *(plausible_or_null(measure).alias(measure.name) for measure in MEASURES),
    )

    def build_distribution_aggs(measure: Measure) -> dict[str, Column]:
        value = F.col(measure.name)
        # A group holds at most 31 values for each year of history.
        return {
            "ascending": F.sort_array(F.collect_list(value)),
            "years": F.array_size(
                F.collect_set(F.when(value.isNotNull(), F.col("year")))
            ).cast("long"),
            "mean_value": F.avg(value),
            "sd_value": F.stddev_samp(value) * has_multiple_values(value).cast("int"),
        }

    day_count = F.array_size("ascending").cast("long")
    percentiles = [
        F.element_at(
            "ascending", percentile_rank(day_count, percent).cast("int")
        ).alias(f"p{percent:02d}")
        for percent in (5, 50, 95)
    ]
    group_cols = ["city_id", "month_of_year"]
    return (
        plausible_values.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(build_measure_structs(build_distribution_aggs).alias("measures"))
        .select(*group_cols, F.inline("measures"))
        .filter("years > 0")
        .select(
            *group_cols,
            "measure",
            day_count.alias("days"),
            "years",
            "mean_value",
            "sd_value",
            *percentiles,
        )
    )


def find_heat_spells(
    facts: DataFrame, percent: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days whose maximum temperature exceeds the given percentile of the city's history."""
    city_window = Window.partitionBy("city_id")
    daily_highs = facts.filter(is_plausible(TEMP_MAX)).select(
        *KEY, F.col(TEMP_MAX.name).alias("high")
    )
    target_rank = percentile_rank(F.count("*").over(city_window), percent)
    percentile_value = F.when(
        F.row_number().over(city_window.orderBy("high")) == target_rank, F.col("high")
    )
    hot_days = (
        daily_highs.withColumn("threshold", percentile_value)
        .withColumn("threshold", F.max("threshold").over(city_window))
        .filter("high > threshold")
    )
    spells = aggregate_consecutive_days(
        hot_days,
        ["city_id"],
        F.max("threshold").alias("threshold"),
        F.max("high").alias("peak_temp"),
    )
    return spells.filter(F.col("days") >= min_days)


def compute_annual_indices(facts: DataFrame) -> DataFrame:
    """Compute the standard climate extremes indices per city and year, using only plausible values."""
    high = plausible_or_null(TEMP_MAX)
    low = plausible_or_null(TEMP_MIN)
    rain = plausible_or_null(PRECIPITATION)
    year = F.year("observed_date")
    # Use the year as the streak value so that dry spells reset at year boundaries.
    days = with_streaks(facts, {"dry_spell": F.when(rain < WET_DAY_MM, year)})
    return days.groupBy("city_id", year.alias("year")).agg(
        F.count("*").alias("days_observed"),
        F.count_if(low < 0).alias("frost_days"),
        F.count_if(high > SUMMER_DAY_CELSIUS).alias("summer_days"),
        F.count_if(low > TROPICAL_NIGHT_CELSIUS).alias("tropical_nights"),
        F.count_if(rain >= WET_DAY_MM).alias("wet_days"),
        F.max(rain).alias("wettest_day_mm"),
        F.zeroifnull(F.max("dry_spell.days")).alias("longest_dry_spell"),
    )


def compute_diurnal_range_correlations(
    facts: DataFrame, cities: DataFrame, sites: DataFrame
) -> DataFrame:
    """Correlate diurnal range with coastal distance, elevation and absolute latitude (Pearson and Spearman)."""
    factors = ["coast_km", "elevation_m", "abs_latitude"]
    diurnal_ranges = build_city_summary(
        facts.filter(has_valid_extremes()), cities
    ).select("city_id", "avg_diurnal_range")
    city_factors = cities.select(
        "city_id", F.abs("latitude").alias("abs_latitude")
    ).join(sites, "city_id", "left")
    pairs = stage(
        diurnal_ranges.join(city_factors, "city_id")
        .unpivot(F.col("avg_diurnal_range").alias("y"), factors, "factor", "x")
        .filter(is_finite("x"))
    )

    # Rank all six (factor, axis) series in one global sort. This offsets each series' ranks by a constant,
    # which does not affect correlation. Ties get their average rank.
    value_counts = (
        pairs.unpivot("factor", ["x", "y"], "axis", "value")
        .groupBy("factor", "axis", "value")
        .count()
    )
    ranks = with_rows_before(value_counts, ["factor", "axis", "value"])
    for axis in ("x", "y"):
        axis_ranks = ranks.filter(F.col("axis") == axis)
        rank_lookup = axis_ranks.selectExpr(
            "factor", f"value AS {axis}", f"rows_before + count / 2 AS {axis}_rank"
        )
        pairs = join_lookup(pairs, rank_lookup, ["factor", axis])

    def build_correlation_struct(factor: str) -> Column:
        x, y, x_rank, y_rank = (
            F.when(F.col("factor") == factor, F.col(name))
            for name in ("x", "y", "x_rank", "y_rank")
        )
        return F.struct(
            F.lit(factor).alias("factor"),
            F.count(x).alias("cities"),
            pearson_correlation(x, y).alias("correlation"),
            pearson_correlation(x_rank, y_rank).alias("rank_correlation"),
        )

    return pairs.agg(
        F.array(*map(build_correlation_struct, factors)).alias("factors")
    ).select(F.inline("factors"))


def compute_country_index(
    facts: DataFrame, cities: DataFrame, iterations: int = 10, min_days: int = 15
) -> DataFrame:
    """Compute a monthly temperature index per country, adjusted for each city's offset from its country.

    A simple mean jumps whenever a warm or cold city enters or leaves the sample. Instead, country levels and city
    offsets are fitted by alternating least squares: each is the mean residual after subtracting the other.
    """
    monthly_means = (
        select_mean_temperatures(facts)
        .groupBy("city_id", month_start("observed_date").alias("month"))
        .agg(F.avg("value").alias("value"), F.count("*").alias("days"))
        .filter(F.col("days") >= min_days)
    )
    # Collect each city's months into one row, so offsets need no shuffle and each iteration shuffles only the levels.
    city_histories = stage(
        monthly_means.groupBy("city_id")
        .agg(F.collect_list(F.struct("month", "value")).alias("cells"))
        .join(cities, "city_id")
        .select("country", "cells")
    )

    def estimate_levels(df: DataFrame, offset: Column) -> DataFrame:
        return (
            df.withColumn("offset", offset)
            .select("country", "offset", F.inline("cells"))
            .groupBy("country", "month")
            .agg(
                F.count("*").alias("cities"),
                F.avg("value").alias("raw_mean"),
                F.avg(F.col("value") - F.col("offset")).alias("adjusted_mean"),
            )
        )

    level_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", "adjusted_mean"))
    ).alias("level")
    mean_residual = F.expr(
        "aggregate(cells, 0D, (sum, cell) -> sum + cell.value - level[cell.month]) / size(cells)"
    )
    index = estimate_levels(city_histories, F.lit(0.0))
    for _ in range(iterations - 1):
        index = estimate_levels(
            join_lookup(
                city_histories,
                index.groupBy("country").agg(level_by_month),
                ["country"],
            ),
            mean_residual,
        )
    return index
