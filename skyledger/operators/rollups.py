"""Gold-layer metrics: facts rolled up by city and month, by city, and by country.

Facts are first reduced to exact, mergeable totals, and metrics are rounded only in the final step. The city
dimension is joined after aggregation, when there is one row per city or month instead of one per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.functions.numbers import (
    finite_or_null,
    rounded_quotient,
    round_reading,
    split_for_exact_sum,
)
from skyledger.operators.keyed import union_by_name
from skyledger.schema import (
    CITY_LABEL,
    EXACT_SUM,
    GOLD_MONTHLY,
    GOLD_SUMMARY,
    GOLD_TOTALS,
    PRECIPITATION,
    TEMP_MAX,
    TEMP_MEAN,
    TEMP_MIN,
    WINDSPEED,
)

# Aggregate functions for merging partial totals. Columns not listed here are summed.
_MERGE_FUNCTIONS = {
    "first_date": F.min,
    "last_date": F.max,
    "highest": F.max,
    "lowest": F.min,
}


def _aggregate_totals(facts_df: DataFrame, *period_cols: Column) -> DataFrame:
    """Compute counts, min/max and exact sums of the finite values, grouped by city and any ``period_cols``."""
    temp_max = finite_or_null(TEMP_MAX.name)
    temp_min = finite_or_null(TEMP_MIN.name)
    sum_components = {
        "temp": split_for_exact_sum(finite_or_null(TEMP_MEAN.name)),
        "range": [
            high - low
            for high, low in zip(
                split_for_exact_sum(temp_max), split_for_exact_sum(temp_min)
            )
        ],
        "rain": split_for_exact_sum(finite_or_null(PRECIPITATION.name)),
        "wind": split_for_exact_sum(finite_or_null(WINDSPEED.name)),
    }
    agg_exprs = [
        agg_expr
        for name, (millionths, units) in sum_components.items()
        for agg_expr in (
            F.sum(millionths).cast(EXACT_SUM).alias(f"{name}_millionths"),
            F.sum(units).alias(f"{name}_units"),
            F.count(units).alias(f"{name}_days"),
        )
    ]
    return facts_df.groupBy("city_id", *period_cols).agg(
        F.count("*").alias("days_observed"),
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
        F.max(temp_max).alias("highest"),
        F.min(temp_min).alias("lowest"),
        *agg_exprs,
    )


def aggregate_monthly_totals(facts_df: DataFrame) -> DataFrame:
    """Compute mergeable totals per city and calendar month. Also supports streaming DataFrames."""
    return _aggregate_totals(facts_df, month_start("observed_date").alias("month"))


def _merged(partial_totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    agg_cols = [name for name in partial_totals_df.columns if name not in group_cols]
    return partial_totals_df.groupBy(*group_cols).agg(
        *(_MERGE_FUNCTIONS.get(name, F.sum)(name).alias(name) for name in agg_cols)
    )


def _rounded_mean(prefix: str) -> Column:
    return rounded_quotient(f"{prefix}_millionths", f"{prefix}_units", f"{prefix}_days")


def _rounded_sum(prefix: str) -> Column:
    return rounded_quotient(f"{prefix}_millionths", f"{prefix}_units")


def _join_city_labels(totals_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    return totals_df.join(cities_df.select(*CITY_LABEL.names), "city_id")


def with_monthly_metrics(
    monthly_totals_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Add city labels and rounded metrics to the output of ``aggregate_monthly_totals``, dropping unknown cities."""
    return _join_city_labels(monthly_totals_df, cities_df).withColumns(
        {
            "avg_temp_mean": _rounded_mean("temp"),
            "max_temp": round_reading("highest"),
            "min_temp": round_reading("lowest"),
            "total_precipitation": _rounded_sum("rain"),
            "avg_max_windspeed": _rounded_mean("wind"),
        }
    )


def _compute_summary_metrics(city_totals_df: DataFrame) -> DataFrame:
    metrics = {
        "avg_temp_mean": _rounded_mean("temp"),
        "avg_diurnal_range": _rounded_mean("range"),
        "total_precipitation": _rounded_sum("rain"),
    }
    return city_totals_df.withColumns(metrics).select(*GOLD_SUMMARY.names)


def build_monthly_city(facts_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute weather metrics per known city and calendar month."""
    return with_monthly_metrics(aggregate_monthly_totals(facts_df), cities_df).select(
        *GOLD_MONTHLY.names
    )


def build_city_summary(facts_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute all-time weather metrics per known city."""
    return _compute_summary_metrics(
        _join_city_labels(_aggregate_totals(facts_df), cities_df)
    )


def build_summary_from_monthly(
    monthly_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Like ``build_city_summary``, but from the exact totals of ``with_monthly_metrics``, without rereading facts."""
    partial_totals_df = monthly_df.select(
        "city_id", "days_observed", *GOLD_TOTALS.names
    )
    return _compute_summary_metrics(
        _join_city_labels(_merged(partial_totals_df, ["city_id"]), cities_df)
    )


def union_gold_tables(monthly_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Union both gold tables, with ``period`` set to 'yyyy-MM' or 'all'. Metrics missing from a table are null."""
    monthly_periods_df = monthly_df.select(
        *GOLD_MONTHLY.names, F.date_format("month", "yyyy-MM").alias("period")
    )
    combined_df = union_by_name(
        [
            monthly_periods_df.drop("month"),
            summary_df.withColumn("period", F.lit("all")),
        ]
    )
    shared_cols = [
        "city_id",
        "period",
        "city_name",
        "country",
        "days_observed",
        "avg_temp_mean",
        "total_precipitation",
    ]
    return combined_df.select(
        *shared_cols, *(name for name in combined_df.columns if name not in shared_cols)
    )


def build_country_rollup(facts_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time weather metrics per country.

    Each period is aggregated per city first, which turns the distinct count of cities into a plain count.
    """
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    partial_totals_df = (
        aggregate_monthly_totals(facts_df)
        .withColumn("period", F.explode(periods))
        .drop("month")
    )
    city_periods_df = _merged(partial_totals_df, ["city_id", "period"]).join(
        cities_df.select("city_id", "country"), "city_id"
    )
    return _merged(
        city_periods_df.withColumn("cities", F.lit(1)).drop("city_id"),
        ["country", "period"],
    ).select(
        "country",
        "period",
        "cities",
        "days_observed",
        _rounded_mean("temp").alias("avg_temp_mean"),
        _rounded_mean("rain").alias("avg_daily_precipitation"),
        round_reading("highest").alias("max_temp"),
        round_reading("lowest").alias("min_temp"),
    )
