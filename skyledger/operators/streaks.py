"""Gaps-and-islands operators for consecutive days. Each series must have at most one row per calendar day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_consecutive_days(
    df: DataFrame, series_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``start_date``, ``end_date``, ``days`` and ``aggregates`` per series and run of consecutive days."""
    # The date minus the row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*series_keys).orderBy("observed_date")
    )
    return (
        df.withColumn("run", F.date_sub("observed_date", row_number))
        .groupBy(*series_keys, "run")
        .agg(
            F.min("observed_date").alias("start_date"),
            F.max("observed_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("run")
    )


def with_streaks(facts: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
    """Add a struct column per named expression that describes the streak each row belongs to.

    ``days`` is the streak length up to the current row (null for a null value) and ``is_last`` marks its final
    row. A missing date, a null or a changed value ends a streak. All expressions share one sort per city.
    """
    city_window = Window.partitionBy("city_id").orderBy("observed_date")
    cumulative_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day = F.col("observed_date")
    has_previous_day = F.datediff(day, F.lag(day).over(city_window)) == 1
    has_next_day = F.datediff(F.lead(day).over(city_window), day) == 1

    def mark_boundaries(value: Column) -> Column:
        matches_previous = has_previous_day & (F.lag(value).over(city_window) == value)
        matches_next = has_next_day & (F.lead(value).over(city_window) == value)
        return F.struct(
            F.when(matches_previous, None).otherwise(day).alias("opened"),
            (~matches_next.eqNullSafe(True)).alias("is_last"),
            value.isNotNull().alias("counts"),
        )

    def build_streak(name: str) -> Column:
        days = F.datediff(day, F.max(f"{name}.opened").over(cumulative_window)) + 1
        return F.struct(
            F.when(F.col(f"{name}.counts"), days).alias("days"),
            F.col(f"{name}.is_last"),
        )

    with_boundaries = facts.withColumns(
        {name: mark_boundaries(value) for name, value in value_exprs.items()}
    )
    return with_boundaries.withColumns(
        {name: build_streak(name) for name in value_exprs}
    )
