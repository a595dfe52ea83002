"""Chart-ready rankings and series built from the gold tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ordering import with_position


def sort_by_temperature_desc(summary: DataFrame) -> DataFrame:
    """Rank all cities by mean temperature, descending with nulls last."""
    cities = summary.select(
        "city_id",
        "city_name",
        "country",
        "avg_temp_mean",
        "avg_diurnal_range",
        "total_precipitation",
    )
    return with_position(cities, [F.desc_nulls_last("avg_temp_mean"), "city_id"])


def diurnal_ranking(summary: DataFrame) -> DataFrame:
    """Rank cities by ascending diurnal range for the bar chart.

    ``warmth`` is the mean temperature min-max scaled to [0, 1] and determines the bar colour.
    """
    label = F.format_string("%s (%s)", "city_name", "country").alias("label")
    bars = with_position(
        summary.select("city_id", label, "avg_diurnal_range", "avg_temp_mean"),
        [F.asc_nulls_last("avg_diurnal_range"), "city_id"],
    )
    min_temp, max_temp = bars.agg(
        F.min("avg_temp_mean"), F.max("avg_temp_mean")
    ).first()
    scale = 1.0 if min_temp == max_temp else max_temp - min_temp
    return bars.withColumn("warmth", (F.col("avg_temp_mean") - F.lit(min_temp)) / scale)


def build_monthly_chart_points(monthly: DataFrame) -> DataFrame:
    """Return one row per point of the monthly mean chart."""
    return monthly.select("city_name", "month", "city_id", "avg_temp_mean")


def build_monthly_chart_series(monthly: DataFrame) -> DataFrame:
    """Collect the monthly chart points into one series per city name, ordered by month.

    Each (city name, month) group is sorted separately, so the final aggregation collects only the values. An output
    row still grows with the number of cities sharing its name; if there are millions, use
    ``build_monthly_chart_points``, as the report does.
    """
    is_first = F.col("month") == F.min("month").over(Window.partitionBy("city_id"))
    values = F.sort_array(F.collect_list(F.struct("city_id", "avg_temp_mean")))[
        "avg_temp_mean"
    ]
    months = (
        monthly.withColumn("is_first", is_first)
        .groupBy("city_name", "month")
        .agg(F.count_if("is_first").alias("new_cities"), values.alias("values"))
    )

    def to_points(month: Column) -> Column:
        return F.transform(
            month["values"],
            lambda x: F.struct(month["month"].alias("month"), x.alias("avg_temp_mean")),
        )

    return months.groupBy("city_name").agg(
        F.sum("new_cities").alias("cities"),
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("month", "values"))), to_points
            )
        ).alias("series"),
    )
