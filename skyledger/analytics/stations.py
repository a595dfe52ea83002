"""Detection of data quality issues in the stored series that the quality gate's fixed thresholds miss.

Windows are partitioned by city. The key allows one fact per city and calendar day, so each partition
stays small regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    is_plausible,
    build_measure_structs,
    plausible_or_null,
)
from skyledger.functions.numbers import abs_exceeds, finite_or_null
from skyledger.operators.checks import NULL_TOLERANCE
from skyledger.operators.joins import join_lookup
from skyledger.operators.spatial import find_nearest_neighbours
from skyledger.operators.streaks import aggregate_consecutive_days, with_streaks
from skyledger.schema import (
    KEY,
    MEASURE_NAMES,
    MEASURES,
    PRECIPITATION,
    TEMP_MEAN,
    TEMPERATURES,
    Measure,
)


def select_mean_temperatures(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Select the key and the mean temperature, aliased as ``value_col``, from rows where it is plausible."""
    return df.filter(is_plausible(TEMP_MEAN)).select(
        *KEY, F.col(TEMP_MEAN.name).alias(value_col)
    )


def find_sparse_stations(
    facts: DataFrame, tolerance: float = NULL_TOLERANCE
) -> DataFrame:
    """Find cities and measures whose null ratio exceeds ``tolerance``, by default the quality gate's batch limit."""

    def build_null_aggs(measure: Measure) -> dict[str, Column]:
        is_null = F.col(measure.name).isNull()
        return {
            "days_observed": F.count("*"),
            "null_days": F.count_if(is_null),
            "null_ratio": F.count_if(is_null) / F.count("*"),
            "last_value_date": F.max(F.when(~is_null, F.col("observed_date"))),
        }

    series_key = ["city_id", "measure"]
    city_stats = facts.groupBy("city_id").agg(
        build_measure_structs(build_null_aggs).alias("measures")
    )
    sparse_series = city_stats.select("city_id", F.inline("measures")).filter(
        F.col("null_ratio") > tolerance
    )
    # Filter first so that only null values are shuffled to compute run lengths.
    null_rows = facts.unpivot(
        list(KEY), list(MEASURE_NAMES), "measure", "value"
    ).filter("value IS NULL")
    longest_runs = (
        aggregate_consecutive_days(null_rows, series_key)
        .groupBy(*series_key)
        .agg(F.max("days").cast("long").alias("longest_null_run"))
    )
    return sparse_series.join(longest_runs, series_key).select(
        *series_key,
        "days_observed",
        "null_days",
        "null_ratio",
        "longest_null_run",
        "last_value_date",
    )


def detect_stuck_sensors(facts: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days with the same finite value. Zero precipitation is normal and is ignored."""
    readings = {measure: finite_or_null(measure.name) for measure in MEASURES}
    readings[PRECIPITATION] = F.nullif(readings[PRECIPITATION], F.lit(0.0))

    def build_streak_end_fields(measure: Measure) -> dict[str, Column]:
        streak = F.col(f"streak_{measure.name}")
        return {
            "days": F.when(streak["is_last"], streak["days"]),
            "value": F.col(measure.name),
        }

    streaks = with_streaks(
        facts, {f"streak_{measure.name}": value for measure, value in readings.items()}
    )
    start_date = F.date_sub("end_date", F.col("days") - 1).alias("start_date")
    return (
        streaks.filter(
            F.greatest(
                *(build_streak_end_fields(measure)["days"] for measure in MEASURES)
            )
            >= min_days
        )
        .select(
            "city_id",
            F.col("observed_date").alias("end_date"),
            F.inline(build_measure_structs(build_streak_end_fields)),
        )
        .filter(F.col("days") >= min_days)
        .select("city_id", "measure", start_date, "end_date", "days", "value")
    )


def detect_temporal_anomalies(
    facts: DataFrame, history_days: int = 30, min_values: int = 20, max_z: float = 3.0
) -> DataFrame:
    """Find plausible temperatures whose absolute z-score against the city's trailing window exceeds ``max_z``."""
    trailing_window = (
        Window.partitionBy("city_id").orderBy("day").rangeBetween(-history_days, -1)
    )
    plausible_values = facts.select(
        *KEY,
        F.unix_date("observed_date").alias("day"),
        *(plausible_or_null(m).alias(m.name) for m in TEMPERATURES),
    )

    def build_rolling_stats(measure: Measure) -> dict[str, Column]:
        return {
            "value": F.col(measure.name),
            "history_days": F.count(measure.name).over(trailing_window),
            "history_mean": F.avg(measure.name).over(trailing_window),
            "history_sd": F.stddev_samp(measure.name).over(trailing_window),
        }

    z_score = F.try_divide(F.col("value") - F.col("history_mean"), F.col("history_sd"))
    return (
        plausible_values.select(
            *KEY,
            build_measure_structs(build_rolling_stats, TEMPERATURES).alias("measures"),
        )
        .select(*KEY, F.inline("measures"))
        .withColumn("z_score", z_score)
        .filter(
            (F.col("history_days") >= min_values) & abs_exceeds(F.col("z_score"), max_z)
        )
    )


def interpolate_gaps(facts: DataFrame, max_apart_days: int = 7) -> DataFrame:
    """Linearly interpolate the mean temperature between plausible values at most ``max_apart_days`` apart."""
    city_window = Window.partitionBy("city_id").orderBy("observed_date")
    intervals = select_mean_temperatures(facts).select(
        "city_id",
        "value",
        F.col("observed_date").alias("previous_date"),
        F.lead("observed_date").over(city_window).alias("next_date"),
        (F.lead("value").over(city_window) - F.col("value")).alias("change"),
    )
    interval_days = F.datediff("next_date", "previous_date")
    gap_dates = F.explode(
        F.sequence(F.date_add("previous_date", 1), F.date_sub("next_date", 1))
    )
    estimate = (
        F.col("value")
        + F.col("change") * F.datediff("observed_date", "previous_date") / interval_days
    )
    invalid_rows = facts.filter(plausible_or_null(TEMP_MEAN).isNull()).select(
        *KEY, F.lit(True).alias("row_exists")
    )
    return (
        intervals.filter(interval_days.between(2, max_apart_days))
        .withColumn("observed_date", gap_dates)
        .join(invalid_rows, list(KEY), "left")
        .select(
            *KEY, "previous_date", "next_date", estimate.alias("estimate"), "row_exists"
        )
        .fillna({"row_exists": False})
    )


def detect_spatial_outliers(
    facts: DataFrame,
    cities: DataFrame,
    num_neighbours: int = 5,
    radius_m: int = 50_000,
    tolerance: float = 5.0,
) -> DataFrame:
    """Find days when a city's mean temperature is more than ``tolerance`` from its nearest neighbours' median."""
    neighbours = find_nearest_neighbours(cities, num_neighbours, radius_m).select(
        "city_id", "other_id", "rank"
    )
    # Add the city itself as rank 0, but only if it has the two neighbours needed to flag an outlier.
    self_pairs = neighbours.filter("rank = 2").selectExpr(
        "city_id", "city_id AS other_id", "0 AS rank"
    )
    series = (
        select_mean_temperatures(facts)
        .groupBy(F.col("city_id").alias("other_id"))
        .agg(F.collect_list(F.struct("observed_date", "value")).alias("series"))
    )
    city_value, *neighbour_values = (
        F.max(F.when(F.col("rank") == rank, F.col("value")))
        for rank in range(num_neighbours + 1)
    )
    daily_values = (
        join_lookup(neighbours.unionByName(self_pairs), series, ["other_id"])
        .repartition("city_id")
        .select("city_id", "rank", F.inline("series"))
        .groupBy(*KEY)
        .agg(
            city_value.alias("value"),
            F.count_if(F.col("rank") > 0).cast("int").alias("neighbours"),
            F.sort_array(F.array(*neighbour_values), asc=False).alias("nearby"),
        )
    )
    middle_values = [
        F.get("nearby", F.shiftright(F.col("neighbours") - offset, 1))
        for offset in (0, 1)
    ]
    return (
        daily_values.select(
            *KEY,
            "value",
            "neighbours",
            ((middle_values[0] + middle_values[1]) / 2).alias("neighbour_median"),
        )
        .filter("neighbours >= 2")
        .filter(abs_exceeds(F.col("value") - F.col("neighbour_median"), tolerance))
    )
