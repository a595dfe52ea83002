"""Build one source request per city from a run's arguments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.functions.text import format_plain_decimal
from skyledger.schema import MEASURES, RUN_ORDER, RUN_REQUEST, Measure
from skyledger.settings import ARCHIVE_LAG_DAYS

NUM_CITY_SHARDS = 1024


def with_date_window(runs_df: DataFrame) -> DataFrame:
    """Add each run's inclusive ``start_date`` and ``end_date``, and a ``window_error`` if they are reversed.

    By default, the window is one day long and ends ``ARCHIVE_LAG_DAYS`` before the run's UTC date, on the last day
    with final data. An explicit start date overrides the number of days.
    """
    end = F.coalesce(
        "end_arg",
        F.date_sub(utc_date("started_at"), ARCHIVE_LAG_DAYS.of(runs_df.sparkSession)),
    )
    start = F.coalesce(
        "start_arg", F.date_sub(end, F.coalesce("days_arg", F.lit(1)) - 1)
    )
    error = F.when(
        start > end, F.concat(F.lit("end "), end, F.lit(" precedes start "), start)
    )
    return runs_df.withColumns(
        {"start_date": start, "end_date": end, "window_error": error}
    )


def compute_catch_up_windows(
    runs_df: DataFrame, cities_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Compute each city's incremental date window for the latest run.

    The window starts the day after the city's latest fact, or on the run's start date if the city has no facts.
    """
    latest_run = runs_df.agg(
        F.max_by(F.struct(*RUN_REQUEST.names), F.struct(*RUN_ORDER))
    ).scalar()
    next_dates_df = facts_df.groupBy("city_id").agg(
        F.date_add(F.max("observed_date"), 1).alias("next_date")
    )
    city_runs_df = (
        cities_df.join(next_dates_df, "city_id", "left")
        .withColumn("run", latest_run)
        .filter("run IS NOT NULL")
    )
    run_args_df = city_runs_df.select("city_id", "next_date", "run.*")
    return with_date_window(
        run_args_df.withColumn("start_arg", F.coalesce("next_date", "start_arg"))
    )


def filter_valid_windows(windows_df: DataFrame) -> DataFrame:
    """Keep the runs whose date window is valid."""
    return windows_df.filter("window_error IS NULL").drop("window_error")


def cross_join_cities(runs_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return one row per run and city, since every run requests every city.

    Each run is replicated to every shard of the city list, so neither side has to fit in one task.
    """
    sharded_cities_df = cities_df.withColumn(
        "shard", F.pmod(F.hash("city_id"), F.lit(NUM_CITY_SHARDS))
    )
    replicated_runs_df = runs_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(NUM_CITY_SHARDS - 1)))
    )
    return replicated_runs_df.join(sharded_cities_df, "shard").drop("shard")


def build_archive_query(measures: Sequence[Measure] = MEASURES) -> Column:
    """Build the URL query string that requests ``measures`` for the row's coordinates and date window."""
    query_params = {
        "latitude": format_plain_decimal(F.col("latitude")),
        "longitude": format_plain_decimal(F.col("longitude")),
        "start_date": F.col("start_date").cast("string"),
        "end_date": F.col("end_date").cast("string"),
        "daily": F.url_encode(F.lit(",".join(measure.name for measure in measures))),
        "timezone": F.lit("UTC"),
    }
    return F.concat_ws(
        "&",
        *(F.concat(F.lit(f"{name}="), value) for name, value in query_params.items()),
    )


def build_requests(
    windows_df: DataFrame, cities_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Build one request per valid run and city, with the columns of both and the ``query`` to send."""
    return cross_join_cities(filter_valid_windows(windows_df), cities_df).withColumn(
        "query", build_archive_query(measures)
    )
