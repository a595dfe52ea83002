"""Single-pass profiles of the landing zone. Tasks shuffle fixed-size sketches instead of rows.

Sketches are merged in two stages, first per salt bucket (``lane``) and then across buckets, so no single task
receives all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.functions.measures import build_measure_structs
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.keyed import union_by_name, with_salt, filter_valid_dates
from skyledger.schema import KEY, Measure

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def estimate_measure_quantiles(landed: DataFrame) -> DataFrame:
    """Compute the exact count, minimum and maximum and the approximate ``QUANTILES`` per country and measure."""

    def build_distribution_aggs(measure: Measure) -> dict[str, Column]:
        value = finite_or_null(measure.name)
        sketch = F.kll_sketch_agg_double(value, KLL_SIZE)
        return {
            "values": F.count(value),
            "least": F.min(value),
            "greatest": F.max(value),
            "sketch": sketch,
        }

    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        with_salt(landed)
        .groupBy("lane", "country")
        .agg(build_measure_structs(build_distribution_aggs).alias("measures"))
        .select("country", F.inline("measures"))
        .filter(F.col("values") > 0)
        .groupBy("country", "measure")
        .agg(
            F.sum("values").alias("value_count"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .withColumns(estimates)
        .drop("sketch")
    )


def distinct_keys(landed: DataFrame) -> DataFrame:
    """Count landed rows and estimate the distinct observation keys and cities, per month and overall."""
    keys_by_metric = {"distinct_keys": KEY, "distinct_cities": ("city_id",)}
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), HLL_REGISTER_BITS).alias(name)
        for name, key in keys_by_metric.items()
    ]
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    monthly_sketches = (
        with_salt(filter_valid_dates(landed))
        .groupBy("lane", month_start("observed_date").alias("month"))
        .agg(F.count("*").alias("row_count"), *sketches)
        .withColumn("period", periods)
    )
    default_total = landed.sparkSession.range(1).selectExpr(
        "'all' AS period", "0L AS row_count"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in keys_by_metric
    ]
    return (
        union_by_name([monthly_sketches, default_total])
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_heavy_hitter_cities(landed: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every city with at least ``share`` of all rows, and none with less than ``share / 2``.

    Each salt bucket reports only its top-k cities, using a frequent-items sketch. An omitted city has less than
    ``share / 10`` of that bucket's rows, and the sketch's count error adds less than another ``share / 10``.
    """
    top_k = round(10 / share)
    return (
        with_salt(landed)
        .groupBy("lane")
        .agg(F.expr(f"approx_top_k(city_id, {top_k}, {3 * top_k})").alias("heaviest"))
        .select(F.inline("heaviest").alias("city_id", "rows"))
        .groupBy("city_id")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", landed.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
    )
