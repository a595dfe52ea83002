"""Transformations for the city config and the city dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import latest, union_by_name
from skyledger.schema import CITY, MEASURE_NAMES

ATTRIBUTE_COLUMNS = tuple(name for name in CITY.names if name != "city_id")


def deduplicate_city_config(config_df: DataFrame) -> DataFrame:
    """Deduplicate the config by ``city_id``, keeping the last entry for each id."""
    return latest(config_df, ["city_id"], ["entry_no"])


def diff_cities(stored_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Return each id's ``outcome`` of upserting the config into the dimension: inserted, updated, unchanged or kept."""
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        stored_df.select("city_id", F.struct(*ATTRIBUTE_COLUMNS).alias("old"))
        .join(
            config_df.select("city_id", F.struct(*ATTRIBUTE_COLUMNS).alias("new")),
            "city_id",
            "full",
        )
        .select("city_id", outcome.alias("outcome"))
    )


def join_city_attributes(facts_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Enrich facts with city attributes, dropping facts whose city is not in the dimension."""
    return facts_df.join(cities_df, "city_id").select(
        *CITY.names, "observed_date", *MEASURE_NAMES
    )


def find_unmatched_cities(
    facts_df: DataFrame, cities_df: DataFrame, config_df: DataFrame
) -> DataFrame:
    """Return the city ids that appear in some, but not all, of the facts, the dimension and the config."""
    combined_df = union_by_name(
        [
            facts_df.select("city_id", "observed_date"),
            cities_df.select("city_id", F.lit(True).alias("stored")),
            config_df.select("city_id", F.lit(True).alias("configured")),
        ]
    )
    return (
        combined_df.groupBy("city_id")
        .agg(
            (F.count("stored") > 0).alias("in_dimension"),
            (F.count("configured") > 0).alias("in_config"),
            F.count("observed_date").alias("fact_rows"),
            F.min("observed_date").alias("first_date"),
            F.max("observed_date").alias("last_date"),
        )
        .filter("NOT (in_dimension AND in_config AND fact_rows > 0)")
    )
