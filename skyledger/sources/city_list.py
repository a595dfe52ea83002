"""Reader for the manually maintained city list, stored as CSV so that adding a city needs no code change."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.keyed import conform_to_schema
from skyledger.schema import CITY, CITY_ENTRY
from skyledger.sources.lines import with_file_order


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a CSV with the header ``city_id,city_name,country,latitude,longitude``, in any order."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    entries = conform_to_schema(
        with_file_order(raw_df).withColumnRenamed("position", "entry_no"), CITY_ENTRY
    )
    incomplete_row = entries.filter(
        " OR ".join(f"{name} IS NULL" for name in CITY.names)
    ).first()
    if incomplete_row:
        raise ValueError(
            f"entry {incomplete_row.entry_no} of {path} lacks one of {', '.join(CITY.names)}"
        )
    return entries
