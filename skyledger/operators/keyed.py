"""DataFrame helpers for schema alignment, date handling, and per-key ranking and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.dates import date_block_and_mask, parse_strict_date

NUM_SALT_BUCKETS = 256
DATE_BLOCK_COLUMNS = ("_block_start", "_odd_date")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, dropping extra columns and filling missing ones with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise as empty."""
    return conform_to_schema(spark.range(1).filter(F.lit(False)), schema)


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep the landed rows whose ``observed_date`` string is a valid date, and cast that column to a date."""
    valid_df = df.filter(parse_strict_date("observed_date").isNotNull())
    return valid_df.withColumn("observed_date", F.col("observed_date").try_cast("date"))


def with_date_blocks(df: DataFrame) -> DataFrame:
    """Add ``DATE_BLOCK_COLUMNS`` and ``_day_bit``, which together uniquely identify each ``observed_date`` value.

    Up to 64 valid dates share a block, so one bitmask represents up to 64 keys. Any other value, including null,
    gets its own block with a null ``_block_start``.
    """
    raw_date = F.col("observed_date")
    date_by_dtype = {"date": raw_date, "string": parse_strict_date("observed_date")}
    parsed_date = date_by_dtype.get(
        dict(df.dtypes)["observed_date"], F.lit(None).cast("date")
    )
    block_start, day_bit = date_block_and_mask("_day")
    block_cols = dict(
        zip(DATE_BLOCK_COLUMNS, (block_start, F.when(F.isnull("_day"), raw_date)))
    )
    return (
        df.withColumn("_day", parsed_date)
        .withColumns(block_cols | {"_day_bit": F.coalesce(day_bit, F.lit(1))})
        .drop("_day")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based ``rank``.

    Spark applies a rank limit of up to 1,000 in each task before the shuffle, so hot keys do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def latest(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    As in ``top_n_per_key``, each task emits one row per key, regardless of the number of duplicates.
    """
    return top_n_per_key(df, key, [F.desc(name) for name in order_by], 1).drop("rank")


def with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, ``lane``, based on the partition ID so that it splits even a group of identical rows."""
    return df.withColumn("lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
