"""Assign row numbers that follow the order of rows in the source files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import empty
from skyledger.operators.ordering import with_rows_before
from skyledger.schema import TEXT_LINE
from skyledger.storage.files import Location
from skyledger.storage.scratch import stage


def with_file_order(df: DataFrame, join_parts: bool = False) -> DataFrame:
    """Add ``file_name``, ``line_no`` within that file, and ``position`` across all files in path order.

    ``df`` must come directly from a file reader. Rows are numbered per file split, so a large file is
    still read in parallel. With ``join_parts``, the ``part-*`` files that Spark wrote to a folder are
    treated as a single file named after the folder.
    """
    split_key = ["_path", "_start"]
    metadata_columns = {
        "_path": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
        "_serial": F.monotonically_increasing_id(),
    }
    staged_df = stage(df.withColumns(metadata_columns))
    split_sizes = staged_df.groupBy(*split_key).agg(
        F.count("*").alias("count"), F.min("_serial").alias("_first_serial")
    )
    split_offsets = (
        with_rows_before(split_sizes, split_key)
        .withColumn(
            "file_name",
            (
                F.regexp_replace("_path", "/part-[^/]*$", "")
                if join_parts
                else F.col("_path")
            ),
        )
        .withColumn(
            "_file_start", F.min("rows_before").over(Window.partitionBy("file_name"))
        )
    )
    position = F.col("rows_before") + F.col("_serial") - F.col("_first_serial") + 1
    return join_lookup(staged_df, split_offsets, split_key).select(
        *df.columns,
        "file_name",
        (position - F.col("_file_start")).alias("line_no"),
        position.alias("position"),
    )


def read_lines(spark: SparkSession, path: str, join_parts: bool = False) -> DataFrame:
    """Read the lines of a text file, or of a folder recursively. A missing path yields an empty DataFrame."""
    if not Location(spark, path).exists():
        return empty(spark, TEXT_LINE)
    numbered_df = with_file_order(
        spark.read.text(path, recursiveFileLookup=True), join_parts
    )
    return numbered_df.withColumnRenamed("value", "line").select(*TEXT_LINE.names)
