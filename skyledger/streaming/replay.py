"""Replay a stored table through a streaming job, for example to backfill a new job from historical data."""

from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.storage.files import Location
from skyledger.storage.scratch import create_scratch_folder
from skyledger.streaming.runner import StreamJob


def read_inbox(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read ``folder`` as a stream, adding a ``delivery`` column with each row's source path.

    A delivery is a subfolder or a top-level file. It must be fully written before it is moved into the inbox.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .load(folder, file_format)
    )
    inbox_depth = urlsplit(Location(spark, folder).uri()).path.rstrip("/").count("/")
    # This is evaluated per row, so it avoids regexes and uses byte offsets instead of character offsets.
    file_path = F.col("_metadata.file_path")
    top_level_segments = F.when(file_path.contains("://"), inbox_depth + 4).otherwise(
        inbox_depth + 2
    )
    is_top_level = (
        F.call_function("substring_index", file_path, F.lit("/"), top_level_segments)
        == file_path
    )
    parent_byte_length = (
        F.octet_length(file_path)
        - F.octet_length(F.substring_index(file_path, "/", -1))
        - 1
    )
    parent_path = F.substring(file_path.cast("binary"), 1, parent_byte_length).cast(
        "string"
    )
    return stream.withColumn(
        "delivery", F.when(is_top_level, file_path).otherwise(parent_path)
    )


def replay(
    df: DataFrame,
    partition_columns: Sequence[str],
    job_factory: Callable[[DataFrame], StreamJob],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through the job built by ``job_factory`` in batches, restarting the job for each batch.

    Rows with the same values in ``partition_columns`` go into the same batch; arrival order is otherwise
    arbitrary. Only the job's checkpoint and tables persist between batches.
    """
    spark = df.sparkSession
    scratch_folder = create_scratch_folder(spark, "replay")
    staging = scratch_folder / "waiting"
    inbox = scratch_folder / "inbox"
    bucket = F.pmod(F.xxhash64(*partition_columns), F.lit(num_batches))

    inbox.make_folder()
    # Scan once per batch so that rows are pipelined. A partitioned write would sort each task's entire input.
    for batch_index in range(num_batches):
        batch_name = f"increment-{batch_index}"
        batch_df = df.filter(bucket == batch_index)
        if not batch_df.isEmpty():
            batch_df.write.parquet((staging / batch_name).path)
            (staging / batch_name).move_to(inbox / batch_name)
            job_factory(read_inbox(spark, inbox.path, df.schema)).drain()
