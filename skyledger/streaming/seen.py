"""Track the attempts a stream has seen, so that duplicates are dropped however late they arrive.

This history never expires, so it is stored in a table instead of streaming state. A duplicate has the same
timestamp as the original, so each micro-batch reads only the day partitions it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema import ATTEMPT_KEY, INT, LONG, STRING, TIMESTAMP, build_schema
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse

_SEEN_ATTEMPTS_SCHEMA = build_schema(
    run_id=STRING,
    city_id=STRING,
    attempt=INT,
    received_at=TIMESTAMP,
    http_status=INT,
    increment=LONG,
)


def seen_attempts(warehouse: Warehouse, stream_name: str) -> Table:
    return warehouse.table(
        f"seen_attempts/{stream_name}",
        _SEEN_ATTEMPTS_SCHEMA,
        ATTEMPT_KEY,
        "received_at",
        "day",
    )


def record_attempts(seen_table: Table, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Record a micro-batch's attempts and return those first seen in it. A retry returns the same rows."""
    attempts = batch_df.select(
        *ATTEMPT_KEY, "received_at", "http_status"
    ).dropDuplicates(list(ATTEMPT_KEY))
    seen_table.insert_new(attempts.withColumn("increment", F.lit(batch_id)))
    return seen_table.read_periods_of(batch_df).filter(F.col("increment") == batch_id)
