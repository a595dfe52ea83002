"""Tuning of expensive steps based on input size, without changing the caller's session configuration."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from skyledger.settings import TASK_INPUT_BYTES
from skyledger.storage.scratch import stage

MAX_INPUT_SPLITS = 1 << 16
# A write task falls back to sorting only for output partitions beyond this limit.
MAX_OPEN_FILES = 64

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Spark reports a size near the maximum BIGINT for sources without statistics.
_UNKNOWN_BYTES = 1 << 60


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` from plan statistics, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_num_splits(rows: DataFrame) -> int:
    """Estimate how many input splits of at most ``TASK_INPUT_BYTES`` are needed to read the sources of ``rows``."""
    return min(
        max(
            math.ceil(
                estimate_input_bytes(rows) / TASK_INPUT_BYTES.of(rows.sparkSession)
            ),
            1,
        ),
        MAX_INPUT_SPLITS,
    )


def _clone_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(name) != value and session.conf.isModifiable(name):
            session.conf.set(name, str(value))
    return session


@contextmanager
def _transfer_to_session(session: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    spark = rows.sparkSession
    view_name = f"skyledger_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_settings(
    rows: DataFrame, overrides: Mapping[str, object]
) -> AbstractContextManager[DataFrame]:
    """Yield ``rows`` in a cloned session with config ``overrides``, so that concurrent steps are unaffected."""
    return _transfer_to_session(_clone_session(rows.sparkSession, overrides), rows)


def read_in_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn``, limiting each task's input to about ``TASK_INPUT_BYTES``.

    Map-side aggregation holds one entry per group in each task. File splits are determined by the session that
    opened the files, so ``with_settings`` cannot change them afterwards. A Parquet row group is never split.
    """
    df = read_fn(spark)
    num_splits = estimate_num_splits(df)
    if num_splits <= int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    with _transfer_to_session(
        spark, read_fn(_clone_session(spark, {_MIN_SCAN_PARTITIONS_CONF: num_splits}))
    ) as split_df:
        return split_df


def _estimate_shuffle_partitions(rows: DataFrame) -> int | None:
    """Return the larger of the input split count and the session's partition count, or ``None`` for a single split."""
    conf = rows.sparkSession.conf
    num_splits = 1 if rows.isStreaming else estimate_num_splits(rows)
    return (
        None
        if num_splits == 1
        else max(
            num_splits,
            int(
                conf.get(_INITIAL_PARTITIONS_CONF, None)
                or conf.get(_SHUFFLE_PARTITIONS_CONF)
            ),
        )
    )


def in_shares(agg_df: DataFrame) -> DataFrame:
    """Compute a high-cardinality aggregation while keeping the number of groups per task bounded.

    Shuffle partitions scale with input size, and AQE coalesces only very small ones, since a group takes about
    ten times its shuffled size in a hash table. If the input fits in one task, ``agg_df`` is returned unchanged.
    """
    spark = agg_df.sparkSession
    num_partitions = _estimate_shuffle_partitions(agg_df)
    if num_partitions is None:
        return agg_df
    advisory_bytes = math.ceil(TASK_INPUT_BYTES.of(spark) / 4)
    overrides = {
        _SHUFFLE_PARTITIONS_CONF: num_partitions,
        _INITIAL_PARTITIONS_CONF: num_partitions,
        _ADVISORY_PARTITION_SIZE_CONF: advisory_bytes,
    }
    with with_settings(agg_df, overrides) as tuned_df:
        return stage(tuned_df, reader=spark)


def join_with_sized_partitions(
    rows: DataFrame, agg_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``agg_df`` on ``join_keys`` with a sort-merge join.

    The join uses as many partitions as the aggregation. Both sides compress so well that AQE would otherwise
    coalesce too aggressively, leaving each task more rows to sort as the input grows.
    """
    right_df, num_partitions = in_shares(agg_df), _estimate_shuffle_partitions(agg_df)
    if num_partitions is not None:
        rows, right_df = (
            side.repartition(num_partitions, *join_keys) for side in (rows, right_df)
        )
    return rows.join(right_df.hint("merge"), list(join_keys), "left")


def with_concurrent_writers(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Yield ``rows`` for a partitioned write. Large inputs use one open file per partition instead of a sort."""
    if estimate_num_splits(rows) == 1:
        return nullcontext(rows)
    return with_settings(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    )
