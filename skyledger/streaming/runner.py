"""Helpers for attaching a sink to a stream and running the streaming query."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.settings import STATE_PARTITIONS
from skyledger.storage.scratch import scratch_scope, stage

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. Each run resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="10 minutes"``.

        Adaptive query execution (AQE) cannot repartition state, so the state partition count is a separate setting.
        State never expires, so it is kept on disk in RocksDB unless the session configures another provider.
        """
        conf = self.spark.conf
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        # A query copies the session config when it starts, so the overrides can be reverted right afterwards.
        with _start_lock:
            overrides = {
                key: conf.get(key, None) or value for key, value in defaults.items()
            }
            overrides["spark.sql.shuffle.partitions"] = str(
                STATE_PARTITIONS.of(self.spark)
            )
            original_conf = {key: conf.get(key, None) for key in overrides}
            try:
                for key, value in overrides.items():
                    conf.set(key, value)
                return self.writer.trigger(**trigger).start()
            finally:
                for key, value in original_conf.items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def create_foreach_batch_job(
    stream: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> StreamJob:
    """Create a job that passes each micro-batch and its ID to ``batch_handler``, which must be idempotent.

    The batch is staged first, so it is computed only once and is read back in the stream's
    parent session, where AQE is not disabled.
    """
    spark = stream.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(stage(batch_df, reader=spark), batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    return StreamJob(spark, writer.foreachBatch(stage_and_process))
