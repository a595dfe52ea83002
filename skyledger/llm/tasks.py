"""Helpers for running text operators on executors and materializing their results."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import SLICE_BYTES, iter_text_slices
from skyledger.operators.keyed import union_by_name
from skyledger.session import register_pickle_by_value
from skyledger.storage.scratch import stage

MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchIterator = Iterator[pa.RecordBatch]


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even on workers where this library is not installed."""

    def __init__(self, value: object):
        register_pickle_by_value()
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole, non-null texts, about ``max_bytes`` per batch."""
    register_pickle_by_value()

    @F.arrow_udf(return_type)
    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch, max_bytes))

    return apply_to_batches(text)


def map_partitions(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def sum_over_partitions(
    df: DataFrame, func: Callable[[BatchIterator], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the arrays that ``func`` returns for each partition on the executors, and collect only the total."""

    def emit_nonzero_entries(batches: BatchIterator) -> BatchIterator:
        values = func(batches).ravel()
        index = np.flatnonzero(values)
        yield pa.record_batch(
            {"index": index, "value": values[index].astype(np.float64)}
        )

    sums = (
        map_partitions(df, emit_nonzero_entries, "index long, value double")
        .groupBy("index")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``stage`` and free its shuffle files immediately, not at a later garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` may be in ``ids`` and definite non-matches.

    Each id sets three bits in one 64-bit block, so at most ``blocks`` rows are broadcast regardless of the id count.
    """
    hash_expr = "xxhash64(string(doc_id))"
    block = F.expr(f"pmod({hash_expr} >> 18, {blocks})").alias("block")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = stage(ids.groupBy(block).agg(F.bit_or(bitmask).alias("set_bits")))
    probed = docs.select("*", block).join(F.broadcast(bloom_filter), "block", "left")
    might_match = F.col("doc_id").isNotNull() & F.col("set_bits").bitwiseAND(
        bitmask
    ).eqNullSafe(bitmask)
    return probed.filter(might_match).select(docs.columns), probed.filter(
        ~might_match
    ).select(docs.columns)


def mark_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``trusted`` flag. Null ids are never trusted; duplicate ids count once.

    Triggers a count of ``trusted_ids``. Up to ``max_broadcast_ids`` ids are broadcast, so no text is shuffled. Above
    that, a Bloom filter with that many rows is broadcast and only the texts that pass it are shuffled for the join.
    At ten times the limit, this shuffles the trusted texts and about 6% of the rest.
    """
    docs = docs.select("doc_id", "text")
    ids = trusted_ids.select(
        F.col("doc_id").try_cast(docs.schema[0].dataType)
    ).distinct()
    trusted_lookup = ids.withColumn("trusted", F.lit(True))
    if trusted_ids.count() <= max_broadcast_ids:
        flagged = docs.join(F.broadcast(trusted_lookup), "doc_id", "left")
    else:
        candidates, unmatched = _split_by_bloom_filter(docs, ids, max_broadcast_ids)
        flagged = union_by_name(
            [candidates.join(trusted_lookup.hint("merge"), "doc_id", "left"), unmatched]
        )
    return flagged.fillna({"trusted": False})
