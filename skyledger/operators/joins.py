"""Join strategies for data that is skewed on the join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.operators.keyed import union_by_name
from skyledger.settings import HOT_KEY_ROWS
from skyledger.storage.scratch import stage, staged_bytes

MAX_HOT_KEYS = 20_000
KEY_BUCKETS = 1 << 15
SALTS = 64
# Maximum number of 64-bit blocks in a Bloom filter. The false positive rate is about 4% with four million keys.
FILTER_BLOCKS = 1 << 19


def _estimate_decoded_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's row format: one 8-byte word plus any variable-length content."""
    if isinstance(kind, StructType):
        variable_length_fields = [
            field
            for field in kind
            if field.dataType.typeName() in ("string", "binary", "array", "struct")
        ]
        return sum(
            (
                _estimate_decoded_bytes(value[field.name], field.dataType)
                for field in variable_length_fields
            ),
            F.lit(8 + 8 * len(kind)),
        )
    if isinstance(kind, ArrayType):
        element_sizes = F.transform(
            value, lambda element: _estimate_decoded_bytes(element, kind.elementType)
        )
        content_bytes = F.aggregate(
            element_sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
        )
        return 8 + F.zeroifnull(content_bytes)
    return (
        8 + F.zeroifnull(F.octet_length(value))
        if isinstance(kind, (StringType, BinaryType))
        else F.lit(8)
    )


def _fits_broadcast(staged_df: DataFrame) -> bool:
    """Whether a staged table is within the session's ``spark.sql.autoBroadcastJoinThreshold`` once decoded.

    Spark itself would go by the size of the files, which can be a hundredth of that.
    """
    threshold = (
        staged_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if staged_bytes(staged_df) > threshold:
        return False
    decoded_bytes = F.sum(_estimate_decoded_bytes(F.struct("*"), staged_df.schema))
    return (staged_df.coalesce(1).agg(decoded_bytes).first()[0] or 0) <= threshold


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` into ``spark.sql.shuffle.partitions`` partitions, for a compute-intensive step.

    The explicit count stops AQE from coalescing them by size. A join or grouping on the same key reuses this shuffle.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with a broadcast hint, or ``None`` if there are none.

    A hot key holds more than ``1 / MAX_HOT_KEYS`` of all rows, so there are fewer than ``MAX_HOT_KEYS`` of them. Rows
    are first counted in a fixed number of hash buckets, then by key only in buckets large enough to hold a hot key.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))
    bucket_ids, bucket_counts = (
        column.to_numpy() for column in df.groupBy(bucket).count().toArrow().columns
    )
    threshold = max(
        int(bucket_counts.sum()) // MAX_HOT_KEYS, HOT_KEY_ROWS.of(df.sparkSession)
    )
    candidate_buckets = bucket_ids[bucket_counts > threshold].tolist()
    if not candidate_buckets:
        return None
    key_counts_df = (
        df.filter(bucket.isin(candidate_buckets))
        .groupBy(*key)
        .agg(F.count("*").alias("key_rows"))
    )
    hot_keys_df = stage(
        key_counts_df.filter(F.col("key_rows") > threshold).select(*key)
    )
    return None if hot_keys_df.isEmpty() else F.broadcast(hot_keys_df)


def _join_hot_keys(
    left_df: DataFrame, right_df: DataFrame, hot_keys_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the hot-key rows of ``left_df`` without shuffling them, by broadcasting only their matches in ``right_df``.

    If the matches are too large to broadcast, salt the left side and replicate the matches for every salt value.
    """
    key = hot_keys_df.columns
    hot_left_df = left_df.join(hot_keys_df, key, "left_semi")
    hot_right_df = stage(right_df.join(hot_keys_df, key, "left_semi"))
    if _fits_broadcast(hot_right_df):
        return hot_left_df.join(F.broadcast(hot_right_df), key, how)
    salted_df = hot_left_df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), "*"), F.lit(SALTS))
    )
    replicated_df = hot_right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and rows whose key is not.

    Key matching is null-safe. Only a Bloom filter of bounded size is broadcast, so the first result can contain
    false positives and still needs an exact join.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key)
    )
    block_index = F.expr(f"pmod(_digest >> 18, {FILTER_BLOCKS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_digest >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = (
        lookup_df.select(key_hash.alias("_digest"))
        .groupBy(block_index.alias("_slot"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.withColumn("_digest", key_hash).join(
        F.broadcast(stage(bloom_filter_df)), block_index == F.col("_slot"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probed_df.filter(condition).drop("_digest", "_slot", "_bits")
        for condition in (might_match, ~might_match)
    )


class LookupTable:
    """A table with one row per key, for joining to data that may be heavily skewed on that key.

    The table is staged and sized once, and broadcast if it is within the session's broadcast threshold. Otherwise,
    hot keys are joined separately and only the remaining rows are shuffled by key.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self.key = list(key)
        self.table = stage(lookup_df)
        self._fits = _fits_broadcast(self.table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``df`` as the left side; ``how`` is inner, left, left_semi or left_anti."""
        if self._fits:
            return df.join(F.broadcast(self.table), self.key, how)
        hot_keys_df = find_hot_keys(df, self.key)
        lookup_df = self.table.hint("merge")
        if hot_keys_df is None:
            return df.join(lookup_df, self.key, how)
        non_hot_joined_df = df.join(hot_keys_df, self.key, "left_anti").join(
            lookup_df, self.key, how
        )
        return _join_hot_keys(df, self.table, hot_keys_df, how).unionByName(
            non_hot_joined_df
        )

    def join_few(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``join``, for when few rows match. Most unmatched rows skip the shuffle, even with a large table."""
        if self._fits:
            return self.join(df, how)
        candidates_df, unmatched_df = split_by_bloom_filter(df, self.table, self.key)
        joined_df = self.join(stage(candidates_df), how)
        return (
            union_by_name([joined_df, unmatched_df])
            if how in ("left", "left_anti")
            else joined_df
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` with one row per key; see ``LookupTable``."""
    return LookupTable(lookup_df, key).join(df, how)


def skew_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both have duplicate and hot keys. ``right_df`` should be the smaller."""
    key, right_df = list(key), stage(right_df)
    if _fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), key)
    hot_key_joins = []
    for _ in range(2):
        if (hot_keys_df := find_hot_keys(left_df, key)) is not None:
            hot_key_joins.append(_join_hot_keys(left_df, right_df, hot_keys_df))
            left_df = left_df.join(hot_keys_df, key, "left_anti")
            right_df = right_df.join(hot_keys_df, key, "left_anti")
        left_df, right_df = right_df, left_df
    return union_by_name([left_df.join(right_df.hint("merge"), key), *hot_key_joins])
