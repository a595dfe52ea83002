"""Row numbers, running totals and lags over a global ordering, without moving all rows to one partition.

The rows are sorted into range partitions and staged, because range boundaries are sampled and differ between
executions. Each partition is then offset by the total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import percentile_rank
from skyledger.operators.joins import find_hot_keys, join_lookup
from skyledger.storage.scratch import stage

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_PARTITION_ROWS = 1 << 33
_CHUNK_ROWS = 4096


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, int]:
    """Sort ``df`` and return it together with the total weight of its rows.

    Adds ``_slice`` (partition ID), ``_place`` (row index in the partition) and ``_offset`` (total weight of the
    preceding partitions).
    """
    index_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % _PARTITION_ROWS,
    }
    sorted_df = stage(df.orderBy(*order_by).withColumns(index_cols))
    # Only one total per shuffle partition is collected to the driver.
    partition_totals = dict(sorted_df.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[_slice]")
    return sorted_df.withColumn("_offset", offset), sum(partition_totals.values())


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a ``position`` column: the consecutive, 1-based row number when ordered by ``order_by``."""
    position = F.col("_offset") + F.col("_place") + 1
    return _sort_with_partition_offsets(df, order_by, F.lit(1))[0].select(
        position.alias("position"), *df.columns
    )


def with_rows_before_and_total(
    groups_df: DataFrame, order_by: Sequence[Column | str], size_col: str = "count"
) -> tuple[DataFrame, int]:
    """Return the result of ``with_rows_before`` and the sum of ``size_col`` over all groups."""
    rows_before_in_partition = F.sum(size_col).over(
        Window.partitionBy("_slice").orderBy("_place")
    ) - F.col(size_col)
    sorted_df, total = _sort_with_partition_offsets(
        groups_df, order_by, F.col(size_col)
    )
    return (
        sorted_df.select(
            *groups_df.columns,
            (F.col("_offset") + rows_before_in_partition).alias("rows_before"),
        ),
        total,
    )


def with_rows_before(
    groups_df: DataFrame, order_by: Sequence[Column | str], size_col: str = "count"
) -> DataFrame:
    """Add ``rows_before``: the running total of ``size_col`` in ``order_by`` order, excluding the current group."""
    return with_rows_before_and_total(groups_df, order_by, size_col)[0]


def with_range_label(
    df: DataFrame, range_starts_df: DataFrame, max_ranges: int
) -> DataFrame:
    """Add the label of the range that each row falls into, using a binary search that does not shuffle ``df``.

    ``range_starts_df`` has at most ``max_ranges`` rows, one per range: its lower bound, in a column named as in
    ``df``, and its label. This list is sent to every task. No row may precede the first range.
    """
    value_col, label_col = range_starts_df.columns
    ranges = range_starts_df.agg(
        F.sort_array(F.collect_list(F.struct(value_col, label_col)))
    ).scalar()
    range_index = F.col("_range")
    df = df.withColumn("_range", F.lit(0))
    for bit in reversed(range((max_ranges - 1).bit_length())):
        probe_index = range_index + (1 << bit)
        df = df.withColumn(
            "_range",
            F.when(
                F.get(ranges, probe_index)[value_col] <= F.col(value_col), probe_index
            ).otherwise(range_index),
        )
    return df.withColumn(label_col, F.get(ranges, range_index)[label_col]).drop(
        "_range"
    )


def exact_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles of the non-null values per key from a histogram, at ranks ``ceil(n * percent / 100)``."""
    histogram_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*key, value_col).count()
    )
    histogram_df = with_rows_before(histogram_df, [*key, value_col])
    key_stats_df = histogram_df.groupBy(*key).agg(
        F.min("rows_before").alias("start"), F.sum("count").alias("n")
    )
    last_rank = F.col("rows_before") - F.col("start") + F.col("count")
    percentile_exprs = [
        F.min(
            F.when(last_rank >= percentile_rank(F.col("n"), percent), F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        join_lookup(histogram_df, key_stats_df, key)
        .groupBy(*key)
        .agg(*percentile_exprs)
    )


def with_previous_row(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row with the same key, or null for the key's first row.

    Each key is one window partition, except for hot keys, which are split into chunks.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in key))

    def with_lag(subset_df: DataFrame, *extra_partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*key, *extra_partition_cols).orderBy(*order_by)
        return subset_df.withColumn("previous", F.lag(row_struct).over(window))

    hot_keys_df = find_hot_keys(df, key)
    if hot_keys_df is None:
        return with_lag(df)

    # Copy the last row of each chunk into the next chunk, so that the lag works across chunk boundaries.
    own_chunk, next_row_chunk = (
        F.floor((F.col("position") + step) / _CHUNK_ROWS) for step in (0, 1)
    )
    numbered_df = with_position(
        df.join(hot_keys_df, list(key), "left_semi"), [*key, *order_by]
    )
    chunked_df = numbered_df.withColumn(
        "_chunk", F.explode(F.sequence(own_chunk, next_row_chunk))
    )
    hot_lagged_df = (
        with_lag(chunked_df, "_chunk")
        .filter(F.col("_chunk") == own_chunk)
        .drop("position", "_chunk")
    )
    return with_lag(df.join(hot_keys_df, list(key), "left_anti")).unionByName(
        hot_lagged_df
    )
