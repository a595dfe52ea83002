"""Detect change points in each city's daily series using binary segmentation."""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import register_pickle_by_value


def _find_best_split(
    values: np.ndarray, min_length: int, min_shift: float
) -> int | None:
    """Return the split index that best separates the two means.

    Returns ``None`` if the series is too short to split or the means differ by less than ``min_shift``.
    """
    size = len(values)
    left_sizes = np.arange(min_length, size - min_length + 1)
    if not len(left_sizes):
        return None
    prefix_sums = np.cumsum(values)
    mean_shifts = np.abs(
        prefix_sums[left_sizes - 1] / left_sizes
        - (prefix_sums[-1] - prefix_sums[left_sizes - 1]) / (size - left_sizes)
    )
    best_index = np.argmax(
        np.round(mean_shifts * np.sqrt(left_sizes * (size - left_sizes) / size), 6)
    )
    return (
        int(left_sizes[best_index])
        if round(mean_shifts[best_index], 6) >= min_shift
        else None
    )


def _find_segments(values: np.ndarray, min_length: int, min_shift: float) -> list[dict]:
    """Return each segment's ``first`` and ``last`` index, and the ``shift`` in mean from the previous segment."""
    boundaries = [0, len(values)]
    pending_ranges = [(0, len(values))]
    while pending_ranges:
        start, stop = pending_ranges.pop()
        if split_offset := _find_best_split(values[start:stop], min_length, min_shift):
            boundaries.append(start + split_offset)
            pending_ranges += [
                (start, start + split_offset),
                (start + split_offset, stop),
            ]
    ranges = list(pairwise(sorted(boundaries)))
    shifts = [None, *np.diff([values[start:stop].mean() for start, stop in ranges])]
    return [
        {"first": start, "last": stop - 1, "shift": shift}
        for (start, stop), shift in zip(ranges, shifts)
    ]


def segment_series(
    series_df: DataFrame, min_length: int, min_shift: float
) -> DataFrame:
    """Split each city's ``value`` series at its change points, with each segment's mean ``shift`` from the previous.

    A series has at most one value per calendar day, so it fits in one row and segmentation needs only one shuffle.
    """
    register_pickle_by_value()

    @F.pandas_udf("array<struct<first: int, last: int, shift: double>>")
    def find_segments_udf(batch: pd.Series) -> pd.Series:
        return batch.map(lambda values: _find_segments(values, min_length, min_shift))

    def to_date_range(segment: Column) -> Column:
        return F.struct(
            F.col("series")[segment["first"]]["observed_date"].alias("start_date"),
            F.col("series")[segment["last"]]["observed_date"].alias("end_date"),
            (segment["last"] - segment["first"] + 1).cast("long").alias("days"),
            segment["shift"].alias("shift"),
        )

    return (
        series_df.groupBy("city_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("observed_date", "value"))).alias(
                "series"
            )
        )
        .withColumn("pieces", find_segments_udf("series.value"))
        .select("city_id", F.inline(F.transform("pieces", to_date_range)))
    )
