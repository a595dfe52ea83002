"""Feature preprocessing for the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import has_multiple_values


def standardise_features(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return an array of ``feature_cols``, each scaled to mean 0 and variance 1 over ``df``.

    Nulls and all values of a constant column become 0.
    """
    stats_df = df.agg(
        *(
            F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in feature_cols
        )
    )
    scaled_cols = (
        F.zeroifnull(F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev)))
        for name, (mean, stddev) in zip(feature_cols, stats_df.first())
    )
    return F.array(*scaled_cols)
