"""Expressions over the daily measures."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import MEASURES, TEMP_MAX, TEMP_MIN, Measure


def is_plausible(measure: Measure, col_name: str | None = None) -> Column:
    """Check whether the value is within the measure's range. Returns false for NaN and null for null."""
    return F.col(col_name or measure.name).between(measure.low, measure.high)


def plausible_or_null(measure: Measure) -> Column:
    """Return the measure's value if it is within range, otherwise null."""
    return F.when(is_plausible(measure), F.col(measure.name))


def has_any_value() -> Column:
    """Check whether at least one of the row's measures is not null."""
    return F.coalesce(*(measure.name for measure in MEASURES)).isNotNull()


def diurnal_range() -> Column:
    return F.col(TEMP_MAX.name) - F.col(TEMP_MIN.name)


def has_valid_extremes() -> Column:
    """Check that both temperature extremes are within range and the maximum is not below the minimum."""
    return is_plausible(TEMP_MAX) & is_plausible(TEMP_MIN) & (diurnal_range() >= 0)


def build_measure_structs(
    metrics_fn: Callable[[Measure], dict[str, Column]],
    measures: Iterable[Measure] = MEASURES,
) -> Column:
    """Build an array with one struct per measure: its name as ``measure``, then the columns from ``metrics_fn``.

    Aggregating into this array and inlining it afterwards shuffles each row once, not once per measure.
    """

    def build_struct(measure: Measure) -> Column:
        metric_cols = [
            metric.alias(name) for name, metric in metrics_fn(measure).items()
        ]
        return F.struct(F.lit(measure.name).alias("measure"), *metric_cols)

    return F.array(*map(build_struct, measures))
