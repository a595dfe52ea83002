"""Column expressions shared by the text operators. All of them run in the JVM."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so the result is locale-independent and keeps its length."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column | str) -> Column:
    """Split on ASCII whitespace; null gives an empty array. A single-character delimiter avoids a regex split."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not share subexpressions across lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return ``values[start:end]``. Use for repeated slicing: inside a lambda, ``slice`` copies the whole array."""
    sliced = F.transform(F.sequence(start, end - 1), lambda i: F.get(values, i))
    return F.when(start < end, sliced).otherwise(F.array())


def total(values: Column, term: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of ``term`` over an array, as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + term(x))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of non-negative numbers. Hillis-Steele scan: O(n log n) instead of O(n²)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in 0..``length`` not covered by ``spans``, which must be sorted by ``start``.

    Overlapping or adjacent spans are merged. There is a gap before, between and after the merged spans; only the
    first and last gaps can be empty.
    """
    starts = F.concat(
        F.array(F.lit(0)),
        prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest),
    )
    ends = F.concat(F.transform(spans, lambda span: span["start"]), F.array(length))
    gaps = F.zip_with(
        starts, ends, lambda start, end: make_struct(start=start, end=end)
    )
    return F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` as columns, replacing existing columns with the same names.

    A generator unpacks the struct, so it is evaluated once regardless of downstream filters and projections.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    suffix = uuid.uuid4().int
    temp_names = {f"{name}_{suffix}": name for name in field_names}
    return (
        df.select("*", F.inline(F.array(struct_col)).alias(*temp_names))
        .drop(*field_names)
        .withColumnsRenamed(temp_names)
    )


def document_join_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return make_struct(doc_id=F.col("doc_id").cast("long"), digest=F.xxhash64("text"))


def unpack_row(df: DataFrame, struct_name: str) -> DataFrame:
    """Flatten the struct that shields the caller's columns from name collisions. Top-level columns take precedence."""
    result_cols = {name: F.col(name) for name in df.columns if name != struct_name}
    input_cols = [
        result_cols.pop(name.lower(), F.col(struct_name)[name].alias(name))
        for name in df.schema[struct_name].dataType.names
    ]
    return df.select(*input_cols, *result_cols.values())
