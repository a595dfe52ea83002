"""Quality gate that accepts or rejects whole batches and reports the failing rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import concat_matching_names
from skyledger.operators.checks import (
    LOAD_GATE,
    UNIQUE_KEY,
    VALUE_CHECKS,
    Check,
    matches_any_check,
    profile_batches,
    verdicts,
)
from skyledger.operators.joins import LookupTable, join_lookup, split_by_bloom_filter
from skyledger.operators.keyed import (
    DATE_BLOCK_COLUMNS,
    union_by_name,
    with_date_blocks,
)
from skyledger.schema import KEY, MEASURE_NAMES
from skyledger.storage.scratch import stage


class GateResult(NamedTuple):
    """One verdict per batch, and the rows of the accepted batches with ``observed_date`` cast to a date."""

    verdicts: DataFrame
    accepted: DataFrame


def find_rejected_batches(
    df: DataFrame, batch_cols: Sequence[str], checks: Sequence[Check] = LOAD_GATE
) -> DataFrame:
    """Return the ``batch_cols`` of the batches that fail a blocking check."""
    return (
        verdicts(profile_batches(df, batch_cols, checks), batch_cols, checks)
        .filter("NOT passed")
        .select(*batch_cols)
    )


def exclude_rejected_batches(df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the rejected batches. The remaining rows passed the key constraints, so their dates only need a cast."""
    accepted_df = join_lookup(df, rejected_df, rejected_df.columns, "left_anti")
    return accepted_df.withColumn(
        "observed_date", F.col("observed_date").try_cast("date")
    )


def apply_quality_gate(
    df: DataFrame, batch_cols: Sequence[str], checks: Sequence[Check] = LOAD_GATE
) -> GateResult:
    """Validate every batch of ``df`` eagerly, so that all verdicts are final before anything is written."""
    verdicts_df = stage(
        verdicts(profile_batches(df, batch_cols, checks), batch_cols, checks)
    )
    return GateResult(
        verdicts_df,
        exclude_rejected_batches(
            df, verdicts_df.filter("NOT passed").select(*batch_cols)
        ),
    )


def _count_keys_per_block(df: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Count the rows (``copies``) and distinct keys (``keys``) per batch, city and date block."""
    grouped = with_date_blocks(df).groupBy(*batch_cols, "city_id", *DATE_BLOCK_COLUMNS)
    return grouped.agg(
        F.count("*").alias("copies"), F.bit_count(F.bit_or("_day_bit")).alias("keys")
    )


def _find_duplicate_keys(
    df: DataFrame, batch_cols: Sequence[str], blocks: DataFrame
) -> DataFrame:
    """Return the keys that are duplicated within a batch, with their row count as ``copies``.

    The search is limited to the batches and cities for which ``blocks`` has more rows than distinct keys.
    """
    candidates_df, _ = split_by_bloom_filter(
        df, blocks.filter("copies > keys"), [*batch_cols, "city_id"]
    )
    return (
        candidates_df.groupBy(*batch_cols, *KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def failing_rows(df: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Return the rows that fail a blocking check, with ``failed_checks``. Every row with a duplicate key fails."""
    # Join on a struct so that null dates compare equal, as the uniqueness check requires.
    batch_key = F.struct(*batch_cols, *KEY).alias("batch_key")
    duplicates_df = _find_duplicate_keys(
        df, batch_cols, _count_keys_per_block(df, batch_cols)
    ).select(batch_key, "copies")
    is_duplicate = F.col("copies").isNotNull()
    violations = {UNIQUE_KEY.name: is_duplicate} | {
        check.name: F.expr(check.count_rows) for check in VALUE_CHECKS
    }
    return (
        LookupTable(duplicates_df, ["batch_key"])
        .join_few(df.select("*", batch_key), "left")
        .filter(is_duplicate | matches_any_check(VALUE_CHECKS))
        .select(
            *batch_cols,
            *KEY,
            *MEASURE_NAMES,
            concat_matching_names(violations).alias("failed_checks")
        )
    )


def find_key_violations(df: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Return the batches that violate the fact table's key constraints, with a count per violation type."""
    blocks = stage(_count_keys_per_block(df, batch_cols))
    duplicates_df = with_date_blocks(
        _find_duplicate_keys(df, batch_cols, blocks)
    ).select(*batch_cols, *DATE_BLOCK_COLUMNS, F.lit(True).alias("repeats"))
    row_count = F.col("copies")
    is_valid_date = F.col("_block_start").isNotNull()
    is_null_date = ~is_valid_date & F.col("_odd_date").isNull()
    return (
        union_by_name([blocks, duplicates_df])
        .groupBy(*batch_cols)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(is_null_date, row_count).otherwise(0)).alias("null_dates"),
            F.sum(F.when(~is_null_date & ~is_valid_date, row_count).otherwise(0)).alias(
                "bad_dates"
            ),
            F.count_if(is_valid_date & F.col("repeats")).alias("repeated_keys"),
            F.sum(F.when(is_valid_date, row_count - F.col("keys")).otherwise(0)).alias(
                "surplus_rows"
            ),
        )
        .filter("null_dates + bad_dates + repeated_keys > 0")
    )
