"""Derive each run's status and message for the run log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.checks import (
    REAL_DATES,
    STANDARD_CHECKS,
    Check,
    blocked_by,
    blocked_reason,
)
from skyledger.operators.keyed import top_n_per_key

MAX_MESSAGE_LENGTH = 500
# A failure and its separator take at least 20 characters, so any further failures would be truncated anyway.
_MAX_FAILURES_PER_MESSAGE = MAX_MESSAGE_LENGTH // 20 + 1


def summarize_source_failures(responses_df: DataFrame) -> DataFrame:
    """Count the requested (``expected_cities``) and failed cities per run, and list ``failures`` in entry order."""
    counts_df = responses_df.groupBy("run_id").agg(
        F.count("*").alias("expected_cities"), F.count("failure").alias("failed_cities")
    )
    failed_df = responses_df.filter("failure IS NOT NULL").select(
        "run_id", "entry_no", "failure"
    )
    sorted_failures = F.sort_array(F.collect_list(F.struct("entry_no", "failure")))[
        "failure"
    ]
    first_failures_df = top_n_per_key(
        failed_df, ["run_id"], ["entry_no"], _MAX_FAILURES_PER_MESSAGE
    )
    messages_df = first_failures_df.groupBy("run_id").agg(
        F.array_join(sorted_failures, "; ").alias("failures")
    )
    # Both sides are already partitioned by run, so a sort-merge join needs no extra shuffle.
    return counts_df.join(messages_df.hint("merge"), "run_id", "left")


def with_run_outcomes(
    runs_df: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Add the run log columns, ``failed_cities`` and ``blocked_by`` to each run.

    ``runs_df`` holds each run's date window, its ``summarize_source_failures`` columns, and its profile for
    ``checks`` and ``REAL_DATES``. A run succeeds even if some cities failed; a rejected run's message contains
    only the rejection reason.
    """
    has_valid_window = F.col("window_error").isNull()
    rejection_reason = F.coalesce(
        "window_error", blocked_reason(checks), blocked_reason([REAL_DATES])
    )
    evaluated_df = runs_df.withColumns(
        {
            "refusal": rejection_reason,
            "blocked_by": F.when(has_valid_window, blocked_by(checks)),
        }
    )
    is_loaded = F.col("refusal").isNull()
    return evaluated_df.withColumns(
        {
            "target_start": F.col("start_date"),
            "target_end": F.col("end_date"),
            "status": F.when(is_loaded, "succeeded").otherwise("failed"),
            "rows_loaded": F.when(is_loaded, F.col("row_count")).otherwise(0),
            "failed_cities": F.coalesce("failed_cities", F.lit(0)),
            "quality_passed": F.when(has_valid_window, F.col("blocked_by").isNull()),
            "message": F.substring(
                F.coalesce("refusal", "failures", F.lit("ok")), 1, MAX_MESSAGE_LENGTH
            ),
        }
    )
