"""Strict date parsing, and UTC calendar arithmetic that ignores the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
BLOCK_DAYS = 64


def strict_date_sql(sql_expr: str) -> str:
    """Return SQL that parses ``sql_expr`` as a date in exactly yyyy-MM-dd format, or yields null.

    A plain cast is not enough: it also accepts '2025-07', padding and a trailing time.
    """
    pattern = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
    return (
        f"CASE WHEN {sql_expr} RLIKE r'{pattern}' THEN try_cast({sql_expr} AS DATE) END"
    )


def parse_strict_date(col_name: str) -> Column:
    """Parse a string column as a date in exactly yyyy-MM-dd format, returning null for anything else."""
    return F.expr(strict_date_sql(col_name))


def date_literal(day: date | None) -> Column:
    """Return a DATE literal for any date. ``lit`` fails before the year 1000, which a mistyped date can trigger."""
    return F.lit(day and day.isoformat()).cast("date")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def date_block_and_mask(day: Column | str = "observed_date") -> tuple[Column, Column]:
    """Return the start of the 64-day block containing the date, and a bitmask with only that date's bit set."""
    offset = F.pmod(F.unix_date(day), F.lit(BLOCK_DAYS))
    return F.date_sub(day, offset), F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format the timestamp in UTC with a ``date_format`` pattern, truncated to whole seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.date_format(
        epoch + F.make_dt_interval(secs=F.unix_seconds(timestamp)), pattern
    )
