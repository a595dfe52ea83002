"""Data quality checks, evaluated for any number of batches at once.

A check defines a count over a batch and a pass condition on that count. ``profile_batches`` computes the counts
using only aggregations, so batches can be any size. ``results`` and ``verdicts`` evaluate the conditions.

To add a custom rule, append it to the list of checks::

    not_calm = row_check("not_calm", "windspeed_10m_max = 0", "rows without wind", blocking=False)
    checks = (*STANDARD_CHECKS, not_calm)
    results(profile_batches(df, ["landing_id"], checks), ["landing_id"], checks)
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import strict_date_sql, format_utc
from skyledger.functions.text import concat_matching_names
from skyledger.operators.keyed import DATE_BLOCK_COLUMNS, with_date_blocks
from skyledger.schema import KEY, MEASURES, TEMP_MAX, TEMP_MIN, Measure
from skyledger.storage.sizing import in_shares, join_with_sized_partitions

# Maximum null rate of a measure within a batch before a warning is raised.
NULL_TOLERANCE = 0.10


@dataclass(frozen=True)
class Check:
    """A data quality assertion on a batch. If a blocking check fails, the whole batch is rejected.

    It counts the rows matching the SQL predicate ``count_rows``, or the distinct values of the columns
    ``count_distinct``. ``passed``, ``failing_rows``, ``detail`` and ``applies`` are SQL expressions over that
    count (a column named after the check) and the batch's ``row_count`` and ``expected_cities``.
    """

    name: str
    blocking: bool
    passed: str
    failing_rows: str
    detail: str
    applies: str = "row_count > 0"
    count_rows: str | None = None
    count_distinct: tuple[str, ...] = ()

    def failed(self) -> Column:
        return F.expr(f"({self.applies}) AND NOT ({self.passed})")


def _format_string_sql(template: str, *values: str) -> str:
    escaped = template.replace("\\", "\\\\").replace("'", "\\'")
    return f"format_string('{escaped}', {', '.join(values)})"


def row_check(
    name: str,
    violation_sql: str,
    description: str,
    blocking: bool = True,
    preface: str = "",
) -> Check:
    """Build a check that fails if any row matches ``violation_sql``, with detail '<preface><count> <description>'."""
    template = "%d ".join(part.replace("%", "%%") for part in (preface, description))
    return Check(
        name,
        blocking,
        f"{name} = 0",
        name,
        _format_string_sql(template, name),
        count_rows=violation_sql,
    )


def range_check(measure: Measure) -> Check:
    """Build an inclusive range check to catch unit changes and broken sensors. Nulls pass; NaN fails."""
    name = measure.name
    low = float(measure.low)
    high = float(measure.high)
    # Test for NaN explicitly: Parquet statistics exclude it, so a pushed-down range filter could skip its file.
    violation_sql = f"isnan({name}) OR {name} NOT BETWEEN {low}D AND {high}D"
    return row_check(
        f"range_{name}",
        violation_sql,
        "rows outside",
        preface=f"expected {low} to {high}; ",
    )


def null_check(measure: Measure, tolerance: float = NULL_TOLERANCE) -> Check:
    """Build a check that warns of a null rate above ``tolerance``. It is non-blocking, as some stations have gaps."""
    name = f"nulls_{measure.name}"
    null_rate = f"try_divide({name}, row_count)"
    # format_number rounds half to even, unlike format_string.
    detail = _format_string_sql(
        f"%d nulls (%s%%), tolerance {tolerance:.0%}%",
        name,
        f"format_number({null_rate} * 100, 1)",
    )
    return Check(
        name,
        False,
        f"{null_rate} <= {tolerance}D",
        name,
        detail,
        count_rows=f"{measure.name} IS NULL",
    )


NOT_EMPTY = Check(
    name="not_empty",
    blocking=True,
    passed="row_count > 0",
    failing_rows="0",
    detail=_format_string_sql("%d rows received", "row_count"),
    applies="true",
)
UNIQUE_KEY = Check(
    name="unique_city_date",
    blocking=True,
    passed="row_count = unique_city_date",
    failing_rows="row_count - unique_city_date",
    detail=_format_string_sql(
        "%d duplicate (city_id, observed_date) pairs", "row_count - unique_city_date"
    ),
    count_distinct=KEY,
)
MAX_NOT_BELOW_MIN = row_check(
    "max_not_below_min",
    f"{TEMP_MAX.name} < {TEMP_MIN.name} AND NOT isnan({TEMP_MIN.name})",
    "rows where max temperature is below min",
)
ALL_CITIES_PRESENT = Check(
    name="completeness_cities",
    blocking=False,
    passed="completeness_cities = expected_cities",
    failing_rows="greatest(expected_cities - completeness_cities, 0)",
    detail=_format_string_sql(
        "%d of %d cities present", "completeness_cities", "expected_cities"
    ),
    applies="row_count > 0 AND expected_cities IS NOT NULL",
    count_distinct=("city_id",),
)
REAL_DATES = row_check(
    "real_dates",
    f"{strict_date_sql('observed_date')} IS NULL",
    "rows without a real date",
)


def standard_checks(measures: Sequence[Measure]) -> tuple[Check, ...]:
    """Return the quality report's checks in report order (14 checks for the five standard measures)."""
    measure_checks = *map(range_check, measures), *map(null_check, measures)
    return NOT_EMPTY, UNIQUE_KEY, *measure_checks, MAX_NOT_BELOW_MIN, ALL_CITIES_PRESENT


def load_gate_checks(measures: Sequence[Measure]) -> tuple[Check, ...]:
    """Return the checks that a non-empty batch must pass to be loaded into the fact table."""
    return UNIQUE_KEY, *map(range_check, measures), MAX_NOT_BELOW_MIN, REAL_DATES


STANDARD_CHECKS = standard_checks(MEASURES)
LOAD_GATE = load_gate_checks(MEASURES)
RANGE_CHECKS = tuple(map(range_check, MEASURES))
NULL_CHECKS = tuple(map(null_check, MEASURES))
# Row-level checks on measure values.
VALUE_CHECKS = (*RANGE_CHECKS, MAX_NOT_BELOW_MIN)
# Constraints on the fact table's primary key, which every batch must satisfy.
KEY_CONSTRAINTS = (UNIQUE_KEY, REAL_DATES)


def matches_any_check(checks: Sequence[Check]) -> Column:
    """Return whether a row matches the ``count_rows`` predicate of any of ``checks``; never null."""
    return F.expr(
        f"({' OR '.join(f'({check.count_rows})' for check in checks)}) IS TRUE"
    )


def profile_batches(
    df: DataFrame,
    batch_cols: Sequence[str],
    checks: Sequence[Check] = STANDARD_CHECKS,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Return one row of counts per batch, grouping by ``batch_cols`` (a single batch if it is empty).

    ``batches`` lists the batches to report on, including empty ones. Its other columns are passed through and
    may include ``expected_cities``. The input is scanned once and aggregated by key, by city and by batch.
    Each city's dates are counted using bitmasks, so a task holds one entry for up to 64 keys. Large inputs are
    aggregated eagerly, with a task count that scales with their size.
    """
    agg_exprs = {"row_count": "count(*)"} | {
        c.name: f"count_if({c.count_rows})" for c in checks if c.count_rows
    }
    grain_cols = sorted({name for check in checks for name in check.count_distinct})
    rollup_cols = {
        name
        for check in checks
        if sorted(check.count_distinct) != grain_cols
        for name in check.count_distinct
    }
    if grain_cols:
        group_cols = list(dict.fromkeys([*batch_cols, *grain_cols]))
        distinct_count = F.lit(1)
        if "observed_date" in set(grain_cols) - rollup_cols - set(batch_cols):
            group_cols.remove("observed_date")
            df = with_date_blocks(df)
            group_cols = [*group_cols, *DATE_BLOCK_COLUMNS]
            distinct_count = F.bit_count(F.bit_or("_day_bit"))
        partial_aggs = (F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        df = df.groupBy(*group_cols).agg(
            *partial_aggs, distinct_count.alias("_distinct")
        )
        agg_exprs = {name: f"sum({name})" for name in agg_exprs}
    for check in (check for check in checks if check.count_distinct):
        distinct_cols = sorted(check.count_distinct)
        agg_exprs[check.name] = (
            "sum(_distinct)"
            if distinct_cols == grain_cols
            else f"count(DISTINCT struct({', '.join(distinct_cols)}))"
        )
    count_cols = list(agg_exprs)
    counts_df = df.groupBy(*batch_cols).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    counts_df = (
        in_shares(counts_df)
        if batches is None
        else join_with_sized_partitions(batches, counts_df, batch_cols)
    )
    if "expected_cities" not in counts_df.columns:
        counts_df = counts_df.withColumn("expected_cities", F.lit(None).cast("long"))
    return counts_df.fillna(0, count_cols)


def _build_check_results(checks: Sequence[Check]) -> Column:
    result_exprs = (f"""if({check.applies},
               struct({ordinal} AS ordinal, '{check.name}' AS name, {check.passed} AS passed,
                      {check.blocking} AS blocking, {check.detail} AS detail,
                      bigint({check.failing_rows}) AS failing_rows),
               NULL)""" for ordinal, check in enumerate(checks, start=1))
    return F.expr(f"array_compact(array({', '.join(result_exprs)}))")


def results(
    counts_df: DataFrame,
    keep_cols: Sequence[str],
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Return one row per profiled batch and applicable check: ``keep_cols`` followed by the check result."""
    return counts_df.select(*keep_cols, F.inline(_build_check_results(checks)))


def blocked_by(checks: Sequence[Check] = STANDARD_CHECKS) -> Column:
    """Return the names of the blocking checks that a profiled batch fails, or null if it can be loaded."""
    return concat_matching_names(
        {check.name: check.failed() for check in checks if check.blocking}
    )


def blocked_reason(checks: Sequence[Check] = STANDARD_CHECKS) -> Column:
    return F.concat(F.lit("blocked by "), blocked_by(checks))


def verdicts(
    counts_df: DataFrame,
    keep_cols: Sequence[str],
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Return each profiled batch's pass/fail status, the reason it was blocked, and any warnings."""
    return counts_df.select(
        *keep_cols,
        "row_count",
        blocked_by(checks).isNull().alias("passed"),
        blocked_reason(checks).alias("blocked_reason"),
        concat_matching_names(
            {check.name: check.failed() for check in checks if not check.blocking}
        ).alias("warnings"),
    )


def build_quality_reports(
    counts_df: DataFrame,
    keep_cols: Sequence[str],
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Build one nested quality report row per profiled batch, timestamped with the batch's ``started_at``."""
    return counts_df.select(
        *keep_cols,
        format_utc("started_at", "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("checked_at"),
        "row_count",
        blocked_by(checks).isNull().alias("passed"),
        F.transform(
            _build_check_results(checks), lambda result: result.dropFields("ordinal")
        ).alias("results"),
    )
