import json
import math
from pathlib import Path

import pytest

from skyledger.jobs.reports import write_quality_reports
from skyledger.operators.checks import (
    STANDARD_CHECKS,
    null_check,
    profile_batches,
    results,
    row_check,
    verdicts,
)
from skyledger.schema import PRECIPITATION
from skyledger.sources.tables import SCHEMAS
from tests.builders import HIGH, LOW, NOON, RAIN, make_df, landed, landed_row

GROUP_COLUMNS = ["landing_id"]


def days(num_days, null_rain_days=0):
    return [
        {"day": day, RAIN: None if day < null_rain_days else 0.0}
        for day in range(num_days)
    ]


# Case name -> (input rows, expected city count, failed blocking checks, warnings).
BATCH_CASES = {
    "two cities on one day": ([{}, {"city": "bb"}], 2, None, None),
    "no rows": ([], 2, "not_empty", None),
    "one key three times": ([{}, {}, {RAIN: 9.0}], None, "unique_city_date", None),
    "two null dates": ([{"observed_date": None}] * 2, None, "unique_city_date", None),
    "too hot": ([{HIGH: 60.1}], None, f"range_{HIGH}", None),
    "on the limits": ([{HIGH: 60.0, LOW: -70.0, RAIN: -0.0}], None, None, None),
    "negative rain": ([{RAIN: -0.1}], None, f"range_{RAIN}", None),
    "not a number": ([{LOW: math.nan}], None, f"range_{LOW}", None),
    "swapped": ([{HIGH: 1.0, LOW: 2.0}], None, "max_not_below_min", None),
    "swapped and too cold": (
        [{HIGH: -61.0}],
        None,
        f"range_{HIGH}, max_not_below_min",
        None,
    ),
    "max equals min": ([{HIGH: 2.0, LOW: 2.0}], None, None, None),
    "null maximum": ([{HIGH: None}], None, None, f"nulls_{HIGH}"),
    "a tenth null": (days(10, 1), None, None, None),
    "a sixteenth null": (days(16, 1), None, None, None),
    "a fifth null": (days(10, 2), None, None, f"nulls_{RAIN}"),
    "too few cities": ([{}], 7, None, "completeness_cities"),
    "too many cities": ([{}, {"city": "bb"}], 1, None, "completeness_cities"),
}
CASE_NAMES = list(BATCH_CASES)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        landed_row(landing_id, **row)
        for landing_id, name in enumerate(CASE_NAMES)
        for row in BATCH_CASES[name][0]
    ]
    landings = [
        {
            "landing_id": landing_id,
            "started_at": NOON,
            "expected_cities": BATCH_CASES[name][1],
        }
        for landing_id, name in enumerate(CASE_NAMES)
    ]
    return profile_batches(
        landed(*rows), GROUP_COLUMNS, batches=make_df(landings, SCHEMAS["landings"])
    )


@pytest.fixture(scope="module")
def verdict_of(counts):
    return {
        CASE_NAMES[row.landing_id]: row
        for row in verdicts(counts, GROUP_COLUMNS).collect()
    }


@pytest.fixture(scope="module")
def result_of(counts):
    return {
        (CASE_NAMES[row.landing_id], row.name): row
        for row in results(counts, GROUP_COLUMNS).collect()
    }


@pytest.mark.parametrize("batch", CASE_NAMES)
def test_verdict_reports_blocking_failures_and_warnings(verdict_of, batch):
    _, _, blocked_by, warnings = BATCH_CASES[batch]
    verdict = verdict_of[batch]
    assert verdict.passed == (blocked_by is None)
    assert verdict.blocked_reason == (blocked_by and f"blocked by {blocked_by}")
    assert verdict.warnings == warnings


@pytest.mark.parametrize(
    ("batch", "check", "failing_rows", "detail"),
    [
        ("no rows", "not_empty", 0, "0 rows received"),
        (
            "one key three times",
            "unique_city_date",
            2,
            "2 duplicate (city_id, observed_date) pairs",
        ),
        ("too hot", f"range_{HIGH}", 1, "expected -60.0 to 60.0; 1 rows outside"),
        ("a sixteenth null", f"nulls_{RAIN}", 1, "1 nulls (6.2%), tolerance 10%"),
        (
            "swapped",
            "max_not_below_min",
            1,
            "1 rows where max temperature is below min",
        ),
        ("too few cities", "completeness_cities", 6, "1 of 7 cities present"),
        ("too many cities", "completeness_cities", 0, "2 of 1 cities present"),
    ],
)
def test_result_reports_failing_rows_and_detail(
    result_of, batch, check, failing_rows, detail
):
    result = result_of[batch, check]
    assert (result.failing_rows, result.detail) == (failing_rows, detail)


@pytest.mark.parametrize(
    ("batch", "checks"), [("too few cities", 14), ("too hot", 13), ("no rows", 1)]
)
def test_only_applicable_checks_are_reported(result_of, batch, checks):
    assert sum(name == batch for name, _ in result_of) == checks


def test_suite_supports_custom_checks(spark):
    drizzle_check = row_check(
        "no_drizzle", f"{RAIN} BETWEEN 0.01 AND 2", "rows that aren't 100% dry"
    )
    suite = (
        *STANDARD_CHECKS[:2],
        drizzle_check,
        null_check(PRECIPITATION, tolerance=0.5),
    )
    profile_df = profile_batches(
        landed(landed_row(), landed_row(day=2, **{RAIN: None})), [], suite
    )
    assert [
        (row.passed, row.detail) for row in results(profile_df, [], suite).collect()
    ][2:] == [
        (False, "1 rows that aren't 100% dry"),
        (True, "1 nulls (50.0%), tolerance 50%"),
    ]


def test_latest_quality_report_contains_last_batch(counts, warehouse):
    assert write_quality_reports(warehouse, counts, "landing_id").count() == len(
        BATCH_CASES
    )
    report = json.loads(
        (Path(warehouse.reports_folder) / "latest_quality.json").read_text()
    )
    assert report["landing_id"] == len(BATCH_CASES) - 1
    assert (report["checked_at"], report["row_count"], report["passed"]) == (
        "2025-03-20T12:00:00+00:00",
        2,
        True,
    )
    assert list(report["results"][0]) == [
        "name",
        "passed",
        "blocking",
        "detail",
        "failing_rows",
    ]
