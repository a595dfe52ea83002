"""Compare every named query that has reference SQL against DuckDB.

The edge-case tables are queried in a non-UTC time zone, with settings that force the large-scale code paths.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from skyledger.plans.catalog import get_equivalent_sql, get_named_queries
from tests.builders import LARGE_SCALE_CONF, WRITTEN_DFS, plan_of, recorded_writes
from tests.comparison import assert_same_table, database

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}

# Queries with a separate code path for missing rows or null aggregates.
EMPTY_INPUT_QUERIES = [
    "blended_daily_weather",
    "bronze_write",
    "colocated_city_groups",
    "daily_ingest_run",
    "diurnal_range_drivers",
    "diurnal_ranking",
    "export_facts",
    "gap_backfill_run",
    "gated_load",
    "impute_mean_temperature",
    "incremental_load",
    "landing_rollback",
    "missing_dates",
    "provider_bias",
    "source_reliability",
    "status_report",
    "status_summary",
    "stored_facts_audit",
    "stream_provider_check",
    "warehouse_rehydrate",
]

CONF_BY_DATASET = {
    "small_tables": {},
    "odd_tables": LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"},
    "empty_tables": {},
}
CASES = [
    (dataset, name)
    for dataset in CONF_BY_DATASET
    for name in (
        EMPTY_INPUT_QUERIES if dataset == "empty_tables" else QUERIES_WITH_REFERENCE_SQL
    )
]

get_cached_database = cache(database)


def execute(session, name, folder):
    """Run a query and return its rows, plus the plans of its result and of every intermediate write with a join."""
    WRITTEN_DFS.set([])
    result_df = QUERIES_WITH_REFERENCE_SQL[name](session, folder)
    join_dfs = [
        df for df in WRITTEN_DFS.get() if "Join" in df._jdf.logicalPlan().toString()
    ]
    return result_df.toArrow(), "\n".join(map(plan_of, [*join_dfs, result_df]))


@pytest.fixture(scope="module")
def executions(spark, request):
    """Run the selected cases concurrently, since on small data a query mostly waits on its own Spark jobs."""
    sessions = {dataset: spark.newSession() for dataset in CONF_BY_DATASET}
    for dataset, conf in CONF_BY_DATASET.items():
        for key, value in conf.items():
            sessions[dataset].conf.set(key, value)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "executions" in item.fixturenames
    ]
    with recorded_writes(), ThreadPoolExecutor(4) as pool:
        yield {
            (dataset, name): pool.submit(
                execute, sessions[dataset], name, request.getfixturevalue(dataset)
            )
            for dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql_without_cross_join(executions, request, case):
    dataset, name = case
    actual, plan = executions[case].result()
    expected = get_cached_database(request.getfixturevalue(dataset)).sql(
        get_equivalent_sql(QUERIES_WITH_REFERENCE_SQL[name])
    )
    assert_same_table(actual, expected.to_arrow_table())
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_named_queries().values())
