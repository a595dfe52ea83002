"""Named query discovery for the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    climate,
    diagnostics,
    gold,
    ingest,
    landing_zone,
    loading,
    operations,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    quality,
    gold,
    operations,
    landing_zone,
    diagnostics,
    climate,
    loading,
    ingest,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or ``None`` for estimates and trained models."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
