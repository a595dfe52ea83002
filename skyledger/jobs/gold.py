"""Keep the two gold tables in sync with the facts.

Gold records the fact and dimension table versions it was built from. A refresh is incremental only if those
versions cover every change except the current one, so its results always match a full rebuild.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.operators.joins import split_by_bloom_filter
from skyledger.operators.rollups import (
    aggregate_monthly_totals,
    build_summary_from_monthly,
    with_monthly_metrics,
)
from skyledger.schema import CITY_LABEL
from skyledger.storage.files import Location
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse


def _source_versions_file(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, f"{warehouse.gold_summary.path}/_sources.json")


def rebuild_gold(warehouse: Warehouse, facts: DataFrame | None = None) -> None:
    """Rebuild both gold tables in one scan of the warehouse's facts, or of external ``facts`` if given."""
    totals = aggregate_monthly_totals(
        warehouse.facts.read() if facts is None else facts
    )
    monthly_df = with_monthly_metrics(totals, warehouse.cities.read())
    warehouse.gold_monthly.replace(monthly_df.withColumn("refreshed", F.lit(False)))
    rebuild_summary(warehouse)
    if facts is None:
        _write_source_versions(warehouse)


def refresh_gold(warehouse: Warehouse, upserted_df: DataFrame) -> None:
    """Incrementally refresh gold after ``upserted_df`` has been upserted into the facts.

    Recomputes only the affected city-months, plus all months of new or relabelled cities. Falls back to a full
    rebuild if gold is missing or the facts have changed in any other way since it was built, such as by a restore.
    """
    versions_file = _source_versions_file(warehouse)
    source_versions = (
        json.loads(versions_file.read_text() or "{}")
        if versions_file.exists() and warehouse.gold_monthly.exists()
        else {}
    )
    if source_versions.get("facts") not in warehouse.facts.version():
        rebuild_gold(warehouse)
        return

    month = month_start("observed_date").alias("month")
    affected_keys = stage(upserted_df.select("city_id", month).distinct())
    month_dates = F.explode(F.sequence("month", F.last_day("month"))).alias(
        "observed_date"
    )
    partition_facts = warehouse.facts.read_periods_of(
        affected_keys.select("month").distinct().select(month_dates)
    )
    # Prefilter the facts with a Bloom filter, so only their totals are shuffled for the exact city-month join.
    candidate_facts, _ = split_by_bloom_filter(
        partition_facts.select("*", month), affected_keys, affected_keys.columns
    )
    totals = stage(aggregate_monthly_totals(candidate_facts.drop("month"))).join(
        affected_keys, affected_keys.columns, "left_semi"
    )
    if source_versions["cities"] != warehouse.cities.version().current:
        changed_cities = warehouse.cities.read().join(
            warehouse.gold_summary.read(), CITY_LABEL.names, "left_anti"
        )
        changed_city_facts = warehouse.facts.read().join(
            changed_cities, "city_id", "left_semi"
        )
        totals = totals.join(changed_cities, "city_id", "left_anti").unionByName(
            aggregate_monthly_totals(changed_city_facts)
        )
    upsert_monthly_totals(warehouse, totals)
    rebuild_summary(warehouse)
    _write_source_versions(warehouse)


def upsert_monthly_totals(warehouse: Warehouse, totals: DataFrame) -> None:
    """Upsert the city-months produced by ``aggregate_monthly_totals``, marking them ``refreshed``."""
    monthly_df = with_monthly_metrics(totals, warehouse.cities.read())
    warehouse.gold_monthly.upsert(monthly_df.withColumn("refreshed", F.lit(True)))


def rebuild_summary(warehouse: Warehouse) -> None:
    """Rebuild the city summary from the exact totals stored in the monthly table."""
    warehouse.gold_summary.replace(
        build_summary_from_monthly(
            warehouse.gold_monthly.read(), warehouse.cities.read()
        )
    )


def _write_source_versions(warehouse: Warehouse) -> None:
    versions = {
        "facts": warehouse.facts.version().current,
        "cities": warehouse.cities.version().current,
    }
    _source_versions_file(warehouse).write_text(json.dumps(versions))
