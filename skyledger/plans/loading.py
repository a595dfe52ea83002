"""Queries for warehouse loads, replays, restores and exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.comparisons import diff_snapshot
from skyledger.analytics.landing_zone import detect_unit_changes
from skyledger.jobs.backfill import BackfillJob
from skyledger.jobs.load import (
    load_cities,
    load_landings,
    replay_files,
    quarantine_corrupt_lines,
)
from skyledger.jobs.restore import import_snapshot, rehydrate
from skyledger.jobs.rollback import roll_back_landings
from skyledger.operators.checks import KEY_CONSTRAINTS
from skyledger.operators.cities import diff_cities
from skyledger.operators.joins import split_by_bloom_filter
from skyledger.operators.keyed import filter_valid_dates
from skyledger.schema import GOLD_MONTHLY, KEY, OBSERVATION
from skyledger.sources.landing import parse_lines
from skyledger.sources.snapshot import (
    parse_snapshot,
    read_export,
    deduplicate_snapshot,
    write_export,
)
from skyledger.sources.tables import Tables
from skyledger.sources.windows import LandedWindowSource
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def upsert_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert configured cities into the dimension and return each city's outcome. Cities are never deleted."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, cities=tables["dim_city"])
    configured_cities = load_cities(warehouse, tables["city_config"])
    return warehouse.cities.read().join(
        diff_cities(tables["dim_city"], configured_cities), "city_id"
    )


def conform_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform bronze rows with valid dates to the fact schema, using the landing time as ``loaded_at``."""
    valid_df = filter_valid_dates(Tables(spark, sf_dir)["bronze_weather"])
    return valid_df.select(
        "landing_id", *OBSERVATION.names, F.col("landed_at").alias("loaded_at")
    )


def upsert_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every landing with valid keys, skipping value checks, and return the facts."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, tables["fact_daily_weather"])
    load_landings(
        warehouse,
        tables["bronze_weather"],
        KEY_CONSTRAINTS,
        loaded_at=F.col("landed_at"),
    )
    return warehouse.facts.read().select(*OBSERVATION.names, "loaded_at")


def gated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every landing that passes the quality gate and return the facts with their source landing ID."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, tables["fact_daily_weather"])
    load_landings(warehouse, tables["bronze_weather"])
    return warehouse.facts.read().select(*OBSERVATION.names, "landing_id")


def landing_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landings, roll back those with a suspected unit change, and return the action taken per key."""
    tables = Tables(spark, sf_dir)
    initial_facts = tables["fact_daily_weather"]
    bronze_df = tables["bronze_weather"]
    warehouse = Warehouse.scratch(spark, initial_facts)
    load_landings(warehouse, bronze_df)
    suspect_landings = detect_unit_changes(bronze_df, initial_facts).filter("suspect")
    roll_back_landings(
        warehouse,
        suspect_landings,
        bronze_df,
        initial_facts,
        "the values look to be in other units",
    )
    return warehouse.rollbacks.read()


def gap_backfill_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each city's date gaps and return the facts, labelled ``filled``, ``replaced`` or ``kept``."""
    tables = Tables(spark, sf_dir)
    initial_facts = tables["fact_daily_weather"]
    warehouse = Warehouse.scratch(spark, initial_facts, tables["dim_city"])
    BackfillJob(
        warehouse, tables["city_config"], LandedWindowSource(tables["bronze_weather"])
    ).close_gaps(tables.today)

    facts = warehouse.facts.read()
    fetched_df = facts.filter("request_start IS NOT NULL")
    candidate_keys, _ = split_by_bloom_filter(
        initial_facts.select(*KEY, F.lit("replaced").alias("outcome")), fetched_df, KEY
    )
    backfilled_df = fetched_df.join(candidate_keys, list(KEY), "left").fillna(
        {"outcome": "filled"}
    )
    unchanged_df = facts.filter("request_start IS NULL").withColumn(
        "outcome", F.lit("kept")
    )
    return backfilled_df.unionByName(unchanged_df).select(
        *OBSERVATION.names, "outcome", "request_start"
    )


def bronze_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse bronze JSON lines into typed columns with a parse status, and quarantine corrupt lines."""
    parsed_df = parse_lines(Tables(spark, sf_dir)["bronze_lines"])
    return quarantine_corrupt_lines(Warehouse.scratch(spark), parsed_df)


def bronze_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the bronze files and return the facts with their source file name."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, tables["fact_daily_weather"])
    replay_files(warehouse, tables["bronze_lines"])
    return warehouse.facts.read().select(*OBSERVATION.names, "file_name")


def export_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sorted CSV snapshot and read it back, with each row's position in the files."""
    export_dir = Warehouse.scratch(spark).export_folder
    row_count = write_export(Tables(spark, sf_dir)["fact_daily_weather"], export_dir)
    log.info("exported %d rows", row_count)
    return read_export(spark, export_dir, numbered=True)


def import_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the snapshot into the fact table and return the facts."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, tables["fact_daily_weather"])
    import_snapshot(warehouse, tables["snapshot_lines"])
    return warehouse.facts.read().select(*OBSERVATION.names)


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a restore and return the facts that the snapshot would insert or update."""
    tables = Tables(spark, sf_dir)
    snapshot = stage(deduplicate_snapshot(parse_snapshot(tables["snapshot_lines"])))
    return diff_snapshot(snapshot, tables["fact_daily_weather"])


def warehouse_rehydrate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the warehouse from only the city config and snapshot, and return the monthly gold table."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    rehydrate(warehouse, tables["city_config"], tables["snapshot_lines"])
    return warehouse.gold_monthly.read().select(*GOLD_MONTHLY.names)


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each main table of a warehouse with facts and cities; unwritten tables report zero."""
    tables = Tables(spark, sf_dir)
    return Warehouse.scratch(spark).row_counts(
        **{name: tables[name] for name in ("fact_daily_weather", "dim_city")}
    )
