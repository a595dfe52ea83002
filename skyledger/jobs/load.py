"""Load cities and landed rows. An upsert overwrites the entire stored row for a key, including with nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.gold import refresh_gold
from skyledger.operators.checks import (
    KEY_CONSTRAINTS,
    Check,
    load_gate_checks,
    profile_batches,
    results,
    row_check,
)
from skyledger.operators.cities import deduplicate_city_config
from skyledger.operators.gate import apply_quality_gate
from skyledger.operators.keyed import conform_to_schema, latest, union_by_name
from skyledger.schema import (
    CITY,
    KEY,
    LANDING_ORDER,
    STRING,
    observation_schema,
    build_schema,
    values,
)
from skyledger.sources.landing import parse_lines
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse

_CITY_ID_CHECK = row_check(
    "city_id_present", "city_id IS NULL", "rows without a city id"
)


class KeyViolationError(ValueError):
    """Raised when a batch has null, malformed or duplicate keys. No rows from the batch are loaded."""


def load_cities(warehouse: Warehouse, config: DataFrame) -> DataFrame:
    """Upsert the city config into the dimension if it has changes, and return one row per configured city."""
    cities = stage(deduplicate_city_config(config))
    warehouse.cities.recover()
    existing = warehouse.cities.read()
    if not cities.join(existing, CITY.names, "left_anti").isEmpty():
        warehouse.cities.replace(
            union_by_name([cities, existing.join(cities, "city_id", "left_anti")])
        )
    return cities


def load_batch(warehouse: Warehouse, batch: DataFrame) -> int:
    """Load one batch, validating only its keys, and return its row count. Missing measures are stored as null."""
    rows = stage(
        conform_to_schema(
            batch,
            build_schema(
                build_schema(city_id=STRING, observed_date=STRING),
                values(warehouse.measures),
            ),
        )
    )
    constraints = (_CITY_ID_CHECK, *KEY_CONSTRAINTS)
    violations = (
        results(profile_batches(rows, [], constraints), [], constraints)
        .filter("NOT passed")
        .collect()
    )
    if violations:
        raise KeyViolationError("; ".join(violation.detail for violation in violations))
    row_count = rows.count()
    if row_count:
        warehouse.facts.upsert(rows.withColumn("loaded_at", F.current_timestamp()))
    return row_count


def load_landings(
    warehouse: Warehouse,
    landed: DataFrame,
    checks: Sequence[Check] = (),
    loaded_at: Column | None = None,
    with_gold: bool = False,
) -> None:
    """Validate every landing, load those that pass, and log each outcome.

    Each key keeps the row from its latest landing, even if landings are loaded out of order. ``checks`` override
    ``load_gate_checks`` and must include the ``KEY_CONSTRAINTS``. ``loaded_at`` defaults to the current timestamp.
    ``with_gold`` also refreshes the affected city-months in the gold layer.
    """
    measures = [
        measure for measure in warehouse.measures if measure.name in landed.columns
    ]
    gate_result = apply_quality_gate(
        landed, ["landing_id"], checks or load_gate_checks(measures)
    )
    latest_rows = latest(
        gate_result.accepted.select(
            *observation_schema(measures).names, *LANDING_ORDER
        ),
        KEY,
        LANDING_ORDER,
    )
    timestamped = latest_rows.withColumn(
        "loaded_at", F.current_timestamp() if loaded_at is None else loaded_at
    )
    loaded = warehouse.facts.upsert(timestamped, newest_by=LANDING_ORDER)
    if with_gold:
        refresh_gold(warehouse, loaded)
    warehouse.batch_log.append(build_log_entries(gate_result.verdicts))


def replay_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Reload landed JSON Lines files, one batch per file. For duplicate keys, the last file by name takes precedence."""
    measures = warehouse.measures
    valid_rows = quarantine_corrupt_lines(
        warehouse, parse_lines(lines, measures)
    ).filter("status = 'ok'")
    gate_result = apply_quality_gate(
        valid_rows.select(*observation_schema(measures).names, "file_name"),
        ["file_name"],
        load_gate_checks(measures),
    )
    latest_rows = latest(gate_result.accepted, KEY, ["file_name"])
    warehouse.facts.upsert(latest_rows.withColumn("loaded_at", F.current_timestamp()))
    warehouse.batch_log.append(build_log_entries(gate_result.verdicts))


def quarantine_corrupt_lines(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Quarantine the raw lines whose ``status`` is not 'ok', and return all rows without the ``line`` column."""
    is_corrupt = F.col("status") != "ok"
    parsed = stage(parsed.withColumn("line", F.when(is_corrupt, F.col("line"))))
    warehouse.unreadable_lines.insert_new(parsed.filter(is_corrupt))
    return parsed.drop("line")


def build_log_entries(gate_results: DataFrame) -> DataFrame:
    """Add the log columns ``logged_at``, ``status``, ``rows_loaded`` and ``message`` to each batch's gate result."""
    passed = F.col("passed")
    return gate_results.select(
        "*",
        F.current_timestamp().alias("logged_at"),
        F.when(passed, "succeeded").otherwise("failed").alias("status"),
        F.when(passed, F.col("row_count")).otherwise(0).alias("rows_loaded"),
        F.coalesce("blocked_reason", F.lit("ok")).alias("message"),
    )
