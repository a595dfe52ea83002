"""Export and restore facts as CSV snapshots. Snapshots are trusted, so restores skip quality checks."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.gold import rebuild_gold
from skyledger.jobs.load import load_cities, quarantine_corrupt_lines
from skyledger.sources import snapshot
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def export_facts(
    warehouse: Warehouse, min_rows_per_file: int = snapshot.MIN_ROWS_PER_FILE
) -> int:
    """Write the fact table, with all measures, to the warehouse's export folder and return the row count."""
    facts = warehouse.facts.read()
    measures = warehouse.measures
    row_count = snapshot.write_export(
        facts, warehouse.export_folder, min_rows_per_file, measures
    )
    log.info("exported %d rows", row_count)
    return row_count


def import_snapshot(warehouse: Warehouse, lines: DataFrame) -> int:
    """Upsert a snapshot into the fact table and return the table's row count, or 0 if ``lines`` is empty."""
    if lines.isEmpty():
        log.info("no snapshot to import")
        return 0
    rows = snapshot.deduplicate_snapshot(
        quarantine_corrupt_lines(
            warehouse, snapshot.parse_snapshot(lines, warehouse.measures)
        )
    )
    warehouse.facts.upsert(rows.withColumn("loaded_at", F.current_timestamp()))
    row_count = warehouse.facts.read().count()
    log.info("snapshot imported; the fact table now has %d rows", row_count)
    return row_count


def rehydrate(warehouse: Warehouse, config: DataFrame, lines: DataFrame) -> int:
    """Rebuild the dimension, fact and gold tables from the city config and a snapshot; see ``import_snapshot``."""
    load_cities(warehouse, config)
    row_count = import_snapshot(warehouse, lines)
    rebuild_gold(warehouse)
    return row_count


def restore_export(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the fact table with the export in ``folder``, which must be unmodified."""
    exported = snapshot.read_export(
        warehouse.spark, folder, measures=warehouse.measures
    )
    warehouse.facts.fill(exported.withColumn("loaded_at", F.current_timestamp()))


def restore_facts_if_missing(warehouse: Warehouse) -> None:
    """Recreate a missing fact table from the warehouse's latest export, if there is one."""
    warehouse.facts.recover()
    if not warehouse.facts.exists() and snapshot.has_export(
        warehouse.spark, warehouse.export_folder
    ):
        log.warning(
            "the fact table is absent; restoring it from %s", warehouse.export_folder
        )
        restore_export(warehouse, warehouse.export_folder)
