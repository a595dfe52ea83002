"""Roll back loaded landings from the fact table without refetching from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import LookupTable, join_lookup
from skyledger.operators.keyed import (
    conform_to_schema,
    latest,
    union_by_name,
    filter_valid_dates,
)
from skyledger.schema import KEY, LANDING_ORDER
from skyledger.storage.scratch import stage
from skyledger.storage.warehouse import Warehouse


def _get_landing_ids_by_status(warehouse: Warehouse, status: str) -> DataFrame:
    return (
        warehouse.batch_log.read()
        .filter(F.col("status") == status)
        .select("landing_id")
        .distinct()
    )


def roll_back_landings(
    warehouse: Warehouse,
    landing_ids: DataFrame,
    landed: DataFrame,
    baseline: DataFrame,
    reason: str,
) -> None:
    """Undo the effect of ``landing_ids`` on the fact table, ignoring any that were never loaded.

    ``landed`` holds the rows of all landings, and ``baseline`` the facts from before any were loaded, such as an
    export. Each key whose current row came from a withdrawn landing is 'reverted' to the latest remaining landing, else
    'restored' from ``baseline``, else 'deleted'; ``warehouse.rollbacks`` records the action. Landed rows are kept.

    The withdrawal is logged first and all changes are derived from the log, so an interrupted rollback is safe to
    retry and rollbacks can run in any order. The next gold refresh detects the change and rebuilds the gold tables.
    """
    warehouse.batch_log.recover()
    warehouse.facts.recover()
    active_ids = _get_landing_ids_by_status(warehouse, "succeeded").join(
        _get_landing_ids_by_status(warehouse, "withdrawn"), "landing_id", "left_anti"
    )
    log_columns = {
        "logged_at": F.current_timestamp(),
        "status": F.lit("withdrawn"),
        "message": F.lit(reason),
    }
    warehouse.batch_log.append(
        active_ids.join(landing_ids, "landing_id", "left_semi").withColumns(log_columns)
    )

    withdrawn_ids = stage(_get_landing_ids_by_status(warehouse, "withdrawn"))
    remaining_ids = _get_landing_ids_by_status(warehouse, "succeeded").join(
        withdrawn_ids, "landing_id", "left_anti"
    )
    withdrawn_facts = join_lookup(
        warehouse.facts.read().select(*KEY, "landing_id").dropna(),
        withdrawn_ids,
        ["landing_id"],
        "left_semi",
    )
    affected_keys = stage(
        withdrawn_facts.withColumnRenamed("landing_id", "withdrawn_landing_id")
    )

    key_lookup = LookupTable(affected_keys, KEY)
    candidates = stage(
        key_lookup.join_few(
            conform_to_schema(filter_valid_dates(landed), warehouse.facts.schema),
            "left_semi",
        )
    )
    eligible_rows = join_lookup(
        candidates, remaining_ids, ["landing_id"], "left_semi"
    ).withColumn("loaded_at", F.current_timestamp())
    baseline_rows = key_lookup.join_few(baseline.drop(*LANDING_ORDER), "left_semi")
    replacements = stage(
        latest(union_by_name([eligible_rows, baseline_rows]), KEY, LANDING_ORDER)
    )
    warehouse.facts.exchange(affected_keys.select(*KEY), replacements)

    action = F.when(F.col("landing_id").isNotNull(), "reverted").otherwise("restored")
    current_rows = key_lookup.join_few(
        warehouse.facts.read_periods_of(affected_keys), "left_semi"
    ).withColumn("action", action)
    warehouse.rollbacks.upsert(
        affected_keys.join(current_rows, list(KEY), "left").fillna(
            {"action": "deleted"}
        )
    )
