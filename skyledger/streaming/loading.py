"""Streaming load jobs: API responses to bronze, landings to facts, and facts to monthly gold aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.gold import upsert_monthly_totals
from skyledger.jobs.load import load_landings
from skyledger.operators import payloads
from skyledger.operators.cities import ATTRIBUTE_COLUMNS
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import latest
from skyledger.operators.rollups import aggregate_monthly_totals
from skyledger.schema import (
    ATTEMPT_KEY,
    INT,
    LONG,
    RESPONSE,
    STRING,
    VALUES,
    build_schema,
)
from skyledger.storage.journal import Journal
from skyledger.storage.scratch import stage
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob, create_foreach_batch_job
from skyledger.streaming.seen import record_attempts, seen_attempts

ANSWER_ROW = build_schema(
    build_schema(
        run_id=STRING, city_id=STRING, attempt=INT, position=INT, observed_date=STRING
    ),
    VALUES,
)


def load_new_landings(
    landed: DataFrame, warehouse: Warehouse, with_gold: bool = False
) -> StreamJob:
    """Validate, load and log each landing exactly once, even with out-of-order or duplicate deliveries.

    ``landed`` comes from ``read_inbox``. A landing must arrive complete in a single ``delivery``, so the stream
    must not set ``maxFilesPerTrigger``. The batch log is written last and marks a landing as processed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.batch_log.recover()
        # IDs increase with arrival time, so a range filter skips nearly all batch log files.
        min_id, max_id = batch_df.agg(F.min("landing_id"), F.max("landing_id")).first()
        processed = warehouse.batch_log.read().filter(
            F.col("landing_id").between(min_id, max_id)
        )
        deliveries = stage(batch_df.select("landing_id", "delivery").distinct())
        pending = latest(deliveries, ["landing_id"], ["delivery"]).join(
            processed, "landing_id", "left_anti"
        )
        # Nearly all deliveries are pending, so anti-join on the few duplicates to avoid shuffling the batch.
        redelivered = deliveries.join(
            pending.hint("merge"), deliveries.columns, "left_anti"
        )
        new_rows = join_lookup(
            batch_df.dropna(subset="landing_id"),
            redelivered,
            deliveries.columns,
            "left_anti",
        )
        load_landings(warehouse, new_rows, with_gold=with_gold)

    stream = landed.drop(*ATTRIBUTE_COLUMNS)
    return create_foreach_batch_job(
        stream, warehouse.checkpoint_folder("load"), process_batch
    )


def get_response_rows_table(warehouse: Warehouse) -> Table:
    """Return the bronze table that ``flatten_responses`` appends to."""
    return warehouse.table("bronze_answers", build_schema(ANSWER_ROW, increment=LONG))


def get_quarantined_responses_table(warehouse: Warehouse) -> Table:
    """Return the table of responses quarantined by ``flatten_responses``, with the reason in ``verdict``."""
    return warehouse.table(
        "quarantine/answers", build_schema(RESPONSE, verdict=STRING, increment=LONG)
    )


def _overwrite_batch_output(table: Table, df: DataFrame, batch_id: int) -> None:
    """Overwrite the micro-batch's own partition, so that retries are idempotent."""
    Journal(table.spark, f"{table.path}/increment={batch_id}").replace(df.write.parquet)


def flatten_responses(responses: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate responses, flatten the valid ones into bronze rows and quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = record_attempts(
            seen_attempts(warehouse, "flatten"), batch_df, batch_id
        )
        batch_df = latest(batch_df, ATTEMPT_KEY, ["received_at"]).join(
            new_attempts, list(ATTEMPT_KEY), "left_semi"
        )
        status = F.col("http_status")
        is_valid = F.col("verdict") == "ok"
        verdict = (
            F.when(status.isNull(), "timeout")
            .when(status != 200, "http_error")
            .otherwise(F.col("verdict"))
        )
        decoded = payloads.decode(
            batch_df.withColumn("payload", F.when(status == 200, F.col("body")))
        )
        classified = decoded.withColumns(
            {"verdict": verdict, "body": F.when(~is_valid, F.col("body"))}
        )
        staged = stage(classified.select(*RESPONSE.names, "verdict", "days"))
        for table, output_df in (
            (get_response_rows_table(warehouse), payloads.flatten(staged, ATTEMPT_KEY)),
            (
                get_quarantined_responses_table(warehouse),
                staged.filter(~is_valid).drop("days"),
            ),
        ):
            _overwrite_batch_output(table, output_df, batch_id)

    return create_foreach_batch_job(
        responses.select(*RESPONSE.names),
        warehouse.checkpoint_folder("flatten"),
        process_batch,
    )


def maintain_monthly_gold(new_facts: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Incrementally update the monthly gold table from a stream that delivers each fact exactly once.

    Running totals are kept in streaming state. Each micro-batch upserts the months whose totals changed.
    """
    return create_foreach_batch_job(
        aggregate_monthly_totals(new_facts),
        warehouse.checkpoint_folder("monthly_gold"),
        lambda batch_df, _: upsert_monthly_totals(warehouse, batch_df),
        mode="update",
    )
