"""Run the warehouse's jobs and queries. The exit code is 1 if an ingest run loads nothing."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import SparkSession

from skyledger.jobs.backfill import BackfillJob
from skyledger.jobs.gold import rebuild_gold
from skyledger.jobs.ingest import IngestJob, RunFailed
from skyledger.jobs.load import load_cities, replay_files
from skyledger.jobs.reports import write_status
from skyledger.jobs.restore import export_facts, rehydrate, restore_facts_if_missing
from skyledger.operators.coverage import compute_freshness
from skyledger.plans.catalog import get_named_queries
from skyledger.schema import (
    LONG,
    MEASURE_NAMES,
    RESPONSE,
    TIMESTAMP,
    Measure,
    bronze,
    build_schema,
)
from skyledger.session import build_session
from skyledger.settings import ARCHIVE_LAG_DAYS
from skyledger.sources.archive import Archive, RecordedArchive
from skyledger.sources.city_list import read_city_list
from skyledger.sources.lines import read_lines
from skyledger.sources.live import LiveArchive
from skyledger.sources.snapshot import MIN_ROWS_PER_FILE
from skyledger.sources.windows import ArchiveWindowSource
from skyledger.storage.table import PartitionGranularity
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.loading import load_new_landings
from skyledger.streaming.replay import read_inbox

Arguments = argparse.Namespace


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """The warehouse, made whole first: a job must not build on, or export over, lost facts."""
    warehouse = Warehouse(spark, args.warehouse, args.grain)
    warehouse.declare(args.measures)
    restore_facts_if_missing(warehouse)
    return warehouse


def _measure(text: str) -> Measure:
    name, low, high = text.split(":")
    return Measure(name, float(low), float(high), required=name in MEASURE_NAMES)


def _build_archive(spark: SparkSession, args: Arguments) -> Archive:
    if args.lag_days is not None:
        spark.conf.set(ARCHIVE_LAG_DAYS.name, args.lag_days)
    if args.responses:
        return RecordedArchive(spark.read.schema(RESPONSE).parquet(args.responses))
    return LiveArchive(args.archive_url, tasks=args.fetch_tasks)


def _build_ingest_job(spark: SparkSession, args: Arguments) -> IngestJob:
    cities = read_city_list(spark, args.cities)
    gold_mode = "refresh" if args.refresh_gold else True
    return IngestJob(
        _open_warehouse(spark, args),
        cities,
        _build_archive(spark, args),
        gold=gold_mode,
        export=args.export,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Fetch a date window for all cities, then land, check, load, rebuild gold, export and log."""
    job = _build_ingest_job(spark, args)
    outcome = job.run_window(args.start, args.end, args.days, args.run_id)
    print(f"run {outcome.run_id} loaded {outcome.rows_loaded} rows: {outcome.message}")
    stored = compute_freshness(
        job.warehouse.facts.read(), datetime.now(UTC).date()
    ).first()
    print(
        f"the newest of {stored.fact_rows} facts is from {stored.latest_date}, {stored.freshness_days} days ago"
    )


def resume(spark: SparkSession, args: Arguments) -> None:
    """Finish the ingest runs that the log shows as cut short, from the answers that they had fetched."""
    statuses = dict(
        _build_ingest_job(spark, args).resume().groupBy("status").count().collect()
    )
    print(f"finished {sum(statuses.values())} runs")
    if "failed" in statuses:
        raise RunFailed(
            f"{statuses['failed']} of them loaded nothing; the run log says why"
        )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Ask for each city's own gaps, then land, check, load, refresh gold, export and log."""
    cities = read_city_list(spark, args.cities)
    source = ArchiveWindowSource(_build_archive(spark, args))
    missing = BackfillJob(
        _open_warehouse(spark, args), cities, source, args.export
    ).close_gaps(args.today)
    print(f"{missing} dates are still missing")


def _open_warehouse_with_cities(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = _open_warehouse(spark, args)
    if args.cities:
        load_cities(warehouse, read_city_list(spark, args.cities))
    return warehouse


def load(spark: SparkSession, args: Arguments) -> None:
    """Check and load the landings delivered since the last call, and refresh gold where they touch it."""
    warehouse = _open_warehouse_with_cities(spark, args)
    layout = build_schema(
        bronze(warehouse.measures), landing_id=LONG, landed_at=TIMESTAMP
    )
    load_new_landings(
        read_inbox(spark, args.inbox, layout, args.format), warehouse, with_gold=True
    ).drain()


def replay(spark: SparkSession, args: Arguments) -> None:
    """Check and load landed JSON Lines files again, without asking the archive, and rebuild gold."""
    warehouse = _open_warehouse_with_cities(spark, args)
    replay_files(warehouse, read_lines(spark, args.files, join_parts=True))
    rebuild_gold(warehouse)


def gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild both gold tables from all facts."""
    rebuild_gold(_open_warehouse_with_cities(spark, args))


def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore the facts from a CSV snapshot, and with them the dimension and gold."""
    cities = read_city_list(spark, args.cities)
    stored = rehydrate(
        _open_warehouse(spark, args), cities, read_lines(spark, args.snapshot)
    )
    print(f"the fact table has {stored} rows" if stored else "nothing was restored")


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the sorted CSV snapshot into the warehouse's export folder."""
    print(
        f"exported {export_facts(_open_warehouse(spark, args), args.rows_per_file)} rows"
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the status figures and the charts' data into the warehouse's reports folder."""
    write_status(Warehouse(spark, args.warehouse), args.today).orderBy("position").show(
        truncate=False
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    result = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, details: str | None = None) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            epilog=details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(run=run)
        return options

    def job(run: Callable, cities: str | None = None) -> argparse.ArgumentParser:
        options = command(run)
        options.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        options.add_argument(
            "--grain",
            choices=get_args(PartitionGranularity),
            help="of a new fact table; default: month",
        )
        adding = {
            "dest": "measures",
            "action": "append",
            "default": [],
            "metavar": "NAME:LOW:HIGH",
        }
        options.add_argument(
            "--measure",
            type=_measure,
            help="add a measure to the warehouse for good",
            **adding,
        )
        if cities:
            options.add_argument(
                "--cities", required=cities == "required", help="the city list, as CSV"
            )
        return options

    def fetching(run: Callable) -> argparse.ArgumentParser:
        options = job(run, cities="required")
        lag = f"until a date is settled; default: {ARCHIVE_LAG_DAYS.default}"
        options.add_argument("--lag-days", type=int, help=lag)
        options.add_argument(
            "--no-export",
            dest="export",
            action="store_false",
            help="skip the CSV snapshot",
        )
        options.add_argument(
            "--fetch-tasks",
            type=int,
            default=LiveArchive.tasks,
            help="tasks that fetch at once",
        )
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument("--archive-url", help="the live archive's endpoint")
        if run is backfill:
            options.set_defaults(responses=None)
        else:
            source.add_argument(
                "--responses",
                help="a Parquet table of responses that were recorded for the run",
            )
            options.add_argument(
                "--refresh-gold",
                action="store_true",
                help="recompute only what the load touches",
            )
        return options

    options = fetching(ingest)
    options.add_argument(
        "--start", type=date.fromisoformat, help="first date; overrides --days"
    )
    options.add_argument(
        "--end",
        type=date.fromisoformat,
        help="last date; default: the last settled one",
    )
    options.add_argument("--days", type=int, help="length of the window; default: 1")
    options.add_argument(
        "--run-id",
        help="the run's id, by default a random one; give it again to retry the run",
    )

    fetching(resume)
    fetching(backfill).add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    options = job(load, cities="optional")
    options.add_argument(
        "--inbox",
        required=True,
        help="a folder with one subfolder or file per delivery",
    )
    options.add_argument("--format", choices=["parquet", "json"], default="parquet")

    options = job(replay, cities="optional")
    options.add_argument(
        "--files", required=True, help="a JSON Lines file, or a folder of them"
    )

    options = job(restore, cities="required")
    options.add_argument(
        "--snapshot", required=True, help="a CSV file, or a folder of them"
    )

    job(gold, cities="optional")
    job(export).add_argument(
        "--rows-per-file",
        type=int,
        default=MIN_ROWS_PER_FILE,
        help="raise it for fewer files",
    )
    job(report).add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    queries = get_named_queries()
    summaries = (
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    options = command(query, details="\n".join(summaries))
    options.add_argument("name", choices=queries, metavar="NAME")
    options.add_argument("--tables", required=True, help="the folder of input tables")
    options.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; default: show a few rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except RunFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
