"""Command-line interface for schedulers and operators."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from nightledger.catalog import JOBS, QUERIES, STREAMS
from nightledger.plans.fraud.mart import (
    append_findings,
    refresh_findings,
    publish_daily_report,
)
from nightledger.plans.load.backout import back_out_files
from nightledger.plans.load.nightly import (
    MalformedInputError,
    create_warehouse,
    summarize_release,
    report_loaded_days,
    run_backfill,
    run_nightly,
)
from nightledger.plans.load.transactions import compact_transactions
from nightledger.session import build_session, create_small_df
from nightledger.site import JobContext, open_tables
from nightledger.sources.bank import BankDatabase, BankExport
from nightledger.sources.drop import DropFolder
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.runner import start_on_folder

_MART_MODES = {
    "append": append_findings,
    "refresh": refresh_findings,
    "days": report_loaded_days,
}


def _build_site(spark: SparkSession, args: Namespace) -> JobContext:
    if args.bank_export:
        bank = BankExport(spark, args.bank_export)
    else:
        bank = BankDatabase(spark, **json.loads(args.bank_database.read_text()))
    return JobContext(
        Warehouse(spark, args.warehouse),
        DropFolder(spark, args.drop, args.archive),
        bank,
    )


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, either empty or from existing tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.adopt:
        existing_tables = open_tables(spark, args.adopt)
        # Summarize the tables first so that an invalid path fails before anything is published.
        summarize_release(existing_tables).show(truncate=False)
        warehouse.adopt(existing_tables)
    else:
        create_warehouse(warehouse)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly pipeline."""
    run_nightly(_build_site(spark, args), args.strict, _MART_MODES[args.mart])


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missed nightly runs, one business day at a time."""
    run_backfill(_build_site(spark, args))


def _roll_back_files(spark: SparkSession, args: Namespace) -> None:
    """Roll back incorrectly loaded transaction files from the fact table."""
    back_out_files(
        _build_site(spark, args),
        create_small_df(spark, zip(args.files), "file_name string"),
    )


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a single load, repair or derived-table job."""
    JOBS[args.name](_build_site(spark, args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the drop folder between nightly runs."""
    warehouse = Warehouse(spark, args.warehouse)
    folder = DropFolder(spark, args.drop, args.archive)
    job = STREAMS[args.name](warehouse.current())
    start_on_folder(job, folder, warehouse, args.every).awaitTermination()


def _report_day(spark: SparkSession, args: Namespace) -> None:
    """Generate or regenerate the fraud report for one day."""
    publish_daily_report(Warehouse(spark, args.warehouse), args.day)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the transaction fact table by day, removing exact duplicates."""
    compact_transactions(Warehouse(spark, args.warehouse), args.days or None)


def _show_status(spark: SparkSession, args: Namespace) -> None:
    """Show the sizes and watermarks of the published tables."""
    summarize_release(Warehouse(spark, args.warehouse).current()).show(truncate=False)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that recent releases no longer reference."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only query against a location."""
    result_df = QUERIES[args.name](spark, args.location)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="nightledger", description="Run a bank's card warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="the warehouse's root folder")
    files_parser = ArgumentParser(add_help=False)
    files_parser.add_argument(
        "--drop", required=True, help="the folder that files are delivered to"
    )
    files_parser.add_argument(
        "--archive", required=True, help="the folder that loaded files move to"
    )
    inputs_parser = ArgumentParser(add_help=False, parents=[files_parser])
    bank_group = inputs_parser.add_mutually_exclusive_group(required=True)
    bank_group.add_argument(
        "--bank-export", help="a folder with the bank's tables as Parquet"
    )
    bank_group.add_argument(
        "--bank-database", type=Path, help="a JSON file of connection settings"
    )

    add_command("create", _create, warehouse_parser).add_argument(
        "--adopt", help="a folder of Parquet tables"
    )
    run_parser = add_command("run", _run, warehouse_parser, inputs_parser)
    run_parser.add_argument(
        "--strict", action="store_true", help="refuse malformed transaction lines"
    )
    run_parser.add_argument("--mart", choices=_MART_MODES, default="append")
    add_command("backfill", _backfill, warehouse_parser, inputs_parser)
    add_command(
        "back-out", _roll_back_files, warehouse_parser, inputs_parser
    ).add_argument("files", nargs="+")
    add_command("job", _job, warehouse_parser, inputs_parser).add_argument(
        "name", choices=JOBS
    )
    stream_parser = add_command("stream", _stream, warehouse_parser, files_parser)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    add_command("report-day", _report_day, warehouse_parser).add_argument(
        "day", type=date.fromisoformat
    )
    add_command("compact", _compact, warehouse_parser).add_argument(
        "days", nargs="*", type=date.fromisoformat
    )
    add_command("status", _show_status, warehouse_parser)
    add_command("unused", _list_unused_folders, warehouse_parser).add_argument(
        "--keep", type=int, default=7
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("location")
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except MalformedInputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
