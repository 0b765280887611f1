"""The command line: ``python -m flightops --help``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightops.dictionary.export import export_dictionary, exported_overview
from flightops.dictionary.profile import describe_tables
from flightops.functions.times import get_current_time
from flightops.plans import archive, precheck, repair, requests
from flightops.plans.etl import load_and_apply_requests, load_and_document
from flightops.plans.load import Load
from flightops.plans.migrate import import_tables
from flightops.reports import manifests, sql_api
from flightops.session import build_session
from flightops.sources.csv_text import read_csv_text
from flightops.sources.delivery import add_line_numbers, check_files, read_sources
from flightops.sources.jdbc import Connection
from flightops.storage.database import Database, open_tables
from flightops.storage.exports import Export
from flightops.streaming.jobs import JOBS
from flightops.streaming.sink import MAX_BYTES_PER_BATCH, table_or_empty

_QUERY_MODULES = (
    "reports.queries",
    "reports.listings",
    "dictionary.queries",
    "plans.queries",
    "plans.previews",
    "network.queries",
    "estimates.queries",
    "models.queries",
)
_CHECKS = {
    "cells": lambda _, sources, schema: precheck.check_cells(sources, schema),
    "references": precheck.check_foreign_keys,
    "keys": precheck.find_key_conflicts,
}
_REPAIRS = {"orphans": repair.quarantine_orphans, "doubles": repair.remove_double_loads}
_MAX_DISPLAY_ROWS = 30


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of a session and a data folder that returns a DataFrame, by name."""
    found = {}
    for module in _QUERY_MODULES:
        for name, function in inspect.getmembers(
            import_module(f"flightops.{module}"), inspect.isfunction
        ):
            signature = inspect.signature(function)
            takes_folder = list(signature.parameters) == ["spark", "data_dir"]
            if (
                takes_folder
                and signature.return_annotation == "DataFrame"
                and not name.startswith("_")
            ):
                found[name] = function
    return found


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery folder, then export the data dictionary."""
    return load_and_document(
        spark, args.source, args.database, args.output, args.clock, args.name
    )


def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery folder, then apply its flight and boarding requests. Their answers go to the output folder."""
    load = Load(
        Database.create(spark, args.database), args.output, args.clock, args.name
    )
    return load_and_apply_requests(load, args.source, args.counter).report


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a delivery folder's files, cells, references or unique keys, without loading it."""
    tables = open_tables(spark, args.database)
    if args.check == "files":
        return check_files(spark, args.source, tables.schema)
    return _CHECKS[args.check](
        tables, read_sources(spark, args.source, tables.schema), tables.schema
    )


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine orphan rows, or remove flights and boardings that are stored twice."""
    return _REPAIRS[args.repair](Database(spark, args.database))


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move the flights before a day, with all that hangs on them, to the monthly archive."""
    database = Database(spark, args.database)
    archive.archive_flights(database, args.before)
    return archive.compute_archive_totals(database.snapshot())


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the tables of a relational database. The connection is a JSON file with "url" and "properties"."""
    database = Database.create(spark, args.database)
    import_tables(
        database,
        Connection(**json.loads(Path(args.connection).read_text())),
        args.table,
    )
    return describe_tables(database.snapshot())


def _dictionary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the data dictionary."""
    export = Export(spark, args.output)
    if args.all_tables:
        return export_dictionary(
            Database(spark, args.database).discover(), export, undeclared=True
        )
    export_dictionary(open_tables(spark, args.database), export)
    return exported_overview(export)


def _manifests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the passenger manifests of all dates, or of some."""
    export = Export(spark, args.output)
    manifests.publish_manifests(open_tables(spark, args.database), export, args.date)
    return manifests.manifest_totals(export)


def _board(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a CSV of boarding requests."""
    lines = add_line_numbers(read_csv_text(spark, args.requests))
    result = requests.process_boardings(
        Database(spark, args.database), lines, args.clock, args.counter
    )
    print(f"counter: {result.counter}")
    return result.decisions


def _register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the flights of a CSV of requests."""
    lines = add_line_numbers(read_csv_text(spark, args.requests))
    return requests.register_flights(Database(spark, args.database), lines, args.clock)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that have arrived since its last run, and show its table."""
    database = Database(spark, args.database)
    job = JOBS[args.job]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.writer(database, args.folders, args.batch_bytes).trigger(
        **trigger
    ).start().awaitTermination()
    return table_or_empty(database.snapshot(), job.table, "sin_filas string")


def _unused(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the table files that the latest version does not use."""
    return Database(spark, args.database).unused_files()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables, views and table functions."""
    tables = open_tables(spark, args.database)
    sql_api.register_views(tables)
    sql_api.register_functions(spark, tables)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    return discover_queries()[args.query](spark, args.database)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flightops", description="Loads and reports for airport operations data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], DataFrame], *positional: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for name in ("database", *positional):
            sub.add_argument(name)
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing its top",
        )
        sub.set_defaults(run=run)
        return sub

    load, daily = (command(run, "source", "output") for run in (_load, _daily))
    for loader in (load, daily):
        loader.add_argument(
            "--name",
            help="the load's name; give it again to finish a load that was stopped",
        )
    command(_check, "source").add_argument("check", choices=["files", *_CHECKS])
    command(_repair).add_argument("repair", choices=_REPAIRS)
    command(_archive).add_argument("before", type=date.fromisoformat)
    board = command(_board, "requests")
    for boarder in (daily, board):
        boarder.add_argument(
            "--counter",
            type=int,
            default=0,
            help="the boarding counter before the first request",
        )
    for writer in (load, daily, board, command(_register, "requests")):
        writer.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            default=get_current_time(),
            help="default: now",
        )
    command(_import, "connection").add_argument(
        "--table", action="append", help="default: all declared tables"
    )
    command(_dictionary, "output").add_argument(
        "--all-tables", action="store_true", help="include undeclared ones"
    )
    command(_manifests, "output").add_argument(
        "--date", type=date.fromisoformat, action="append"
    )
    stream = command(_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "folders",
        nargs="+",
        help="where files arrive; bag_matches takes the bags', then the scans'",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BYTES_PER_BATCH,
        help="later files wait for the next batch",
    )
    command(_unused)
    command(_sql, "statement")
    command(_query).add_argument(
        "query", choices=sorted(discover_queries()), metavar="query", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load stored nothing for invalid masters or a lost source."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightops").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return int(args.run in (_load, _daily) and not result.first().confirmado)
