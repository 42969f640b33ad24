"""Command-line interface: one subcommand per report, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from officepulse.catalog import Report, live_jobs, reports
from officepulse.periods import RUN_DAY, Period
from officepulse.rules import COLLATIONS, Conventions
from officepulse.session import build_session
from officepulse.sources.database import Database, DatabaseView, connect
from officepulse.sources.dumps import dump_rows, restore_rows
from officepulse.sources.outputs import publish_table
from officepulse.sources.table_copy import TableCopy
from officepulse.sources.tables import Tables

# Commands that transfer a full table of any schema, with help text for their source and target.
_IN_DATABASE = "DATABASE:TABLE, where the table may have a schema"
_IN_FOLDER = "a dump's folder"
_TRANSFER_COMMANDS = {
    "copy_table": (
        "Copy a table between databases, all or nothing.",
        _IN_DATABASE,
        _IN_DATABASE,
    ),
    "dump_table": (
        "Dump a database table as comma-separated text.",
        _IN_DATABASE,
        _IN_FOLDER,
    ),
    "restore_table": (
        "Load a dump into a new table, all or nothing.",
        _IN_FOLDER,
        _IN_DATABASE,
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, or a session with the recommended config if omitted."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(args.master, dict(args.conf))
    with ExitStack() as exit_stack:
        if args.command in _TRANSFER_COMMANDS:
            _run_transfer(spark, args, exit_stack)
        elif args.command == "follow":
            _run_streaming_job(_tables(spark, args, exit_stack), args)
        else:
            _run_report(reports()[args.command], _tables(spark, args, exit_stack), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "officepulse", description="Contact reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    follow = subparsers.add_parser(
        "follow", help="Run a live job over the folders of its feeds."
    )
    follow.add_argument("job", choices=sorted(live_jobs()))
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    _add_common_options(follow)
    for name, (summary, *location_help) in _TRANSFER_COMMANDS.items():
        transfer = subparsers.add_parser(name, help=summary, description=summary)
        for arg_name, help_text in zip(("origin", "target"), location_help):
            transfer.add_argument(arg_name, help=help_text)
        if location_help[0] == _IN_DATABASE:
            transfer.add_argument(
                "--split-by", nargs="+", default=[], help="columns to slice by"
            )
            _add_parameter(transfer, "slices", TableCopy.slices)
        _add_session_options(transfer)
    for name, report in sorted(reports().items()):
        description = re.sub(r":\w+:(?=`)|`", "", inspect.getdoc(report))
        report_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_options(report_parser)
        for parameter, default in _get_parameter_defaults(report).items():
            _add_parameter(report_parser, parameter, default)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="folder to deliver to")
    parser.add_argument("--landing", help="folder holding exports/ and contacts/")
    parser.add_argument(
        "--from-database",
        metavar="TABLE=DATABASE:VIEW[:SPLIT_COLUMN]...",
        help="read a source table from a configured database",
        **_key_value_arg_options(),
    )
    parser.add_argument(
        "--matching",
        choices=list(COLLATIONS),
        default=Conventions.matching,
        help="loose ignores case and trailing spaces in task statuses and list titles",
    )
    _add_session_options(parser)


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        help="a Spark setting",
        **_key_value_arg_options(),
    )


def _key_value_arg_options() -> dict[str, Any]:
    return {"action": "append", "default": [], "type": _parse_key_value}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_parameter_defaults(function: Any) -> dict[str, Any]:
    """Return the non-None parameter defaults of a report or job, keyed by parameter name."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
        if parameter.default not in (inspect.Parameter.empty, None)
    }


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a parameter's options. By default ``run_day`` is today and periods end relative to it."""
    if isinstance(default, Period):
        _add_parameter(parser, "start", default.start)
        _add_parameter(parser, "end", date.today() - (RUN_DAY - default.end))
        return
    if isinstance(default, bool):
        kwargs: dict[str, Any] = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": date.fromisoformat if isinstance(default, date) else type(default)
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=date.today() if name == "run_day" else default,
        help="default: %(default)s",
        **kwargs,
    )


def _database(spark: SparkSession, db_name: str, exit_stack: ExitStack) -> Database:
    if Database.configured(spark, db_name) is None:
        raise SystemExit(f"no database named {db_name} is configured")
    return exit_stack.enter_context(connect(spark, db_name))


def _tables(
    spark: SparkSession, args: argparse.Namespace, exit_stack: ExitStack
) -> Tables:
    views = {}
    for table, view_spec in args.from_database:
        db_name, view, *partition_cols = view_spec.split(":")
        views[table] = DatabaseView(
            _database(spark, db_name, exit_stack), view, partition_cols
        )
    tables = Tables.from_folder(spark, args.source, landing=args.landing, views=views)
    return tables.matching(args.matching)


def _run_transfer(
    spark: SparkSession, args: argparse.Namespace, exit_stack: ExitStack
) -> None:
    def resolve_table(table_spec: str) -> tuple[Database, str]:
        db_name, table = table_spec.split(":", 1)
        return _database(spark, db_name, exit_stack), table

    if args.command == "restore_table":
        database, table = resolve_table(args.target)
        database.create_table(restore_rows(spark, args.origin), table)
        return
    (database, table), partitioning = resolve_table(args.origin), (
        args.split_by,
        args.slices,
    )
    if args.command == "dump_table":
        dump_rows(database.read_table(table, *partitioning), args.target)
    else:
        TableCopy(database, table, *resolve_table(args.target), *partitioning).run()


def _run_report(report: Report, tables: Tables, args: argparse.Namespace) -> None:
    """Run a report and publish it under its name. Jobs that take ``output`` publish their own."""
    params = {
        name: Period(args.start, args.end) if name == "period" else getattr(args, name)
        for name in _get_parameter_defaults(report)
    }
    if "output" in inspect.signature(report).parameters:
        report(tables.spark, tables, output=args.output, **params)
    else:
        result_df = report(tables.spark, tables, **params)
        publish_table(result_df, f"{args.output}/{args.command}")


def _run_streaming_job(tables: Tables, args: argparse.Namespace) -> None:
    job_class = live_jobs()[args.job]
    clock_kwargs = (
        {"today": date.today} if "today" in _get_parameter_defaults(job_class) else {}
    )
    job = job_class(tables, args.output, **clock_kwargs)
    if args.every is None:
        job.catch_up(job.source_streams())
    else:
        job.start(job.source_streams(), processingTime=args.every)
        tables.spark.streams.awaitAnyTermination()
