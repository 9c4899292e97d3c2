"""Stage raw export files, load them into the warehouse and run jobs over them."""

import argparse
import dataclasses
import json
import logging
import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.config import Config, read_config
from starloom.errors import StarloomError
from starloom.plans.build import build, refresh
from starloom.plans.extract import extract
from starloom.plans.load import load_tables
from starloom.plans.publish import publish_tables
from starloom.quality.files import file_manifest, repeated_files, schema_drift
from starloom.queries.catalog import discover_jobs
from starloom.runtime.session import build_session
from starloom.sinks.jdbc import Database
from starloom.sinks.plain import open_table
from starloom.sources.cells import read_format
from starloom.sources.decoders import DECODERS
from starloom.sources.delivery import FolderDelivery
from starloom.staging.area import StagingArea
from starloom.warehouse.facts import retry_campaign_transactions
from starloom.warehouse.schema import TABLES_BY_NAME
from starloom.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

# Read the password from the environment to keep it out of process listings.
PASSWORD_VARIABLE = "STARLOOM_DB_PASSWORD"

_FILE_REPORTS = {
    "manifest": file_manifest,
    "drift": schema_drift,
    "repeated": repeated_files,
}
_DIRECTORY_HELP = {
    "source": "folder of raw files, with one subfolder per department",
    "staging": "folder of the staged tables",
    "warehouse": "folder of the warehouse tables",
    "archive": "folder with one Parquet table per feed, or a staging folder",
    "table": "folder of a staged or warehouse table",
}


def _staging(spark: SparkSession, args: argparse.Namespace) -> StagingArea:
    return StagingArea(spark, args.staging, args.config.staging, args.config.feeds)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.config.load, args.run_id)


def _print_reports(reports: Iterable[object]) -> None:
    for report in reports:
        print(json.dumps(dataclasses.asdict(report)))


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage every feed from its raw files."""
    _print_reports(extract(_staging(spark, args), FolderDelivery(spark, args.source)))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load warehouse tables from staging."""
    tables = [TABLES_BY_NAME[name] for name in args.tables]
    _print_reports(
        load_tables(_create_warehouse(spark, args), _staging(spark, args), tables)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the raw files and load all tables."""
    delivery = FolderDelivery(spark, args.source)
    result = build(delivery, _staging(spark, args), _create_warehouse(spark, args))
    _print_reports([*result.staged, *result.loaded])


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like build, but report what changed in each table."""
    delivery = FolderDelivery(spark, args.source)
    _print_reports(
        refresh(delivery, _staging(spark, args), _create_warehouse(spark, args))
    )


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append quarantined campaign offers whose order and campaign have since been loaded."""
    _print_reports(
        [
            retry_campaign_transactions(
                Warehouse(spark, args.warehouse, args.config.load)
            )
        ]
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish warehouse tables and their parent tables to a relational database, including keys."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    properties = {name: value for name, value in credentials.items() if value}
    database = Database(args.url, {**properties, **dict(args.property)})
    tables = [TABLES_BY_NAME[name] for name in args.tables]
    publish_tables(Warehouse(spark, args.warehouse), database, tables)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table into one Parquet directory and list the directories it no longer uses."""
    table = open_table(spark, args.table)
    table.compact()
    print(json.dumps({"folders": table.folders(), "unused": table.unused_folders()}))


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on raw files without staging them, or list the cells of files in a given format."""
    delivery = FolderDelivery(spark, args.source)
    feeds = args.config.feeds.values()
    allow_pickle = args.config.staging.allow_pickle
    if args.report in _FILE_REPORTS:
        result_df = _FILE_REPORTS[args.report](delivery, feeds, allow_pickle)
    else:
        result_df, skipped_df = read_format(delivery, args.report, feeds, allow_pickle)
        if args.skipped:
            skipped_df.write.parquet(args.skipped)
    _show_or_write(result_df, args.output)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job and show or write its result."""
    _show_or_write(discover_jobs()[args.job](spark, args.archive), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=_DIRECTORY_HELP[dir_arg])
        if {"source", "staging"} & set(dir_args) or handler is _retry:
            subparser.add_argument(
                "--config", type=read_config, default=Config(), help="TOML file"
            )
        if {"staging", "warehouse"} <= set(dir_args):
            subparser.add_argument(
                "--run-id", help="repeat a stopped run's id to resume it"
            )
        return subparser

    names = list(TABLES_BY_NAME)
    tables_kwargs = {
        "nargs": "+",
        "choices": names,
        "default": names,
        "metavar": "TABLE",
    }
    add_command("extract", _extract, "source", "staging")
    add_command("load", _load, "staging", "warehouse").add_argument(
        "--tables", **tables_kwargs
    )
    add_command("build", _build, "source", "staging", "warehouse")
    add_command("refresh", _refresh, "source", "staging", "warehouse")
    add_command("retry", _retry, "warehouse")
    add_command("compact", _compact, "table")

    publish_cmd = add_command("publish", _publish, "warehouse")
    publish_cmd.add_argument("url", help="JDBC address of the database")
    publish_cmd.add_argument(
        "--user", help=f"the password comes from ${PASSWORD_VARIABLE}"
    )
    publish_cmd.add_argument(
        "--property", nargs=2, action="append", default=[], help="for JDBC"
    )
    publish_cmd.add_argument("--tables", **tables_kwargs)

    run_cmd = add_command("run", _run_job, "archive")
    run_cmd.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of: %(choices)s"
    )
    inspect_cmd = add_command("inspect", _inspect, "source")
    inspect_cmd.add_argument("report", choices=[*_FILE_REPORTS, *DECODERS])
    inspect_cmd.add_argument(
        "--skipped", help="new folder for the list of a format's unusable files"
    )
    for cmd in (run_cmd, inspect_cmd):
        cmd.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args = _build_parser().parse_args(argv)
        args.run(build_session(), args)
    except StarloomError as error:
        logger.error("%s", error)
        return 1
    return 0
