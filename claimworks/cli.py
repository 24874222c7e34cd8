"""Command-line interface: `python -m claimworks <command> --input <folder> ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators import drill_through
from claimworks.operators.drill_through import ClaimFilter
from claimworks.operators.measures import MEASURES
from claimworks.operators.rows import union_all
from claimworks.plans import export, warehouse
from claimworks.plans.intake import split_csv_files
from claimworks.queries.catalog import named_queries
from claimworks.schema import WAREHOUSE_TABLES
from claimworks.session import build_session
from claimworks.sources import jdbc
from claimworks.sources.extracts import write_csv
from claimworks.sources.storage import checkpoint, store
from claimworks.sources.tables import Warehouse, open_tables

# Secrets are read from the environment, which keeps them out of process listings.
PASSWORD_VARIABLE = "CLAIMWORKS_JDBC_PASSWORD"
SECRET_VARIABLE = "CLAIMWORKS_PSEUDONYM_SECRET"


def load_warehouse(
    spark: SparkSession,
    folder: str,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    exact_amounts: bool = False,
    max_refused: float = 1.0,
    max_shrinkage: float = 1.0,
) -> DataFrame:
    """Validate a folder of CSV extracts and run a full refresh of the warehouse."""
    limits = warehouse.LoadLimits(max_refused, max_shrinkage)
    return warehouse.load_warehouse(
        spark, folder, output, calendar, float_noise=not exact_amounts, limits=limits
    )


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """List published warehouse loads with their row counts, newest first."""
    return warehouse.load_history(spark, folder)


def withdraw_load(spark: SparkSession, folder: str, load: str) -> DataFrame:
    """Roll back a warehouse load so that readers see the previous one."""
    Warehouse(spark, folder, load).withdraw()
    return warehouse.load_history(spark, folder)


def drill_through_claims(
    spark: SparkSession, folder: str, chosen: ClaimFilter
) -> DataFrame:
    """List the warehouse claims that match a filter, with their lines and responses."""
    return drill_through.drill_through_claims(Warehouse(spark, folder), chosen)


def load_database(
    spark: SparkSession,
    folder: str,
    database: jdbc.Database,
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE,
    connections: int = jdbc.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Overwrite the dimension and fact tables in a relational database with those in a folder."""
    tables = open_tables(spark, folder)
    table_specs = export.star_tables(tables)
    loaded_tables = export.export_to_database(
        tables, database, table_specs, batch_size, connections
    )
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in loaded_tables.items()
    )


def sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the tables in a folder."""
    for name, df in open_tables(spark, folder).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _get_commands() -> dict[str, Callable[..., DataFrame]]:
    load_commands = (split_csv_files, load_warehouse, load_history, withdraw_load)
    commands = (*load_commands, drill_through_claims, load_database, sql)
    return named_queries() | {function.__name__: function for function in commands}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimworks",
        description="Medical claims jobs on Spark. @FILE reads further options, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in _get_commands().items():
        summary = inspect.getdoc(function).splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), function
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    """Add the common CLI options and those that match the command function's signature."""
    parameters = inspect.signature(function).parameters

    def add_flag(parameter: str, flag: str, **kwargs) -> None:
        if parameter in parameters:
            kwargs.setdefault(
                "required", parameters[parameter].default is inspect.Parameter.empty
            )
            parser.add_argument(flag, **kwargs)

    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument("--input", required=True, help="the folder to read")
    add_flag("output", "--output", help="the folder for what the job stores")
    add_flag(
        "calendar",
        "--first-day",
        **date_opts,
        default=DEFAULT_CALENDAR.first_day,
        help="first day",
    )
    add_flag(
        "calendar",
        "--as-of",
        **date_opts,
        default=DEFAULT_CALENDAR.as_of,
        help="last day",
    )
    add_flag(
        "calendar",
        "--holidays",
        **date_opts,
        nargs="*",
        help="in place of the usual four a year",
    )
    add_flag(
        "chosen",
        "--served-from",
        **date_opts,
        required=False,
        help="the first day of service",
    )
    add_flag(
        "chosen",
        "--served-to",
        **date_opts,
        required=False,
        help="the last day of service",
    )
    add_flag("chosen", "--payers", type=int, nargs="+", required=False, metavar="KEY")
    add_flag(
        "chosen", "--providers", type=int, nargs="+", required=False, metavar="KEY"
    )
    add_flag("chosen", "--statuses", nargs="+", required=False, metavar="STATUS")
    add_flag(
        "close_at",
        "--close-at",
        type=datetime.fromisoformat,
        help="not the latest arrival",
    )
    add_flag(
        "min_group_size",
        "--min-group-size",
        type=int,
        help="patients who must look alike",
    )
    add_flag(
        "exact_amounts",
        "--exact-amounts",
        action="store_true",
        help="refuse 12.3499999",
    )
    add_flag(
        "max_refused",
        "--max-refused",
        type=float,
        help="share of a table in the quarantine",
    )
    add_flag(
        "max_shrinkage",
        "--max-shrinkage",
        type=float,
        help="share lost since the last load",
    )
    add_flag("load", "--load", help="its name, as load_history gives it")
    add_flag(
        "cutoff",
        "--cutoff",
        **date_opts,
        help="learn from before this day and predict from it on",
    )
    add_flag(
        "interval",
        "--interval",
        help='keep running, with a batch every "5 minutes" or so',
    )
    add_flag("statement", "--statement", help="the tables go by their plain names")
    add_flag(
        "database",
        "--jdbc-url",
        help=f"the database; its password is ${PASSWORD_VARIABLE}",
    )
    add_flag("database", "--jdbc-user", required=False)
    add_flag("batch_size", "--batch-size", type=int, help="rows per insert")
    add_flag(
        "connections", "--connections", type=int, help="how many tasks write at once"
    )
    add_flag("table", "--table", choices=[table.name for table in WAREHOUSE_TABLES])
    add_flag(
        "attributes",
        "--attributes",
        nargs="+",
        help="columns, or paths such as payer.payer_id",
    )
    add_flag("names", "--measures", dest="names", nargs="+", choices=MEASURES)
    add_flag(
        "by",
        "--by",
        nargs="*",
        metavar="ATTRIBUTE",
        help="what to slice by; nothing for totals",
    )
    add_flag(
        "where", "--where", help="a SQL condition on the claim's columns and attributes"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to FOLDER/<command>"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="unless saving"
    )
    parser.add_argument(
        "--expect-empty", action="store_true", help="fail if the result has rows"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )


def _build_kwargs(args: argparse.Namespace, function: Callable[..., DataFrame]) -> dict:
    kwargs = {**vars(args), "loaded_at": datetime.now(UTC)}
    if "as_of" in args:
        kwargs["calendar"] = Calendar.spanning(args.first_day, args.as_of)
    if kwargs.get("holidays") is not None:
        kwargs["calendar"] = Calendar(args.first_day, args.as_of, tuple(args.holidays))
    if kwargs.get("jdbc_url"):
        password = os.environ.get(PASSWORD_VARIABLE)
        kwargs["database"] = jdbc.Database(args.jdbc_url, args.jdbc_user, password)
    if "served_from" in args:
        kwargs["chosen"] = ClaimFilter(
            *(kwargs[field.name] for field in fields(ClaimFilter))
        )
    kwargs["secret"] = os.environ.get(SECRET_VARIABLE)
    parameters = inspect.signature(function).parameters
    return {name: kwargs[name] for name in parameters if kwargs.get(name) is not None}


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save is None:
        result_df.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result_df, args.save, args.command)
    else:
        store(result_df, args.save, args.command)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimworks").setLevel(logging.INFO)

    function = _get_commands()[args.command]
    result_df = function(
        build_session(args.master), args.input, **_build_kwargs(args, function)
    )
    if args.expect_empty:
        result_df = checkpoint(result_df)
    _output_result(result_df, args)
    if args.expect_empty and not result_df.isEmpty():
        raise SystemExit(f"{args.command} returned rows")
