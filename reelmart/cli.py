"""Command-line interface for listing plans, running a plan and querying a warehouse with SQL."""

import argparse
import ast
import inspect
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.registry import PLANS
from reelmart.session import build_session
from reelmart.sources import folders
from reelmart.sources.warehouse import Warehouse, WarehouseError
from reelmart.workflows.reporting import publish_views, publishable_views


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
        return
    if arguments.command == "run":
        if arguments.plan not in PLANS:
            parser.error(f"there is no plan {arguments.plan!r}; `list` shows them all")
        if (
            arguments.warehouse
            and "warehouse" not in inspect.signature(PLANS[arguments.plan]).parameters
        ):
            parser.error(
                f"{arguments.plan} writes nothing; to query a warehouse, give it as the data folder"
            )

    try:
        result_df = arguments.action(build_session(arguments.master), arguments)
    except* (AnalysisException, FileNotFoundError, WarehouseError) as errors:
        parser.exit(1, _summarize_error(errors))
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=60)


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = dict(arguments.set)
    if arguments.warehouse:
        options["warehouse"] = Warehouse(spark, arguments.warehouse)
    return PLANS[arguments.plan](spark, arguments.data_dir, **options)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if not folders.exists(spark, arguments.warehouse):
        raise FileNotFoundError(f"there is no warehouse at {arguments.warehouse}")
    warehouse = Warehouse(spark, arguments.warehouse)
    # Without a metastore, views do not persist across sessions.
    if not spark.catalog.databaseExists("reporting"):
        publish_views(warehouse, publishable_views(warehouse))
    return warehouse.sql(arguments.query)


def _summarize_error(error: BaseException) -> str:
    """Format one line per error, since several branches of a build may fail concurrently."""
    if isinstance(error, BaseExceptionGroup):
        return "".join(map(_summarize_error, error.exceptions))
    return f"{str(error).splitlines()[0]}\n"


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse `name=value`, evaluating the value as a Python literal and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    common_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows of the result to show (default: 20)",
    )

    parser = argparse.ArgumentParser(
        prog="reelmart", description="A film and country indicator warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all plans")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a plan"
    )
    run_parser.add_argument("plan")
    run_parser.add_argument(
        "data_dir", help="a folder of staged tables and deliveries, or a warehouse"
    )
    run_parser.add_argument(
        "--warehouse",
        help="the warehouse folder to write to (default: a temporary one)",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a plan's option",
    )
    run_parser.set_defaults(action=_run_plan)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run Spark SQL over a warehouse"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")
    sql_parser.set_defaults(action=_run_sql)
    return parser
