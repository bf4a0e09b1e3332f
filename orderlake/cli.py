"""The command line: refresh a warehouse or a database, query or copy the tables, or export scripts."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from orderlake import catalog
from orderlake.operators.static_data import upstream_rows
from orderlake.plans import refresh, relational, static, views
from orderlake.session import build_session
from orderlake.sources.database import Database
from orderlake.sources.dataset import read_upstream
from orderlake.sources.warehouse import MissingTableError, Warehouse

PASSWORD_ENV_VAR = "ORDERLAKE_JDBC_PASSWORD"

_COMMANDS_HELP = """words (in any order; others are ignored):
  static   load regions, systems and types from their INSERT scripts
  market   load the CSV dumps and remove repeated orders
  views    build the market summary from the stored orders
  all      run the three stages above
  help     show this text and change nothing
"""


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = _build_parser()
    args = parser.parse_intermixed_args(argv)
    uses_warehouse = refresh.select_stages(args.words) or args.sql
    if "help" in args.words or not (
        uses_warehouse or args.jdbc_url or args.export or _uses_database(args)
    ):
        parser.print_help()
        return 0
    if not args.warehouse and (
        uses_warehouse or args.jdbc_url and not _uses_database(args)
    ):
        parser.error("--warehouse is required")
    if _uses_database(args) and not args.jdbc_url:
        parser.error("--jdbc-url is required")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        _run(build_session(), args)
    except (
        AnalysisException,
        FileNotFoundError,
        MissingTableError,
        refresh.RefreshError,
    ) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _uses_database(args: argparse.Namespace) -> bool:
    """Return whether the command builds in or reads from the database, rather than publishing the warehouse to it."""
    build_requested = args.jdbc_build or args.jdbc_load or args.jdbc_views
    return bool(build_requested or args.export and not args.upstream)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    credentials = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        spark,
        args.jdbc_url,
        {key: value for key, value in credentials.items() if value is not None},
    )
    if args.export:
        if args.upstream:
            upstream = read_upstream(spark, args.upstream)
        else:
            upstream = relational.read_upstream(database, args.upstream_schema)
        static.export_scripts(upstream_rows(*upstream), args.export)
    if args.warehouse:
        _run_in_warehouse(spark, args, database)
    if args.jdbc_load:
        relational.refresh_database(database, views.read_orders(spark, args.jdbc_load))
    if args.jdbc_build:
        relational.build(database, args.jdbc_build, args.upstream_schema)
    elif args.jdbc_views and not args.jdbc_load:
        relational.build_summary(database)


def _run_in_warehouse(
    spark: SparkSession, args: argparse.Namespace, database: Database
) -> None:
    scripts = static.find_scripts(spark, args.scripts)
    locations = refresh.Locations(args.warehouse, args.dumps, scripts, args.orders)
    refresh.run(
        spark, args.words, locations, refresh.make_reject_limit_check(args.max_rejects)
    )

    snapshot = Warehouse(spark, args.warehouse).snapshot()
    if args.jdbc_url and not _uses_database(args):
        relational.publish(snapshot, database)
    if args.sql:
        snapshot.create_views(catalog.MAIN_TABLES + catalog.AUDIT_TABLES)
        result = spark.sql(args.sql)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderlake",
        description=__doc__,
        epilog=_COMMANDS_HELP,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("words", nargs="*", help="the stages to run")
    parser.add_argument("--warehouse", help="folder that holds the tables")
    parser.add_argument(
        "--dumps",
        default="dump.csv",
        help="file, folder or pattern (default: %(default)s)",
    )
    parser.add_argument(
        "--max-rejects",
        type=float,
        default=1,
        help="stop if a larger share of lines is bad",
    )
    parser.add_argument(
        "--scripts",
        default=".",
        help="folder of regions.sql, systems.sql, types.sql or an export",
    )
    parser.add_argument(
        "--orders",
        help="table name or Parquet path for views to read instead of the warehouse",
    )
    parser.add_argument(
        "--sql", help="then run this query over the tables and show its first rows"
    )
    parser.add_argument(
        "--output",
        help="write the whole result of --sql to this new Parquet folder instead",
    )
    parser.add_argument(
        "--export",
        help="first write the upstream tables as INSERT scripts to this folder",
    )
    parser.add_argument(
        "--upstream", help="dataset folder for --export to read instead of the database"
    )
    parser.add_argument(
        "--upstream-schema", help="database schema that holds the upstream tables"
    )
    parser.add_argument(
        "--jdbc-url",
        help="a database; the tables are copied to it unless another option uses it",
    )
    parser.add_argument(
        "--jdbc-build",
        help="rebuild the database's static tables and summary, with scripts kept here",
    )
    parser.add_argument(
        "--jdbc-load",
        help="rebuild the database's orders and summary from this table or path",
    )
    parser.add_argument(
        "--jdbc-views",
        action="store_true",
        help="rebuild the database's summary from its orders",
    )
    parser.add_argument(
        "--jdbc-user",
        help=f"database user; the password is read from {PASSWORD_ENV_VAR}",
    )
    return parser
