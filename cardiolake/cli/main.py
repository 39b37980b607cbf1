"""CLI argument parsing and command dispatch."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cardiolake
from cardiolake.catalog import AREAS, get_area_queries
from cardiolake.cli import ingest, models, reports, streams
from cardiolake.cli.command import Command
from cardiolake.functions.strict_json import to_json_line
from cardiolake.operators.layout import collect_bounded
from cardiolake.session import build_session
from cardiolake.sources import files

COMMANDS = (*ingest.COMMANDS, *models.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)
MAX_PRINTED_ROWS = 10_000


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="cardiolake", description=cardiolake.__doc__)
    parser.add_argument(
        "--master", help="the Spark master; default: that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for option in command.options:
            subparser.add_argument(option.flag, **option.details)
    subparsers.add_parser("jobs", help="List the named jobs.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON lines, or write it as Parquet if ``--output`` is set."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardiolake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    _validate_paths(spark, args.command, args)
    result = args.command.run(spark, args)
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        _print_rows(result)


def _validate_paths(
    spark: SparkSession, command: Command, args: argparse.Namespace
) -> None:
    """Exit if a path that the command overwrites overlaps any of its other path options."""
    path_options = [option for option in command.options if option.is_location]
    for target, other in permutations(path_options, 2):
        if target.is_replaced and files.overlap(
            spark, target.value(args), other.value(args)
        ):
            raise SystemExit(
                f"{target.flag} is replaced, so it must lie apart from {other.flag}"
            )


def _print_rows(df: DataFrame) -> None:
    lines = df.select(to_json_line(F.struct("*")))
    for (line,) in collect_bounded(
        lines, MAX_PRINTED_ROWS, "rows to print; use --output"
    ):
        print(line)


def _list_jobs() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:28}{inspect.getdoc(query)}")
