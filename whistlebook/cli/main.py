"""The commands and their options."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from whistlebook.cli import commands
from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.operators.pages.discovery import DEFAULT_LOOKBACK_DAYS
from whistlebook.operators.warehouse.reports import METRICS, SORT_ORDERS
from whistlebook.plans.ingest import EmptyWorkListError
from whistlebook.queries.index import discover_queries
from whistlebook.session import build_session
from whistlebook.sources.exports import EXPORT_FORMATS

logger = logging.getLogger(__name__)

ArgumentAdder = Callable[[ArgumentParser], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if there was nothing to work on or if a data test failed."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.run is commands.profile and options.stored and options.between:
        parser.error(
            "stored profiles cover whole seasons, so --stored cannot go with --between"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("whistlebook").setLevel(logging.INFO)
    try:
        return options.run(build_session(options.master), options) or 0
    except (EmptyWorkListError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. Each command is named and described by its function in `commands`."""
    parser = ArgumentParser(
        prog="whistlebook", description="Football officiating analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], int | None], *shared: ArgumentAdder
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in shared:
            add_options(command)
        return command

    add(commands.backfill, _inputs, _warehouse, _seasons_and_rounds)
    add(commands.weekly, _inputs, _warehouse, _lookback)

    discover = add(commands.discover, _inputs, _warehouse, _selection, _result)
    discover.add_argument(
        "--write-manifest", metavar="DIR", help="also save the matches as a manifest"
    )

    ingest = add(commands.ingest, _inputs, _warehouse, _selection)
    ingest.add_argument(
        "--manifest",
        metavar="PATH",
        help="with no other mode, this list instead of manifest_entries",
    )
    ingest.add_argument(
        "--dry-run",
        metavar="DIR",
        help="export the pages here and leave the raw table alone",
    )
    ingest.add_argument(
        "--format",
        choices=EXPORT_FORMATS,
        default=EXPORT_FORMATS[0],
        help="of a dry run's export",
    )

    add(commands.land, _inputs, _warehouse, _result)
    add(commands.load, _inputs, _warehouse)
    publish = add(commands.publish, _warehouse)
    publish.add_argument(
        "--profiles",
        action="store_true",
        help="store every referee's profile pages from now on",
    )
    reextract = add(commands.reextract, _warehouse, _result)
    reextract.add_argument(
        "--into",
        required=True,
        metavar="DIR",
        help="the warehouse that gets the rebuilt table",
    )
    add(commands.quarantine, _warehouse, _result)
    add(commands.methodology, _warehouse, _result)
    add(commands.check, _warehouse)
    add(commands.update, _warehouse, _result)
    add(commands.compact, _warehouse)

    leaderboard = add(commands.leaderboard, _warehouse, _cut, _result)
    leaderboard.add_argument("--metric", choices=METRICS, default=next(iter(METRICS)))
    leaderboard.add_argument("--by", choices=SORT_ORDERS, default=SORT_ORDERS[0])
    add(commands.referees, _warehouse, _cut, _result)
    profile = add(commands.profile, _warehouse, _cut, _result)
    profile.add_argument("name", help="the referee's exact name")
    profile.add_argument(
        "--stored",
        action="store_true",
        help="look it up in the pages that publish stored",
    )
    add(commands.sql, _warehouse, _result).add_argument("statement")

    query = add(commands.query, _inputs, _result)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )

    stream = add(commands.stream, _inputs, _result)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--folder",
        required=True,
        metavar="DIR",
        help="where the job keeps its tables and checkpoint",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    return parser


def _inputs(command: ArgumentParser) -> None:
    command.add_argument(
        "--inputs", required=True, metavar="DIR", help="the folder of input tables"
    )


def _warehouse(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, metavar="DIR", help="the warehouse's folder"
    )
    command.add_argument(
        "--prefix", default="", help="put before the names of the warehouse's databases"
    )
    command.add_argument(
        "--source", default=DEFAULT_SOURCE, help="the site whose pages are used"
    )


def _seasons_and_rounds(command: ArgumentParser) -> None:
    command.add_argument(
        "--seasons",
        nargs="+",
        default=[],
        metavar="SEASON",
        help="such as 2025-26; by default all",
    )
    command.add_argument(
        "--rounds",
        nargs="+",
        default=[],
        type=int,
        metavar="N",
        help="only these rounds",
    )


def _lookback(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="by default, now",
    )
    command.add_argument(
        "--days-back",
        type=int,
        default=DEFAULT_LOOKBACK_DAYS,
        help="by default %(default)s",
    )


def _selection(command: ArgumentParser) -> None:
    command.add_argument(
        "--whole-seasons",
        action="store_true",
        help="every round in each season's calendar",
    )
    command.add_argument(
        "--recent", action="store_true", help="the rounds dated within the lookback"
    )
    _lookback(command)
    _seasons_and_rounds(command)
    command.add_argument(
        "--only-played",
        action="store_true",
        help="leave out matches that have not finished",
    )


def _cut(command: ArgumentParser) -> None:
    command.add_argument("--season", help="such as 2025-26; by default all")
    command.add_argument(
        "--between",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="only this range of rounds",
    )


def _result(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )
    command.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="otherwise, print this many of its rows",
    )
