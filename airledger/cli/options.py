"""Helpers for declaring CLI commands, and shared command options."""

import argparse
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from airledger.plans.marts.measures import DEFAULT_RANKS


class Option:
    """A CLI argument: its name and the keyword arguments for ``add_argument``."""

    def __init__(self, name: str, **kwargs) -> None:
        self.name = name
        self.details = kwargs


class Command:
    """A subcommand whose name and help text come from a function's name and docstring."""

    def __init__(
        self,
        run: Callable[[SparkSession, argparse.Namespace], None],
        *options: Option,
        epilog: str | None = None,
    ) -> None:
        self.run = run
        self.options = options
        self.epilog = epilog

    def add_to(self, subparsers) -> None:
        """Register the command as a subparser."""
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"),
            help=get_doc_summary(self.run),
            description=get_doc_summary(self.run),
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in self.options:
            parser.add_argument(option.name, **option.details)
        parser.set_defaults(run=self.run)


def get_doc_summary(obj: object) -> str:
    """Return the first line of an object's docstring, without double backticks."""
    return obj.__doc__.strip().splitlines()[0].replace("``", "")


def epoch(text: str) -> int:
    """Parse an integer or ISO timestamp into epoch seconds. The time zone defaults to UTC."""
    if text.lstrip("-").isdigit():
        return int(text)
    timestamp = datetime.fromisoformat(text)
    return int(timestamp.replace(tzinfo=timestamp.tzinfo or UTC).timestamp())


def month(text: str) -> date:
    """Parse YYYY-MM into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


DATA_OPTION = Option("--data", required=True, metavar="FOLDER", help="the data folder")
TOPIC_OPTION = Option(
    "--topic", required=True, help="kafka://<servers>/<name>, or a folder"
)
RANKS_OPTION = Option(
    "--ranks",
    type=int,
    default=DEFAULT_RANKS,
    help="how many of the fastest aircraft to list (default: %(default)s)",
)
DATABASE_OPTION = Option(
    "--database", metavar="FILE", help="a JSON file with JDBC connection settings"
)
MART_PREFIX_OPTION = Option(
    "--mart-prefix",
    default="gold_live.",
    help="what the marts' database tables start with (default: %(default)s)",
)
