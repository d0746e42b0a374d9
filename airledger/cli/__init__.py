"""Command-line interface. Each command is a thin wrapper around the library."""

import argparse
import logging
from collections.abc import Sequence

from airledger.cli import reading, streams, upkeep
from airledger.errors import DataQualityError, ConfigurationError
from airledger.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    description = (
        "Ingest aircraft state vectors, keep their marts current and analyse them."
    )
    parser = argparse.ArgumentParser("airledger", description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *upkeep.COMMANDS, *reading.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 on a data quality error, 2 on a configuration error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s [%(levelname)s] %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        args.run(build_session(f"airledger {args.command}"), args)
    except (DataQualityError, ConfigurationError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, DataQualityError) else 2
    return 0
