"""Commands for scheduled batch jobs: mart refreshes and history table maintenance."""

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from airledger.cli.options import (
    DATA_OPTION,
    DATABASE_OPTION,
    MART_PREFIX_OPTION,
    RANKS_OPTION,
    TOPIC_OPTION,
    Command,
    Option,
    month,
)
from airledger.errors import ConfigurationError
from airledger.plans.ingest.monthly_store import DECLARED_MONTHS, MonthlyPartitionStore
from airledger.plans.ingest.upkeep import (
    insert_missing,
    repair_poll_dates,
    store_compacted,
)
from airledger.plans.marts.backfill import history_of
from airledger.plans.marts.layer import GoldLayer
from airledger.plans.marts.serving import MartMirror
from airledger.sources.derby import open_database
from airledger.sources.folders import Folder
from airledger.sources.tables import history_table, quarantine_table, read_history
from airledger.sources.topics import open_topic

log = logging.getLogger(__name__)


def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Refresh the six live marts from the history, and copy them to a database if one is given."""
    layer = GoldLayer.of_data_folder(spark, args.data, args.ranks)
    layer.refresh(history_table(spark, args.data))
    if args.database:
        MartMirror(
            open_database(spark, args.database), layer, args.mart_prefix
        ).update()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill per-poll marts for the given days (default: all), overwriting only those days."""
    layer = GoldLayer.of_data_folder(spark, args.data, args.ranks)
    for mart in map(history_of, layer.marts):
        mart.backfill(read_history(spark, args.data), layer.path, args.days)
        log.info("%s is written", mart.name)


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Replay the whole topic and insert records that are missing from the history."""
    records_df = open_topic(spark, args.topic).read()
    insert_missing(
        records_df, history_table(spark, args.data), quarantine_table(spark, args.data)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the history deduplicated by aircraft and poll. The source is unchanged."""
    store_compacted(read_history(spark, args.data), args.output)


def repair_dates(spark: SparkSession, args: Namespace) -> None:
    """Copy the history to a new data folder, with every row in its correct UTC date partition."""
    target_table = history_table(spark, args.output)
    _raise_if_exists(target_table.folder)
    repair_poll_dates(read_history(spark, args.data), target_table).filter(
        "moved"
    ).show()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy the history to a new store with declared monthly partitions and a default partition."""
    _raise_if_exists(Folder(spark, args.output))
    store = MonthlyPartitionStore(spark, args.output, args.months)
    store.append(read_history(spark, args.data))
    store.contents().orderBy("partition_name").show(len(args.months) + 1)


def roll_over(spark: SparkSession, args: Namespace) -> None:
    """Add an archive's next monthly partition and split its default partition by month."""
    if not Folder(spark, args.archive).exists():
        raise ConfigurationError(f"there is no archive at {args.archive}")
    store = MonthlyPartitionStore(spark, args.archive, table=args.table)
    store.roll_over().orderBy("partition_name").show(len(store.months()) + 1)


def _raise_if_exists(folder: Folder) -> None:
    if folder.exists():
        raise ConfigurationError(
            f"{folder.path} exists already; a second copy would double its rows"
        )


_OUTPUT_OPTION = Option(
    "--output", required=True, metavar="FOLDER", help="where to write"
)
_DAYS_OPTION = Option(
    "--days", type=date.fromisoformat, nargs="+", default=(), metavar="YYYY-MM-DD"
)
_MONTHS_OPTION = Option(
    "--months", type=month, nargs="+", default=DECLARED_MONTHS, metavar="YYYY-MM"
)

COMMANDS = (
    Command(
        refresh_marts, DATA_OPTION, RANKS_OPTION, DATABASE_OPTION, MART_PREFIX_OPTION
    ),
    Command(backfill, DATA_OPTION, _DAYS_OPTION, RANKS_OPTION),
    Command(catch_up, DATA_OPTION, TOPIC_OPTION),
    Command(compact, DATA_OPTION, _OUTPUT_OPTION),
    Command(repair_dates, DATA_OPTION, _OUTPUT_OPTION),
    Command(archive, DATA_OPTION, _OUTPUT_OPTION, _MONTHS_OPTION),
    Command(
        roll_over,
        Option(
            "--archive",
            required=True,
            metavar="FOLDER",
            help="what archive has written",
        ),
        Option(
            "--table",
            default="bronze.states",
            help="the table that the SQL scripts name",
        ),
    ),
)
