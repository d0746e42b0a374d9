"""Streaming commands that run the topic's producer and consumers."""

from argparse import Namespace

from pyspark.sql import SparkSession

from airledger.cli.options import (
    DATA_OPTION,
    DATABASE_OPTION,
    MART_PREFIX_OPTION,
    RANKS_OPTION,
    TOPIC_OPTION,
    Command,
    Option,
    get_doc_summary,
)
from airledger.errors import ConfigurationError
from airledger.plans.marts.board import EmergencyBoard
from airledger.plans.marts.layer import GoldLayer
from airledger.plans.marts.serving import MartMirror
from airledger.sources.derby import open_database
from airledger.sources.partitions import bronze_definition
from airledger.sources.topics import open_topic
from airledger.streaming.bronze import BronzeConsumer, EmergencyArchive
from airledger.streaming.consumer import (
    DEFAULT_TRIGGER_INTERVAL,
    Consumer,
    StreamSettings,
    await_stream,
)
from airledger.streaming.database import DatabaseConsumer
from airledger.streaming.gold import BoardConsumer, GoldConsumer
from airledger.streaming.lane import run_lane, start_producer
from airledger.streaming.punctual import DedupConsumer, PhaseWindowConsumer
from airledger.streaming.revising import (
    AlertConsumer,
    FollowUpConsumer,
    SlidingCountConsumer,
)
from airledger.streaming.sessions import SessionConsumer

CONSUMERS = {
    "bronze": BronzeConsumer,
    "database": DatabaseConsumer,
    "gold": GoldConsumer,
    "board": BoardConsumer,
    "emergencies": EmergencyArchive,
    "dedup": DedupConsumer,
    "phase-windows": PhaseWindowConsumer,
    "sliding-counts": SlidingCountConsumer,
    "sessions": SessionConsumer,
    "alerts": AlertConsumer,
    "follow-up": FollowUpConsumer,
}


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish raw poll responses to the topic, one keyed message per state vector."""
    topic = open_topic(spark, args.topic)
    settings = StreamSettings(
        _get_checkpoint_dir(args, "producer"),
        trigger_interval=_get_trigger_interval(args),
    )
    start_producer(spark, args.responses, topic, args.data, settings).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Run a topic consumer. Each consumer resumes from its own checkpoint."""
    settings = StreamSettings(
        _get_checkpoint_dir(args, args.consumer),
        args.start,
        _get_trigger_interval(args),
    )
    await_stream(
        _create_consumer(spark, args).start(open_topic(spark, args.topic), settings)
    )


def lane(spark: SparkSession, args: Namespace) -> None:
    """Ingest new poll responses into the history via a file-based topic and reconcile counts."""
    run_lane(spark, args.responses, args.data)


def _create_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    consumer_cls = CONSUMERS[args.consumer]
    database = open_database(spark, args.database) if args.database else None
    if consumer_cls is DatabaseConsumer:
        if not database:
            raise ConfigurationError("the database consumer needs --database")
        table = bronze_definition(args.table)
        database.create_if_missing(table)
        return DatabaseConsumer(database, table, args.data)
    if consumer_cls is GoldConsumer:
        layer = GoldLayer.of_data_folder(spark, args.data, args.ranks)
        mirror = MartMirror(database, layer, args.mart_prefix) if database else None
        return GoldConsumer(layer, mirror)
    if consumer_cls is BoardConsumer:
        return BoardConsumer(EmergencyBoard.of_data_folder(spark, args.data))
    return consumer_cls(spark, args.data)


def _get_checkpoint_dir(args: Namespace, name: str) -> str:
    return args.progress or f"{args.data}/progress/{name}"


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.trigger


_RESPONSES_OPTION = Option(
    "--responses", required=True, metavar="PATH", help="poll responses in Parquet"
)
_STREAM_OPTIONS = (
    TOPIC_OPTION,
    Option(
        "--trigger",
        default=DEFAULT_TRIGGER_INTERVAL,
        metavar="INTERVAL",
        help="the time from one batch to the next (default: %(default)s)",
    ),
    Option("--once", action="store_true", help="stop when caught up"),
    Option(
        "--progress",
        metavar="FOLDER",
        help="default: progress/<name> in the data folder",
    ),
)

COMMANDS = (
    Command(produce, DATA_OPTION, _RESPONSES_OPTION, *_STREAM_OPTIONS),
    Command(
        consume,
        Option(
            "consumer",
            choices=CONSUMERS,
            metavar="CONSUMER",
            help="one of those listed below",
        ),
        DATA_OPTION,
        *_STREAM_OPTIONS,
        Option(
            "--start",
            choices=("latest", "earliest"),
            default="latest",
            help="where to begin without saved progress (default: %(default)s)",
        ),
        RANKS_OPTION,
        DATABASE_OPTION,
        MART_PREFIX_OPTION,
        Option(
            "--table",
            default="bronze.states",
            help="the history's database table (default: %(default)s)",
        ),
        epilog="\n".join(
            f"{name:16}{get_doc_summary(cls)}" for name, cls in CONSUMERS.items()
        ),
    ),
    Command(lane, DATA_OPTION, _RESPONSES_OPTION),
)
