"""Query commands. Each prints its result or writes it as Parquet."""

import time
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from airledger.cli.options import DATA_OPTION, Command, Option, epoch, get_doc_summary
from airledger.functions.clock import DAY
from airledger.functions.geo import BoundingBox, is_positioned
from airledger.functions.labels import is_airborne, is_emergency
from airledger.plans.learning import altitude, forecast, phase
from airledger.plans.lookups.extracts import MAX_TRAFFIC_WINDOW, get_track
from airledger.plans.lookups.flight_lookups import find_active_flights
from airledger.plans.marts.board import EmergencyBoard, active_at
from airledger.plans.marts.layer import MART_NAMES, GoldLayer
from airledger.registry import all_queries
from airledger.sources.tables import (
    history_table,
    read_history,
    read_recent_history,
    read_table,
)
from airledger.views import register_views

_FILTERS = {
    "airborne": is_airborne,
    "positioned": is_positioned,
    "emergency": is_emergency,
}
_MODELS = {
    "phase": phase.predict_phases,
    "altitude": altitude.predict_geo_altitudes,
    "position": forecast.forecast_positions,
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder without modifying it."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over a data folder's tables, marts and stream results; try SHOW VIEWS."""
    register_views(spark, args.data)
    _write_or_show(spark.sql(args.statement), args)


def mart(spark: SparkSession, args: Namespace) -> None:
    """Read a stored live mart."""
    _write_or_show(GoldLayer.of_data_folder(spark, args.data).read()[args.name], args)


def emergencies(spark: SparkSession, args: Namespace) -> None:
    """List the emergencies on the stored board that were seen in the last ten minutes."""
    board_df = EmergencyBoard.of_data_folder(spark, args.data).read()
    _write_or_show(
        active_at(board_df, int(time.time()) if args.at is None else args.at), args
    )


def track(spark: SparkSession, args: Namespace) -> None:
    """Fetch one aircraft's track, for a window of at most 30 days."""
    end, history_df = read_recent_history(spark, args.data, args.seconds, args.end)
    _write_or_show(
        get_track(history_df, args.icao24, end, args.seconds).orderBy("point_no"), args
    )


def flights(spark: SparkSession, args: Namespace) -> None:
    """List the flights of all aircraft in a window of at most two hours."""
    history = history_table(spark, args.data)
    airfields_df = read_table(spark, args.data, "airfields")
    _write_or_show(
        find_active_flights(history, airfields_df, args.end, args.seconds), args
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract history rows for a time window, optionally filtered by bounding box."""
    _, df = read_recent_history(spark, args.data, args.seconds, args.end)
    if args.box:
        df = df.filter(BoundingBox(*args.box).holds_row())
    for filter_name in args.only:
        df = df.filter(_FILTERS[filter_name]())
    _write_or_show(df, args)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score the latest day with a saved model, training one on earlier days if none exists."""
    _write_or_show(
        _MODELS[args.target](read_history(spark, args.data), args.model), args
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_window_options(seconds: int) -> tuple[Option, Option]:
    return (
        Option(
            "--end", type=epoch, help="epoch or ISO time (default: the newest poll)"
        ),
        Option(
            "--seconds",
            type=int,
            default=seconds,
            help="window length (default: %(default)s)",
        ),
    )


_RESULT_OPTIONS = (
    Option(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder as Parquet",
    ),
    Option(
        "--show", type=int, default=20, help="or print this many (default: %(default)s)"
    ),
)
_BBOX_METAVARS = ("MIN_LAT", "MAX_LAT", "MIN_LON", "MAX_LON")

COMMANDS = (
    Command(
        query,
        Option(
            "name",
            choices=all_queries(),
            metavar="QUERY",
            help="one of those listed below",
        ),
        DATA_OPTION,
        *_RESULT_OPTIONS,
        epilog="\n".join(
            f"{name:30}{get_doc_summary(func)}" for name, func in all_queries().items()
        ),
    ),
    Command(sql, Option("statement"), DATA_OPTION, *_RESULT_OPTIONS),
    Command(mart, Option("name", choices=MART_NAMES), DATA_OPTION, *_RESULT_OPTIONS),
    Command(
        emergencies,
        DATA_OPTION,
        Option("--at", type=epoch, help="default: now"),
        *_RESULT_OPTIONS,
    ),
    Command(
        track,
        DATA_OPTION,
        Option(
            "--icao24",
            help="default: the first usable address of the window's last poll",
        ),
        *_build_window_options(DAY),
        *_RESULT_OPTIONS,
    ),
    Command(
        flights,
        DATA_OPTION,
        *_build_window_options(MAX_TRAFFIC_WINDOW),
        *_RESULT_OPTIONS,
    ),
    Command(
        extract,
        DATA_OPTION,
        *_build_window_options(MAX_TRAFFIC_WINDOW),
        Option("--box", type=float, nargs=4, metavar=_BBOX_METAVARS),
        Option("--only", choices=_FILTERS, nargs="+", default=()),
        *_RESULT_OPTIONS,
    ),
    Command(
        predict,
        Option("target", choices=_MODELS),
        DATA_OPTION,
        Option(
            "--model",
            required=True,
            metavar="FOLDER",
            help="the model and its error reports",
        ),
        *_RESULT_OPTIONS,
    ),
)
