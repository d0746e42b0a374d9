"""Extracts from the history table, filtered by location, time, aircraft and squawk.

Time filters use ``poll_time`` rather than ``poll_date``, which some loaders derived in local time.
Files are written in poll order, so Parquet min/max statistics let scans skip irrelevant files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import ConfigurationError
from airledger.functions.clock import DAY, HOUR, epoch_literal, add_seconds
from airledger.functions.geo import POLLED_BOX, BoundingBox
from airledger.functions.labels import (
    emergency_type,
    flight_phase,
    is_emergency,
    is_likely_military,
    source_name,
)
from airledger.operators.carriers import with_carrier
from airledger.operators.regions import with_region
from airledger.operators.sightings import newest_poll, filter_by_poll, sightings
from airledger.registry import query
from airledger.schema import STATE_SCHEMA
from airledger.sources.tables import read_history, read_recent_history, read_table

# Maximum lookup windows for all-aircraft (traffic) and single-aircraft (track) requests.
MAX_TRAFFIC_WINDOW = 2 * HOUR
MAX_TRACK_WINDOW = 30 * DAY

_POSITION_COLUMNS = ("latitude", "longitude", "baro_altitude", "on_ground")


def filter_by_bounding_box(
    history: DataFrame, bbox: BoundingBox = POLLED_BOX
) -> DataFrame:
    """Return the position and timestamps of each row in the bounding box, keeping duplicates."""
    return history.filter(bbox.holds_row()).select(
        "icao24", "poll_time", "time_position", *_POSITION_COLUMNS
    )


def filter_by_poll_window(
    history: DataFrame, end: int | None = None, seconds: int = MAX_TRAFFIC_WINDOW
) -> DataFrame:
    """Return rows polled in ``[end - seconds, end]``. ``end`` defaults to the latest poll."""
    end_time = epoch_literal(newest_poll(history) if end is None else end)
    return history.filter(
        F.col("poll_time").between(add_seconds(end_time, -seconds), end_time)
    )


def get_min_address(history: DataFrame, poll_time: int | None) -> str | None:
    """Return the smallest non-empty ICAO address in a poll."""
    valid_rows = filter_by_poll(history, poll_time).filter(F.col("icao24") != "")
    return valid_rows.agg(F.min("icao24")).first()[0]


def get_track(
    history: DataFrame,
    icao24: str | None = None,
    end: int | None = None,
    seconds: int = DAY,
) -> DataFrame:
    """Return one aircraft's sightings in ``[end - seconds, end]``, numbered in poll order.

    ``end`` defaults to the latest poll, and ``icao24`` defaults to the smallest non-empty
    address in the window's last poll.
    """
    if not 0 <= seconds <= MAX_TRACK_WINDOW:
        raise ConfigurationError(
            f"a track window lasts 0 to {MAX_TRACK_WINDOW} seconds, not {seconds}"
        )
    if icao24 is None:
        last_poll = newest_poll(
            history if end is None else filter_by_poll_window(history, end, seconds)
        )
        icao24 = get_min_address(history, last_poll)
        end = last_poll if end is None else end
    track_rows = filter_by_poll_window(history, end, seconds).filter(
        F.col("icao24") == F.lit(icao24)
    )
    point_no = F.row_number().over(Window.partitionBy("icao24").orderBy("poll_time"))
    return sightings(track_rows, "callsign", *_POSITION_COLUMNS).select(
        "icao24",
        "poll_time",
        point_no.alias("point_no"),
        "callsign",
        *_POSITION_COLUMNS,
    )


def filter_emergencies(history: DataFrame) -> DataFrame:
    """Return rows with an emergency squawk and their emergency type, keeping duplicates."""
    return history.filter(is_emergency()).select(
        "icao24",
        "poll_time",
        "callsign",
        "squawk",
        emergency_type().alias("emergency_type"),
        *_POSITION_COLUMNS,
    )


def label_rows(
    history: DataFrame, carrier_prefixes: DataFrame, region_boxes: DataFrame
) -> DataFrame:
    """Derive all labels used by the marts for each row."""
    return with_region(with_carrier(history, carrier_prefixes), region_boxes).select(
        "icao24",
        "poll_time",
        flight_phase().alias("phase"),
        "carrier",
        "region",
        emergency_type().alias("emergency_type"),
        source_name().alias("source_name"),
        is_likely_military().alias("is_likely_military"),
    )


@query
def bounding_box_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows whose position is inside the polled bounding box."""
    return filter_by_bounding_box(read_history(spark, data_dir))


@query
def poll_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all state vectors from the last two hours."""
    _, recent_history = read_recent_history(spark, data_dir, MAX_TRAFFIC_WINDOW)
    return recent_history.select(*STATE_SCHEMA)


@query
def emergency_squawk_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored emergency reports, the source rows for the emergency board and episodes."""
    return filter_emergencies(read_history(spark, data_dir))


@query
def aircraft_track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 24 hours of sightings for the latest poll's smallest non-empty address."""
    latest_poll, recent_history = read_recent_history(spark, data_dir, DAY)
    return get_track(
        recent_history, get_min_address(recent_history, latest_poll), latest_poll
    )


@query
def classify_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with phase, carrier, region, emergency type, position source and military flag."""
    return label_rows(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "carrier_prefixes"),
        read_table(spark, data_dir, "region_boxes"),
    )
