"""Flight lookups for all aircraft over a short window, or for one aircraft over a long window.

Flights that extend beyond the window are always returned in full.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import ConfigurationError
from airledger.functions.clock import (
    DAY,
    BIGINT_MIN,
    BIGINT_MAX,
    time_bucket_index,
    epoch_literal,
)
from airledger.operators.joins import narrowed_to, salted_join
from airledger.operators.sequences import MAX_FLIGHT_GAP
from airledger.plans.lookups.extracts import MAX_TRACK_WINDOW, MAX_TRAFFIC_WINDOW
from airledger.plans.lookups.requests import with_request_status
from airledger.plans.tracks.flights import build_flight_log
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.polled import PollIndexedTable
from airledger.sources.tables import history_table, read_history, read_table

log = logging.getLogger(__name__)

_FLIGHT_COLUMNS = (
    "first_seen",
    "last_seen",
    "sightings",
    "callsign",
    "took_off",
    "landed",
    "origin_id",
    "destination_id",
)


def find_active_flights(
    history: PollIndexedTable,
    airfields: DataFrame,
    end: int | None = None,
    seconds: int = MAX_TRAFFIC_WINDOW,
) -> DataFrame:
    """Return flights overlapping ``[end - seconds, end]``. ``end`` defaults to the latest poll.

    The scan covers the window plus one day on each side. If a flight extends beyond that range,
    the full history of its aircraft is also read.
    """
    if not 0 <= seconds <= MAX_TRAFFIC_WINDOW:
        raise ConfigurationError(
            f"a window lasts 0 to {MAX_TRAFFIC_WINDOW} seconds, not {seconds}"
        )
    end = (history.newest_poll() or 0) if end is None else end
    overlaps = _overlaps_window(epoch_literal(end - seconds), epoch_literal(end))

    def build_overlapping_flights(df: DataFrame) -> DataFrame:
        flights = build_flight_log(df, airfields).filter(overlaps)
        return materialize(flights.select("icao24", *_FLIGHT_COLUMNS), "flights")

    scan_start = end - seconds - DAY
    scan_end = end + DAY
    flights = build_overlapping_flights(
        history.read_around([(scan_start - MAX_FLIGHT_GAP, scan_end + MAX_FLIGHT_GAP)])
    )
    aircraft_to_rescan = flights.filter(
        f"first_seen < {scan_start} OR last_seen > {scan_end}"
    ).select("icao24")
    if not aircraft_to_rescan.isEmpty():
        full_history = history.read_around([(BIGINT_MIN, BIGINT_MAX)]).join(
            aircraft_to_rescan, "icao24", "semi"
        )
        flights = flights.join(aircraft_to_rescan, "icao24", "anti").union(
            build_overlapping_flights(full_history)
        )
    log.info("%d flights in the %d seconds up to %d", flights.count(), seconds, end)
    return flights


def answer_flight_requests(
    requests: DataFrame,
    history: DataFrame,
    airfields: DataFrame,
    requests_per_salt: int = 20_000,
) -> DataFrame:
    """Return the flights overlapping each single-aircraft request's time range, numbered from 1.

    A rejected or unmatched request yields one row with ``flight_no`` 0. Requests are joined to
    flights on aircraft and day, and hot keys are salted to mitigate skew.
    """
    requests_with_status = with_request_status(
        requests.filter(F.col("icao24").isNotNull()), MAX_TRACK_WINDOW
    )
    valid_requests = requests_with_status.filter("status = 'ok'").select(
        "request_id", "icao24", "begin_time", "end_time"
    )
    flights = build_flight_log(
        narrowed_to(history, valid_requests.select("icao24")), airfields
    )

    candidates = salted_join(
        valid_requests.withColumn("day_no", _explode_days("begin_time", "end_time")),
        flights.withColumn("day_no", _explode_days("first_seen", "last_seen")),
        ["icao24", "day_no"],
        requests_per_salt,
    )
    is_first_overlap_day = F.col("day_no") == time_bucket_index(
        F.greatest("begin_time", "first_seen"), DAY
    )
    matches = candidates.filter(
        _overlaps_window(F.col("begin_time"), F.col("end_time")) & is_first_overlap_day
    )
    flight_no = F.row_number().over(
        Window.partitionBy("request_id").orderBy("first_seen")
    )
    numbered_flights = matches.select(
        "request_id", flight_no.alias("flight_no"), *_FLIGHT_COLUMNS
    )
    results = requests_with_status.join(numbered_flights, "request_id", "left").fillna(
        0, ["flight_no"]
    )
    return results.select(
        "request_id", "flight_no", "status", "icao24", *_FLIGHT_COLUMNS
    )


def _overlaps_window(begin: Column, end: Column) -> Column:
    return (F.col("first_seen") <= end) & (F.col("last_seen") >= begin)


def _explode_days(start_col: str, end_col: str) -> Column:
    return F.explode(
        F.sequence(time_bucket_index(start_col, DAY), time_bucket_index(end_col, DAY))
    )


@query
def flights_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights active in the last two hours."""
    airfields = read_table(spark, data_dir, "airfields")
    return find_active_flights(history_table(spark, data_dir), airfields)


@query
def flight_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights for each single-aircraft request spanning at most 30 days."""
    requests = read_table(spark, data_dir, "track_requests")
    airfields = read_table(spark, data_dir, "airfields")
    return answer_flight_requests(requests, read_history(spark, data_dir), airfields)
