"""Batch processing of lookup requests without joining each request to every row in its range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import (
    DAY,
    HOUR,
    time_bucket_index,
    epoch_literal,
    seconds_between,
)
from airledger.functions.labels import is_airborne
from airledger.functions.values import nan_to_null
from airledger.operators.joins import join_polls_between, narrowed_to, salted_join
from airledger.operators.sequences import count_returning_aircraft
from airledger.operators.sightings import sightings
from airledger.plans.lookups.extracts import MAX_TRACK_WINDOW, MAX_TRAFFIC_WINDOW
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.tables import read_history, read_table

_BOUND_COLUMNS = ["begin_time", "end_time"]


def answer_track_requests(
    requests: DataFrame, history: DataFrame, requests_per_salt: int = 20_000
) -> DataFrame:
    """Summarise the sightings within each single-aircraft request's time range.

    Requests join to individual sightings only on their first and last day, and use pre-aggregated
    daily totals for the days in between. Hot keys are salted to mitigate skew.
    """
    requests_with_status = with_request_status(
        requests.filter(F.col("icao24").isNotNull()), MAX_TRACK_WINDOW
    )
    valid_requests = requests_with_status.filter(F.col("status") == "ok")
    first_day = time_bucket_index("begin_time", DAY)
    last_day = time_bucket_index("end_time", DAY)
    request_days = valid_requests.select(
        "request_id",
        "icao24",
        *_BOUND_COLUMNS,
        F.explode(F.sequence(first_day, last_day)).alias("day_no"),
    ).withColumn("whole_day", ~F.col("day_no").isin(first_day, last_day))

    day_no = time_bucket_index("poll_time", DAY).alias("day_no")
    history_in_range = _filter_to_request_range(history, valid_requests).select(
        "*", day_no
    )
    requested_history = narrowed_to(
        history_in_range, request_days.select("icao24", "day_no")
    )
    sighting_stats = sightings(requested_history, "on_ground", "baro_altitude").select(
        "icao24",
        day_no,
        F.lit(1).alias("sightings"),
        F.when(is_airborne(), 1).otherwise(0).alias("airborne_sightings"),
        F.col("poll_time").alias("first_seen"),
        F.col("poll_time").alias("last_seen"),
        nan_to_null("baro_altitude").alias("max_altitude"),
    )
    daily_stats = sighting_stats.groupBy("icao24", "day_no").agg(
        *_track_summary_aggregates()
    )
    combined_stats = sighting_stats.withColumn("whole_day", F.lit(False)).unionByName(
        daily_stats.withColumn("whole_day", F.lit(True))
    )
    request_stats = (
        salted_join(
            request_days,
            combined_stats,
            ["icao24", "day_no", "whole_day"],
            requests_per_salt,
        )
        .filter(F.col("first_seen").between(F.col("begin_time"), F.col("end_time")))
        .groupBy("request_id")
        .agg(*_track_summary_aggregates())
    )
    results = requests_with_status.select("request_id", "status").join(
        request_stats, "request_id", "left"
    )
    return results.fillna(0, ["sightings", "airborne_sightings"])


def answer_window_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Count the polls and distinct aircraft within each all-aircraft request's time range.

    An aircraft is counted at its first sighting in the window, i.e. the one whose previous sighting
    is absent or outside it. This lets the history be pre-aggregated by (poll, previous poll) before
    the join to requests. Counts are computed once for requests that cover the same polls.
    """
    requests_with_status = with_request_status(
        requests.filter(F.col("icao24").isNull()), MAX_TRAFFIC_WINDOW
    )
    valid_requests = requests_with_status.filter(F.col("status") == "ok")

    was_seen_recently = (
        seconds_between("seen_before", "poll_time") <= MAX_TRAFFIC_WINDOW
    )
    poll_pair_counts = (
        count_returning_aircraft(_filter_to_request_range(history, valid_requests))
        .groupBy(
            "poll_time",
            F.when(was_seen_recently, F.col("seen_before")).alias("seen_before"),
        )
        .agg(F.sum("aircraft").alias("aircraft"))
    )
    poll_pair_counts = materialize(poll_pair_counts, "returns")

    polls = poll_pair_counts.select("poll_time").distinct()
    poll_ranges = (
        join_polls_between(
            valid_requests, polls, F.col("begin_time"), F.col("end_time"), HOUR
        )
        .groupBy("request_id")
        .agg(
            F.min("poll_time").alias("first_poll"),
            F.max("poll_time").alias("last_poll"),
            F.count("*").alias("polls"),
        )
    )
    poll_ranges = materialize(poll_ranges, "request-spans")
    range_cols = ["first_poll", "last_poll"]
    aircraft_counts = (
        join_polls_between(
            poll_ranges.select(*range_cols).distinct(),
            poll_pair_counts,
            *map(F.col, range_cols),
            HOUR,
        )
        .filter(
            F.col("seen_before").isNull() | (F.col("seen_before") < F.col("first_poll"))
        )
        .groupBy(*range_cols)
        .agg(F.sum("aircraft").alias("aircraft"))
    )

    def fill_count_if_valid(col_name: str) -> Column:
        return F.when(F.col("status") == "ok", F.coalesce(col_name, F.lit(0))).alias(
            col_name
        )

    results = requests_with_status.join(
        salted_join(poll_ranges, aircraft_counts, range_cols), "request_id", "left"
    )
    return results.select(
        "request_id",
        "status",
        fill_count_if_valid("polls"),
        fill_count_if_valid("aircraft"),
    )


def with_request_status(requests: DataFrame, max_seconds: int) -> DataFrame:
    """Add ``status``: ``invalid`` for null or reversed bounds, otherwise ``too_long`` or ``ok``."""
    begin = F.col("begin_time")
    end = F.col("end_time")
    status = (
        F.when(begin.isNull() | end.isNull() | (begin > end), "invalid")
        .when(F.try_subtract(end, begin) <= max_seconds, "ok")
        .otherwise("too_long")
    )
    return requests.withColumn("status", status)


def _filter_to_request_range(
    history: DataFrame, valid_requests: DataFrame
) -> DataFrame:
    """Filter the history to polls between the earliest request start and the latest request end."""
    min_time, max_time = valid_requests.agg(
        F.min("begin_time"), F.max("end_time")
    ).first()
    return history.filter(
        F.col("poll_time").between(epoch_literal(min_time), epoch_literal(max_time))
    )


def _track_summary_aggregates() -> list[Column]:
    return [
        F.sum("sightings").alias("sightings"),
        F.sum("airborne_sightings").alias("airborne_sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("max_altitude").alias("max_altitude"),
    ]


@query
def track_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a track summary for each single-aircraft request spanning at most 30 days."""
    requests = read_table(spark, data_dir, "track_requests")
    return answer_track_requests(requests, read_history(spark, data_dir))


@query
def window_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return poll and aircraft counts for each all-aircraft request spanning at most two hours."""
    requests = read_table(spark, data_dir, "track_requests")
    return answer_window_requests(requests, read_history(spark, data_dir))
