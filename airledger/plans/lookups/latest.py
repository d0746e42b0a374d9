"""Lookups for the latest airspace snapshot and the last known state of each aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_literal, seconds_between
from airledger.functions.geo import is_positioned
from airledger.operators.sightings import newest_poll, filter_by_poll, sightings
from airledger.registry import query
from airledger.schema import STATE_SCHEMA
from airledger.sources.tables import read_history, read_recent_history


def get_snapshot(history: DataFrame, poll_time: int | None) -> DataFrame:
    """Return the state columns for every aircraft in the given poll."""
    return sightings(filter_by_poll(history, poll_time), *STATE_SCHEMA).select(
        *STATE_SCHEMA
    )


def get_last_known_states(history: DataFrame) -> DataFrame:
    """Return each aircraft's latest state and last position, which may be from an earlier poll."""
    deduped = sightings(
        history, "callsign", "on_ground", "squawk", "latitude", "longitude"
    )
    state = F.struct(
        F.col("poll_time").alias("last_seen"), "callsign", "on_ground", "squawk"
    )
    position = F.struct(
        F.col("poll_time").alias("position_seen"), "latitude", "longitude"
    )
    age = seconds_between("state.last_seen", epoch_literal(newest_poll(history)))
    return (
        deduped.groupBy("icao24")
        .agg(
            F.max(state).alias("state"),
            F.max(F.when(is_positioned(), position)).alias("place"),
        )
        .select("icao24", "state.*", "place.*", age.alias("age_seconds"))
    )


@query
def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated state of every aircraft in the latest poll."""
    latest_poll, recent_history = read_recent_history(spark, data_dir)
    return get_snapshot(recent_history, latest_poll)


@query
def latest_state_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state and position of every aircraft in the history."""
    return get_last_known_states(read_history(spark, data_dir))
