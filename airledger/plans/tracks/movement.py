"""Movement metrics over steps, where a step is a pair of consecutive sightings of an aircraft."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_day_to_date, utc_day
from airledger.functions.geo import distance_m, position
from airledger.functions.labels import MAX_PLAUSIBLE_SPEED, flight_phase, is_airborne
from airledger.operators.regions import with_region
from airledger.operators.sequences import pair_consecutive_rows
from airledger.operators.sightings import (
    airborne_positions,
    positioned_sightings,
    sightings,
)
from airledger.registry import query
from airledger.sources.tables import read_history, read_table


def count_phase_changes(history: DataFrame) -> DataFrame:
    """Count steps per phase transition, with each transition's share of its ``from_phase`` total."""
    states = sightings(history, "on_ground", "vertical_rate").filter(
        F.col("on_ground").isNotNull()
    )
    phase = F.when(F.col("on_ground"), "ground").otherwise(flight_phase())
    counts = (
        pair_consecutive_rows(states.withColumn("phase", phase), "phase")
        .groupBy(
            F.col("previous.phase").alias("from_phase"),
            F.col("phase").alias("to_phase"),
        )
        .agg(F.count("*").alias("step_count"))
    )
    from_phase_total = F.sum("step_count").over(Window.partitionBy("from_phase"))
    return counts.withColumn("step_share", F.col("step_count") / from_phase_total)


def utilization_by_day(history: DataFrame) -> DataFrame:
    """Sum the duration and distance of plausible airborne steps per aircraft and UTC day."""
    is_plausible = F.col("distance_m") <= MAX_PLAUSIBLE_SPEED * F.col("seconds")
    is_valid_flight_step = (
        is_airborne() & is_airborne("previous.on_ground") & is_plausible
    )
    return (
        _compute_step_distances(history, "on_ground")
        .filter(is_valid_flight_step)
        .groupBy("icao24", "day_no")
        .agg(
            F.count("*").alias("step_count"),
            F.sum("seconds").alias("airborne_seconds"),
            F.sum("distance_m").alias("distance_m"),
        )
        .withColumn("utc_day", epoch_day_to_date("day_no"))
        .select("icao24", "utc_day", "step_count", "airborne_seconds", "distance_m")
    )


def find_implausible_steps(
    history: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Return the steps whose implied speed exceeds ``max_speed``."""
    return (
        _compute_step_distances(history)
        .select(
            "icao24",
            "poll_time",
            F.col("previous.poll_time").alias("previous_poll"),
            "distance_m",
            (F.col("distance_m") / F.col("seconds")).alias("implied_speed"),
        )
        .filter(F.col("implied_speed") > max_speed)
    )


def count_region_crossings(history: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """Count airborne steps from one region into another per UTC day."""
    positions = with_region(airborne_positions(history), region_boxes)
    return (
        pair_consecutive_rows(positions.filter(F.col("region").isNotNull()), "region")
        .filter(F.col("region") != F.col("previous.region"))
        .groupBy(
            utc_day().alias("utc_day"),
            F.col("previous.region").alias("from_region"),
            F.col("region").alias("to_region"),
        )
        .agg(
            F.count("*").alias("crossings"),
            F.count_distinct("icao24").alias("aircraft"),
        )
    )


def _compute_step_distances(history: DataFrame, *columns: str) -> DataFrame:
    steps = pair_consecutive_rows(
        positioned_sightings(history, *columns), "latitude", "longitude", *columns
    )
    return steps.withColumn("distance_m", distance_m("previous", position()))


@query
def phase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poll-to-poll transitions between the ground, climb, cruise and descent phases."""
    return count_phase_changes(read_history(spark, data_dir))


@query
def daily_aircraft_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and distance flown per aircraft and day."""
    return utilization_by_day(read_history(spark, data_dir))


@query
def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible jumps between polls, which indicate bad positions or shared ICAO addresses."""
    return find_implausible_steps(read_history(spark, data_dir))


@query
def region_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily aircraft crossings between census regions."""
    region_boxes = read_table(spark, data_dir, "region_boxes")
    return count_region_crossings(read_history(spark, data_dir), region_boxes)
