"""Callsign history per aircraft, and detection of callsigns used by several aircraft at once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import DAY, time_bucket_index, utc_day
from airledger.functions.labels import is_unique_address, is_airborne
from airledger.functions.values import normal_callsign, valid_callsign_or_null
from airledger.operators.sequences import cumulative_window, aircraft_day_window
from airledger.operators.sightings import sightings
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.tables import read_history


def build_callsign_versions(history: DataFrame) -> DataFrame:
    """Build one numbered version per run of an aircraft's sightings with the same callsign.

    Runs are numbered within each day, then shifted by an offset computed from one row per aircraft
    and day. This avoids partition skew even if an address changes its callsign on every poll.
    """
    runs = materialize(_build_daily_callsign_runs(history), "callsign-stretches")
    aircraft_days = runs.groupBy("icao24", "day_no").agg(
        F.count("*").alias("stretches"),
        F.min("valid_from").alias("day_start"),
        F.min_by("callsign", "stretch_no").alias("first_callsign"),
        F.max_by("callsign", "stretch_no").alias("last_callsign"),
    )
    aircraft_window = Window.partitionBy("icao24").orderBy("day_no")
    is_continuation = F.col("first_callsign").eqNullSafe(
        F.lag("last_callsign").over(aircraft_window)
    )
    aircraft_days = aircraft_days.withColumn(
        "new_versions", F.col("stretches") - is_continuation.cast("int")
    ).select(
        "icao24",
        "day_no",
        (
            F.sum("new_versions").over(cumulative_window(aircraft_window))
            - F.col("stretches")
        ).alias("versions_before"),
        F.lead("day_start").over(aircraft_window).alias("next_day_start"),
    )
    version_no = (F.col("versions_before") + F.col("stretch_no")).cast("int")
    return (
        runs.join(aircraft_days, ["icao24", "day_no"])
        .groupBy("icao24", version_no.alias("version_no"), "callsign")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("next_start", "next_day_start"), "day_no").alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
    )


def _build_daily_callsign_runs(history: DataFrame) -> DataFrame:
    callsign_sightings = (
        sightings(history, "callsign")
        .withColumns(
            {
                "callsign": normal_callsign(),
                "day_no": time_bucket_index("poll_time", DAY),
            }
        )
        .filter(F.col("callsign").isNotNull())
    )
    callsign_changed = ~F.col("callsign").eqNullSafe(
        F.lag("callsign").over(aircraft_day_window())
    )
    run_window = Window.partitionBy("icao24", "day_no").orderBy("stretch_no")
    return (
        callsign_sightings.withColumn("changed", callsign_changed)
        .withColumn(
            "stretch_no",
            F.count_if("changed").over(cumulative_window(aircraft_day_window())),
        )
        .groupBy("icao24", "day_no", "stretch_no", "callsign")
        .agg(F.min("poll_time").alias("valid_from"), F.count("*").alias("sightings"))
        .withColumn("next_start", F.lead("valid_from").over(run_window))
    )


def find_shared_callsigns(history: DataFrame) -> DataFrame:
    """Find callsigns used by multiple airborne aircraft in the same poll, aggregated by UTC day."""
    deduped = sightings(history.filter(is_unique_address()), "callsign", "on_ground")
    return (
        deduped.filter(is_airborne())
        .groupBy("poll_time", valid_callsign_or_null().alias("callsign"))
        .agg(F.count("*").alias("aircraft"))
        .filter(F.col("callsign").isNotNull() & (F.col("aircraft") > 1))
        .groupBy(utc_day().alias("utc_day"), "callsign")
        .agg(
            F.count("*").alias("polls"),
            F.max("aircraft").alias("peak_aircraft"),
            F.min("poll_time").alias("first_seen"),
            F.max("poll_time").alias("last_seen"),
        )
    )


@query
def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned (SCD Type 2) callsign history of each aircraft."""
    return build_callsign_versions(read_history(spark, data_dir))


@query
def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return callsigns used by several airborne aircraft at once, which makes lookups ambiguous."""
    return find_shared_callsigns(read_history(spark, data_dir))
