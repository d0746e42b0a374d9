"""Coverage metrics by position source and ground receiver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import add_seconds, utc_day
from airledger.functions.labels import source_name
from airledger.functions.values import any_null
from airledger.operators.sightings import SIGHTING_KEY, sightings
from airledger.registry import query
from airledger.sources.tables import read_history

STALE_POSITION_SECONDS = 60


def coverage_by_source(
    history: DataFrame, stale_after: int = STALE_POSITION_SECONDS
) -> DataFrame:
    """Count sightings, aircraft and missing or stale positions per UTC day and position source."""
    deduped = sightings(
        history, "position_source", "latitude", "longitude", "time_position"
    )
    is_missing_position = any_null(["latitude", "longitude"])
    is_stale = F.col("time_position") < add_seconds("poll_time", -stale_after)
    source = F.coalesce(source_name(), F.lit("unknown"))
    return deduped.groupBy(utc_day().alias("utc_day"), source.alias("source_name")).agg(
        F.count("*").alias("sightings"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count_if(is_missing_position).alias("without_position"),
        F.count_if(~is_missing_position & is_stale).alias("stale_positions"),
    )


def coverage_by_receiver(history: DataFrame) -> DataFrame:
    """Compute coverage per receiver, including the number of sightings only it reported.

    A sighting has one receiver when its min and max sensor IDs match, so no ID list is collected.
    """
    receptions = history.select(*SIGHTING_KEY, F.explode("sensors").alias("sensor_id"))
    receptions = receptions.filter(F.col("sensor_id").isNotNull())
    receiver_aircraft_stats = receptions.groupBy("sensor_id", "icao24").agg(
        F.count_distinct("poll_time").alias("sightings"),
        F.min("poll_time").alias("first_seen"),
        F.max("poll_time").alias("last_seen"),
    )
    single_receiver_sightings = (
        receptions.groupBy(*SIGHTING_KEY)
        .agg(
            F.min("sensor_id").alias("sensor_id"),
            F.max("sensor_id").alias("greatest_id"),
        )
        .filter(F.col("sensor_id") == F.col("greatest_id"))
        .select("sensor_id", F.lit(True).alias("sole"))
    )
    return (
        receiver_aircraft_stats.unionByName(
            single_receiver_sightings, allowMissingColumns=True
        )
        .groupBy("sensor_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("icao24").alias("aircraft"),
            F.count("sole").alias("sole_sightings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


@query
def position_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coverage by position source, including missing and stale position counts."""
    return coverage_by_source(read_history(spark, data_dir))


@query
def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage per ground receiver, including the number of sightings only it reported."""
    return coverage_by_receiver(read_history(spark, data_dir))
