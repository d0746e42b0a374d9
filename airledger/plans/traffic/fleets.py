"""Infer aircraft operators from observed behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import is_unique_address, is_likely_military
from airledger.functions.values import nan_to_null, valid_callsign_or_null
from airledger.operators.graph import connected_components
from airledger.operators.joins import narrowed_to, salted_join
from airledger.operators.sightings import sightings
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.tables import read_history


def build_military_watch_list(history: DataFrame) -> DataFrame:
    """List aircraft that ever exceeded the likely-military speed, with counts and top speeds."""
    candidates = narrowed_to(
        history, history.filter(is_likely_military()).select("icao24")
    )
    velocities = sightings(candidates, "velocity").filter(
        nan_to_null("velocity").isNotNull()
    )
    fast_poll_time = F.when(is_likely_military(), F.col("poll_time"))
    sort_key = F.struct("velocity", (-F.col("poll_time")).alias("earliness"))
    return (
        velocities.groupBy("icao24")
        .agg(
            F.count("*").alias("sightings"),
            F.count(fast_poll_time).alias("fast_sightings"),
            F.max("velocity").alias("top_velocity"),
            F.max_by("poll_time", F.when(is_likely_military(), sort_key)).alias(
                "top_poll"
            ),
            F.min(fast_poll_time).alias("first_fast"),
            F.max(fast_poll_time).alias("last_fast"),
        )
        .filter(F.col("fast_sightings") > 0)
    )


def group_by_shared_callsigns(history: DataFrame) -> DataFrame:
    """Group aircraft that are connected, directly or transitively, by a shared callsign.

    Each aircraft is linked only to the lowest ``icao24`` that used the callsign. This yields the
    same connected components as linking all pairs, with one edge per aircraft and callsign.
    """
    valid_callsign = valid_callsign_or_null().alias("callsign")
    aircraft_callsigns = (
        history.filter(is_unique_address()).select("icao24", valid_callsign).distinct()
    )
    aircraft_callsigns = materialize(aircraft_callsigns, "callsign-uses")

    min_addresses = aircraft_callsigns.groupBy("callsign").agg(
        F.min("icao24").alias("b")
    )
    pairs = salted_join(aircraft_callsigns, min_addresses, ["callsign"]).filter(
        "icao24 != b"
    )
    edges = pairs.select(F.col("icao24").alias("a"), "b").distinct()
    components = connected_components(edges).withColumnRenamed("node", "icao24")

    aircraft = aircraft_callsigns.groupBy("icao24").agg(
        F.count("callsign").alias("callsigns")
    )
    members = aircraft.join(components, "icao24", "left")
    members = members.withColumn("component", F.coalesce("component", "icao24"))
    members = materialize(members, "fleet-members")
    groups = members.groupBy("component").agg(
        F.min("icao24").alias("group_icao24"), F.count("*").alias("group_size")
    )
    enriched = salted_join(members, groups, ["component"])
    return enriched.select("icao24", "group_icao24", "group_size", "callsigns")


@query
def likely_military_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list of aircraft that ever exceeded the likely-military speed threshold."""
    return build_military_watch_list(read_history(spark, data_dir))


@query
def fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer operating fleets from shared callsigns, without a carrier lookup table."""
    return group_by_shared_callsigns(read_history(spark, data_dir))
