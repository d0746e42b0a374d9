"""Detect aircraft that are near each other in the same poll."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.geo import METRES_PER_DEGREE, distance_m, position
from airledger.functions.labels import is_airborne, is_emergency
from airledger.functions.values import is_finite
from airledger.operators.joins import salted_join
from airledger.operators.proximity import (
    CELL_KEY,
    nearest_in_poll,
    with_cell,
    explode_cells_in_radius,
)
from airledger.operators.sightings import airborne_positions, positioned_sightings
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.tables import read_history

NAUTICAL_MILE_M = 1_852.0

# Size of grid cells and altitude layers as a multiple of the separation thresholds. At this size,
# most aircraft only need to search their own cell.
_CELL_FACTOR = 8


def find_proximity_pairs(
    history: DataFrame,
    max_distance_m: float = NAUTICAL_MILE_M,
    max_height_gap_m: float = 150.0,
    probes_per_salt: int = 2_000,
) -> DataFrame:
    """Return the unique pairs of airborne aircraft below both separation thresholds in each poll.

    The join key is poll, grid cell and altitude layer; dense cells are salted to reduce skew.
    """
    airborne_df = airborne_positions(history, "baro_altitude").filter(
        is_finite("baro_altitude")
    )
    airborne_df = materialize(airborne_df, "flying")
    cell_size_m = _CELL_FACTOR * max_distance_m
    layer_height_m = _CELL_FACTOR * max_height_gap_m
    altitude = F.col("baro_altitude")

    min_altitude = altitude - max_height_gap_m
    max_altitude = altitude + max_height_gap_m
    layers = F.sequence(
        F.floor(min_altitude / layer_height_m), F.floor(max_altitude / layer_height_m)
    )
    probes = explode_cells_in_radius(airborne_df, max_distance_m, cell_size_m)
    probes = probes.withColumn("layer", F.explode(layers))
    targets = with_cell(airborne_df, cell_size_m).select(
        "poll_time",
        *CELL_KEY,
        F.floor(altitude / layer_height_m).alias("layer"),
        F.struct("icao24", "latitude", "longitude", "baro_altitude").alias("other"),
    )
    other = F.col("other")
    # Pre-filter on latitude: much cheaper than the full distance, and rejects most candidates.
    latitude_gap_m = F.abs(F.col("latitude") - other.latitude) * METRES_PER_DEGREE
    return (
        salted_join(probes, targets, ["poll_time", *CELL_KEY, "layer"], probes_per_salt)
        .filter(
            (latitude_gap_m < max_distance_m + 1) & (F.col("icao24") < other.icao24)
        )
        .select(
            "poll_time",
            F.col("icao24").alias("icao24_a"),
            other.icao24.alias("icao24_b"),
            distance_m(position(), other).alias("distance_m"),
            F.abs(altitude - other.baro_altitude).alias("height_gap_m"),
        )
        .filter(
            (F.col("height_gap_m") < max_height_gap_m)
            & (F.col("distance_m") < max_distance_m)
        )
    )


def find_traffic_near_emergencies(
    history: DataFrame, num_neighbours: int = 3, rows_per_task: int = 250_000
) -> DataFrame:
    """Find the nearest airborne aircraft in the same poll for each emergency with a position."""
    points = positioned_sightings(history, "on_ground", "squawk").withColumns(
        {
            "is_probe": is_emergency(),
            "is_target": is_airborne(),
            "squawk": F.when(is_emergency(), F.col("squawk")),
        }
    )
    max_poll_rows = (
        history.groupBy("poll_time").count().agg(F.max("count")).first()[0] or 1
    )
    num_curves = math.ceil(max_poll_rows / rows_per_task)
    return nearest_in_poll(points.drop("on_ground"), num_neighbours, num_curves).select(
        "icao24",
        "poll_time",
        "neighbour_no",
        "squawk",
        "neighbour_icao24",
        "distance_m",
    )


@query
def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft within one nautical mile laterally and 150 m vertically."""
    return find_proximity_pairs(read_history(spark, data_dir))


@query
def emergency_nearby_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three airborne aircraft nearest to each emergency, which could relay or assist."""
    return find_traffic_near_emergencies(read_history(spark, data_dir))
