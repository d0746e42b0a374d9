"""Traffic density by area, by grid cell and by hotspot (a cluster of adjacent busy cells)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import utc_day
from airledger.functions.values import finite, is_finite
from airledger.operators.graph import connected_components
from airledger.operators.regions import with_area
from airledger.operators.sightings import airborne_positions
from airledger.plans.airspace.grid import DegreeGrid
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.tables import read_history, read_table

ALTITUDE_BAND_M = 3_000


def count_by_area(history: DataFrame, region_areas: DataFrame) -> DataFrame:
    """Count airborne sightings and distinct aircraft per UTC day and area."""
    counts = (
        with_area(airborne_positions(history), region_areas)
        .groupBy(utc_day().alias("utc_day"), "area_id")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("icao24").alias("aircraft"),
        )
    )
    enriched_df = counts.join(
        region_areas.select("area_id", "area_name", "region"), "area_id"
    )
    return enriched_df.select(
        "utc_day", "area_id", "area_name", "region", "sightings", "aircraft"
    )


def build_heat_map(
    history: DataFrame, cells_per_degree: int = 2, band_height_m: int = ALTITUDE_BAND_M
) -> DataFrame:
    """Aggregate airborne traffic by grid cell and altitude band.

    Per-aircraft and per-poll counts are two grouping sets of one aggregation. This computes the
    sightings only once and avoids skew by distributing dense cells by aircraft and by poll.
    """
    airborne_df = airborne_positions(history, "baro_altitude", "velocity")
    binned_df = airborne_df.filter(is_finite("baro_altitude")).select(
        "icao24",
        "poll_time",
        *DegreeGrid(cells_per_degree).coordinates(),
        F.floor(F.col("baro_altitude") / band_height_m).alias("altitude_band"),
        finite("velocity").alias("velocity"),
    )
    cell_columns = ["cell_y", "cell_x", "altitude_band"]
    grouping_sets = [[*cell_columns, "icao24"], [*cell_columns, "poll_time"]]
    counts = binned_df.groupingSets(
        grouping_sets, *cell_columns, "icao24", "poll_time"
    ).agg(
        F.count("*").alias("rows"),
        F.sum("velocity").alias("velocity_sum"),
        F.count("velocity").alias("velocities"),
    )

    def get_poll_metric(name: str) -> Column:
        return F.when(F.col("poll_time").isNotNull(), F.col(name))

    mean_velocity = F.try_divide(
        F.sum(get_poll_metric("velocity_sum")), F.sum(get_poll_metric("velocities"))
    )
    return counts.groupBy(*cell_columns).agg(
        F.sum(get_poll_metric("rows")).alias("sightings"),
        F.count("icao24").alias("aircraft"),
        F.max(get_poll_metric("rows")).alias("peak_aircraft"),
        mean_velocity.alias("mean_velocity"),
    )


def find_hotspots(
    history: DataFrame, cells_per_degree: int = 4, busy_factor: int = 2
) -> DataFrame:
    """Cluster adjacent cells with at least ``busy_factor`` times the occupied-cell mean traffic."""
    grid = DegreeGrid(cells_per_degree)
    cells = airborne_positions(history).groupBy(grid.cell_id().alias("node"))
    cells = materialize(cells.agg(F.count("*").alias("sightings")), "cells")
    num_cells, total_sightings = cells.agg(F.count("*"), F.sum("sightings")).first()
    busy_cells = cells.filter(
        F.col("sightings") * num_cells >= busy_factor * (total_sightings or 0)
    )

    candidate_edges = busy_cells.select(
        F.col("node").alias("a"), F.explode(grid.cells_ahead("node")).alias("b")
    )
    edges = candidate_edges.join(busy_cells.select(F.col("node").alias("b")), "b")
    labelled_cells = busy_cells.join(connected_components(edges), "node", "left")
    labelled_cells = materialize(
        labelled_cells.withColumn("component", F.coalesce("component", "node")), "busy"
    )
    hotspots = labelled_cells.groupBy("component").agg(
        F.min("node").alias("smallest"),
        F.count("*").alias("hotspot_cells"),
        F.sum("sightings").alias("hotspot_sightings"),
    )
    return labelled_cells.join(hotspots, "component").select(
        *grid.coordinates_of("node"),
        "sightings",
        *grid.coordinates_of("smallest", "hotspot"),
        "hotspot_cells",
        "hotspot_sightings",
    )


@query
def traffic_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily traffic per area and region, using detailed boundaries, not bounding boxes."""
    return count_by_area(
        read_history(spark, data_dir), read_table(spark, data_dir, "region_areas")
    )


@query
def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of airborne traffic by half-degree cell and altitude band."""
    return build_heat_map(read_history(spark, data_dir))


@query
def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots and corridors of any shape by clustering adjacent busy quarter-degree cells."""
    return find_hotspots(read_history(spark, data_dir))
