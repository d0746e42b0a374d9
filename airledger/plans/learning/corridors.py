"""Cluster whole flights into corridors: groups that follow the same path within a given width.

Each path is resampled to equidistant waypoints. Flights that pass through the same small cells
are pre-aggregated into a *bundle*, so the cost of a route does not grow with its traffic. A grid
join on both endpoints finds neighbouring bundles, and each is assigned to its densest neighbour.
The number of corridors is therefore determined by the data.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.geo import EARTH_RADIUS_M, distance_m, is_positioned, position
from airledger.functions.labels import (
    MAX_PLAUSIBLE_SPEED,
    is_unique_address,
    is_airborne,
)
from airledger.functions.values import ColumnOrName, to_column
from airledger.operators.joins import salted_join
from airledger.operators.kernels import resample_paths
from airledger.operators.proximity import CELL_KEY, with_cell, explode_cells_in_radius
from airledger.operators.sequences import (
    MAX_FLIGHT_GAP,
    RUN_KEY,
    aggregate_daily_runs,
    with_previous,
    with_run_start,
)
from airledger.operators.sightings import sightings
from airledger.registry import query
from airledger.sources.folders import materialize, new_scratch_path
from airledger.sources.tables import read_history

NUM_WAYPOINTS = 17

# Roughly the distance an airliner flies between polls, which limits the precision of path endpoints.
CORRIDOR_WIDTH_M = 60_000.0

# Indices of the waypoints whose cells form the bundle key.
_ANCHOR_INDICES = (0, NUM_WAYPOINTS // 2, NUM_WAYPOINTS - 1)

_BUNDLES_PER_SALT = 500


def find_corridors(
    history: DataFrame,
    corridors_path: str,
    width_m: float = CORRIDOR_WIDTH_M,
    min_flights: int = 2,
) -> DataFrame:
    """Assign flights to corridors where possible and write the corridors to ``corridors_path``.

    All flights in a corridor stay within ``width_m`` of its leader's path at every waypoint, so the
    two directions of a route are separate corridors. Each flight's row has its corridor's size and
    ``typical_path`` (the mean waypoints, as WKT) and the flight's mean distance from that path. These
    are null if the flight stays within ``width_m`` of its start or its corridor has fewer than
    ``min_flights`` flights.
    """
    flights = flight_paths(history)
    repeated_origin = F.flatten(F.array_repeat(F.slice("path", 1, 3), NUM_WAYPOINTS))
    leaves_origin = (
        F.array_max(_waypoint_distances_m("path", repeated_origin)) > width_m
    )
    anchor_coords = (
        F.col("path")[3 * anchor + axis]
        for anchor in _ANCHOR_INDICES
        for axis in range(3)
    )
    bundle_key = F.xxhash64(
        *(F.floor(coord * EARTH_RADIUS_M / (width_m / 2)) for coord in anchor_coords)
    )
    flights = materialize(
        flights.withColumn("bundle", F.when(leaves_origin, bundle_key)), "flight-paths"
    )

    members = (
        flights.join(
            _assign_leaders(_compute_mean_paths(flights, "bundle"), width_m), "bundle"
        )
        .filter(F.array_max(_waypoint_distances_m("path", "leading_path")) <= width_m)
        .select("icao24", "first_seen", "corridor_id", "path")
    )
    members = materialize(members, "corridor-members")
    corridors = _compute_mean_paths(members, "corridor_id").filter(
        F.col("flights") >= min_flights
    )
    corridors = corridors.select(
        "corridor_id",
        F.col("flights").alias("corridor_flights"),
        F.col("path").alias("mean_path"),
        _wkt_linestring().alias("typical_path"),
    )
    corridors.write.parquet(corridors_path)
    saved_corridors = history.sparkSession.read.schema(corridors.schema).parquet(
        corridors_path
    )

    total_offset = F.aggregate(
        _waypoint_distances_m("path", "mean_path"), F.lit(0.0), lambda acc, x: acc + x
    )
    assignments = members.join(saved_corridors, "corridor_id").withColumn(
        "deviation_m", total_offset / NUM_WAYPOINTS
    )
    return (
        flights.drop("path")
        .join(assignments, ["icao24", "first_seen"], "left")
        .select(
            "icao24",
            "first_seen",
            "last_seen",
            "corridor_id",
            "corridor_flights",
            "deviation_m",
            "typical_path",
        )
    )


def flight_paths(history: DataFrame) -> DataFrame:
    """Return one row per flight, with ``path`` as a flat array of ``NUM_WAYPOINTS`` (x, y, z) points.

    Shared addresses are excluded because they have no single path, and implausible position jumps
    are skipped. The path is null for a flight with no positions.
    """
    input_cols = ("latitude", "longitude", "on_ground")
    sightings_df = sightings(history.filter(is_unique_address()), *input_cols)
    lagged = with_previous(
        sightings_df.filter("on_ground IS NOT NULL"),
        *input_cols,
        max_gap=MAX_FLIGHT_GAP,
    )
    max_distance_m = MAX_PLAUSIBLE_SPEED * (
        F.col("poll_time") - F.col("previous.poll_time")
    )
    is_jump = (distance_m("previous", position()) > max_distance_m).eqNullSafe(True)
    point = F.when(
        is_positioned() & ~is_jump, F.struct("poll_time", "latitude", "longitude")
    )
    daily_runs = aggregate_daily_runs(
        with_run_start(
            lagged.filter(is_airborne()), ~F.col("previous.on_ground").eqNullSafe(False)
        ),
        F.collect_list(point).alias("points"),
        max_gap=MAX_FLIGHT_GAP,
    )

    @F.arrow_udf("array<double>")
    def resample_udf(points: pa.Array) -> pa.Array:
        return resample_paths(points, NUM_WAYPOINTS)

    flights = daily_runs.groupBy(*RUN_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sort_array(F.flatten(F.collect_list("points"))).alias("points"),
    )
    return flights.select(
        "icao24", "first_seen", "last_seen", resample_udf("points").alias("path")
    )


def _assign_leaders(bundles: DataFrame, width_m: float) -> DataFrame:
    """Assign each bundle to the neighbour with the most nearby flights, which may be itself."""
    bundles = materialize(bundles, "bundles")
    probes = bundles.drop("flights")
    candidates = bundles
    for endpoint, waypoint_index in (("origin", 0), ("destination", NUM_WAYPOINTS - 1)):
        lon_lat = _to_lon_lat(waypoint_index)
        cell = F.struct(*CELL_KEY).alias(endpoint)
        exploded = explode_cells_in_radius(
            probes.withColumns(lon_lat), width_m, 2 * width_m
        )
        probes = exploded.select(*probes.columns, cell)
        candidates = with_cell(candidates.withColumns(lon_lat), 2 * width_m).select(
            *candidates.columns, cell
        )

    candidates = candidates.withColumnsRenamed(
        {"bundle": "corridor_id", "path": "leading_path"}
    )
    pairs = salted_join(
        probes, candidates, ["origin", "destination"], _BUNDLES_PER_SALT
    )
    pairs = pairs.filter(
        F.array_max(_waypoint_distances_m("path", "leading_path")) <= width_m
    )
    pairs = materialize(
        pairs.select("bundle", "corridor_id", "flights"), "neighbouring-bundles"
    )

    traffic = (
        pairs.groupBy("bundle").agg(F.sum("flights")).toDF("corridor_id", "traffic")
    )
    leader_id = F.max(F.struct("traffic", "corridor_id"))["corridor_id"].alias(
        "corridor_id"
    )
    leaders = pairs.join(traffic, "corridor_id").groupBy("bundle").agg(leader_id)
    paths = bundles.select("bundle", "path").toDF("corridor_id", "leading_path")
    return leaders.join(paths, "corridor_id")


def _compute_mean_paths(flights: DataFrame, key: str) -> DataFrame:
    """Return the number of ``flights`` and their mean ``path`` for each non-null key."""
    avg_exprs = ", ".join(f"avg(path[{index}])" for index in range(3 * NUM_WAYPOINTS))
    grouped = flights.filter(F.col(key).isNotNull()).groupBy(key)
    return grouped.agg(
        F.count("*").alias("flights"), F.expr(f"array({avg_exprs}) AS path")
    )


def _waypoint_distances_m(path_a: ColumnOrName, path_b: ColumnOrName) -> Column:
    """Return the Euclidean distance in metres between two paths at each waypoint."""
    path_a, path_b = to_column(path_a), to_column(path_b)

    def distance_at(offset: Column) -> Column:
        squared_diffs = (
            (path_a[offset + axis] - path_b[offset + axis]) ** 2 for axis in range(3)
        )
        return EARTH_RADIUS_M * F.sqrt(sum(squared_diffs))

    return F.transform(F.lit(list(range(0, 3 * NUM_WAYPOINTS, 3))), distance_at)


def _to_lon_lat(waypoint_index: Column | int) -> dict[str, Column]:
    x, y, z = (F.col("path")[3 * waypoint_index + axis] for axis in range(3))
    return {
        "longitude": F.degrees(F.atan2(y, x)),
        "latitude": F.degrees(F.atan2(z, F.hypot(x, y))),
    }


def _wkt_linestring() -> Column:
    def format_point(waypoint_index: Column) -> Column:
        return F.format_string("%.4f %.4f", *_to_lon_lat(waypoint_index).values())

    points = F.array_join(
        F.transform(F.lit(list(range(NUM_WAYPOINTS))), format_point), ", "
    )
    return F.format_string("LINESTRING (%s)", points)


@query
def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster whole flights by path shape into corridors, each with a typical path."""
    return find_corridors(
        read_history(spark, data_dir), new_scratch_path(spark, "corridors")
    )
