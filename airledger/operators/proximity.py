"""Finding what is near a position through equi-joins on a grid, never by trying all pairs.

The grid consists of rings of latitude, each cut into as many cells as fit around it. Cells are thus
about square everywhere, and searches work across the date line and the poles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.geo import METRES_PER_DEGREE, distance_m, position, z_order
from airledger.operators.joins import salted_join
from airledger.operators.sightings import SIGHTING_KEY
from airledger.sources.folders import materialize

CELL_KEY = ("ring", "sector")

_HALF_CIRCUMFERENCE_M = 180 * METRES_PER_DEGREE

# Searches reach this much further than asked, so that floating-point error cannot lose a match.
_MARGIN_M = 1.0

# Nearest-neighbour searches use grids whose cells measure 250 m times a power of 8.
_MIN_CELL_SIZE_M = 250.0
_CELL_GROWTH_FACTOR = 8.0


def with_cell(points: DataFrame, cell_m: Column | float) -> DataFrame:
    """Add the ``CELL`` that each positioned row lies in."""
    ringed = points.withColumn("ring", _ring(F.col("latitude"), cell_m))
    sectors = _sectors_in_ring(cell_m)
    return ringed.withColumn(
        "sector", F.pmod(_sector(F.col("longitude"), sectors), sectors)
    )


def explode_cells_in_radius(
    points: DataFrame, reach_m: Column | float, cell_m: Column | float
) -> DataFrame:
    """Repeat each positioned row once for every ``CELL`` that may lie within ``reach_m`` of it."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    height = (F.lit(reach_m) + _MARGIN_M) / METRES_PER_DEGREE
    widest = F.degrees(F.asin(F.sin(F.radians(height)) / F.cos(F.radians(latitude))))
    width = F.when(
        F.abs(latitude) + height < 90, F.least(widest, F.lit(90.0))
    ).otherwise(180.0)
    south = F.greatest(latitude - height, F.lit(-90))
    north = F.least(latitude + height, F.lit(90))
    rings = F.sequence(_ring(south, cell_m), _ring(north, cell_m))

    sectors = F.col("_sectors")
    first = _sector(longitude - F.col("_width"), sectors)
    last = F.least(_sector(longitude + F.col("_width"), sectors), first + sectors - 1)
    return (
        points.withColumn("_width", width)
        .withColumn("ring", F.explode(rings))
        .withColumn("_sectors", _sectors_in_ring(cell_m))
        .withColumn("sector", F.explode(F.sequence(first, last)))
        .withColumn("sector", F.pmod("sector", sectors))
        .drop("_width", "_sectors")
    )


def with_nearest_site(
    points: DataFrame, sites: DataFrame, id_name: str, reach_m: float
) -> DataFrame:
    """Add ``id_name``: the ``id`` of the nearest site in reach, the smallest on a tie, or null.

    Sites are fixed places such as airfields. Each is filed under the few cells it reaches, and a
    point is joined to the one list of its own cell, so points are neither repeated nor regrouped.
    """
    cell_m = 4 * reach_m
    entry = F.struct("id", "latitude", "longitude")
    filed = explode_cells_in_radius(sites, reach_m, cell_m)
    index = filed.groupBy(*CELL_KEY).agg(F.collect_list(entry).alias("_sites"))

    def measured(site: Column) -> Column:
        return F.struct(
            distance_m(position(), site).alias("distance"), site.id.alias("id")
        )

    in_reach = F.filter(
        F.transform("_sites", measured), lambda site: site.distance <= reach_m
    )
    joined = with_cell(points, cell_m).join(index, list(CELL_KEY), "left")
    return joined.withColumn(id_name, F.array_min(in_reach)["id"]).drop(
        *CELL_KEY, "_sites"
    )


def nearest_in_poll(
    points: DataFrame, count: int, curves: int = 1, probes_per_salt: int = 500
) -> DataFrame:
    """For each sighting with ``is_probe``, the nearest others of its poll with ``is_target``.

    The result is exact at any distance: the probe's columns with ``neighbour_no``,
    ``neighbour_icao24`` and ``distance_m``. Ties go to the smaller address.

    The distance to any ``count`` targets bounds the search, and a probe's neighbours along a
    space-filling curve give a tight bound in crowded and in empty airspace alike. Each probe then
    searches that radius on a grid whose cells suit it. A poll that is too large to sort in one task
    is dealt out over several ``curves``, which only loosens the bound.
    """
    points = points.filter(F.col("is_probe") | F.col("is_target"))
    own_columns = [
        name for name in points.columns if name not in ("is_probe", "is_target")
    ]
    bounded = materialize(_with_search_radius(points, count, curves), "bounded-points")

    probes = bounded.filter("is_probe").select(*own_columns, "radius_m", "cell_m")
    cell_sizes = probes.agg(F.collect_set("cell_m")).first()[0]
    targets = bounded.filter("is_target").select(
        "poll_time",
        "latitude",
        "longitude",
        F.col("icao24").alias("neighbour_icao24"),
        F.explode(F.lit(cell_sizes).cast("array<double>")).alias("cell_m"),
    )
    targets = with_cell(targets, F.col("cell_m")).withColumn("neighbour", position())
    # Written out, the searches have a known size. If it is small, no target has to be shuffled.
    searches = explode_cells_in_radius(probes, F.col("radius_m"), F.col("cell_m"))
    candidates = salted_join(
        materialize(searches, "searches"),
        targets.drop("latitude", "longitude"),
        ["poll_time", "cell_m", *CELL_KEY],
        probes_per_salt,
    )
    by_distance = Window.partitionBy(*SIGHTING_KEY).orderBy(
        "distance_m", "neighbour_icao24"
    )
    return (
        candidates.filter(F.col("icao24") != F.col("neighbour_icao24"))
        .withColumn("distance_m", distance_m(position(), "neighbour"))
        .filter(F.col("distance_m") <= F.col("radius_m") + _MARGIN_M)
        .withColumn("neighbour_no", F.row_number().over(by_distance))
        .filter(F.col("neighbour_no") <= count)
        .select(*own_columns, "neighbour_no", "neighbour_icao24", "distance_m")
    )


def _with_search_radius(points: DataFrame, count: int, curves: int) -> DataFrame:
    """Add a ``radius_m`` that holds each probe's nearest targets, and the ``cell_m`` to search on.

    Of many targets on the very same spot only the first few by address can be anyone's neighbour,
    so the others cease to be targets.
    """
    along = "OVER (PARTITION BY poll_time, _curve ORDER BY _place, latitude, longitude, icao24)"
    around = [
        f"{direction}(_target, {distance}) IGNORE NULLS {along}"
        for direction in ("lag", "lead")
        for distance in range(1, count + 1)
    ]
    placed = points.withColumns(
        {
            "_curve": F.pmod(F.xxhash64("icao24"), F.lit(curves)),
            "_place": z_order(),
            "_target": F.when(F.col("is_target"), position()),
        }
    ).selectExpr(
        "*",
        f"array({', '.join(around)}) AS _around",
        f"lag(_target, {count + 1}) IGNORE NULLS {along} <=> _target AS _surplus",
    )
    distances = F.transform(
        F.array_compact("_around"), lambda at: distance_m(position(), at)
    )
    radius = F.coalesce(
        F.get(F.sort_array(distances), count - 1), F.lit(_HALF_CIRCUMFERENCE_M)
    )
    # A probe may span a few cells each way; that wastes less than cells far larger than its radius.
    wanted_cells = F.greatest(F.col("radius_m") / 2 / _MIN_CELL_SIZE_M, F.lit(1.0))
    cell_m = _MIN_CELL_SIZE_M * F.pow(
        F.lit(_CELL_GROWTH_FACTOR), F.ceil(F.log(_CELL_GROWTH_FACTOR, wanted_cells))
    )
    return (
        placed.withColumn("is_target", F.col("is_target") & ~F.col("_surplus"))
        .withColumn("radius_m", F.when(F.col("is_probe"), radius))
        .select(*points.columns, "radius_m", cell_m.alias("cell_m"))
    )


def _ring(latitude: Column, cell_m: Column | float) -> Column:
    return F.floor((latitude + 90) * METRES_PER_DEGREE / cell_m)


def _sectors_in_ring(cell_m: Column | float) -> Column:
    middle = (F.col("ring") + 0.5) * cell_m / METRES_PER_DEGREE - 90
    return F.greatest(
        F.floor(2 * _HALF_CIRCUMFERENCE_M * F.cos(F.radians(middle)) / cell_m), F.lit(1)
    )


def _sector(longitude: Column, sectors: Column) -> Column:
    return F.floor((longitude + 180) / 360 * sectors)
