"""Geospatial column expressions for positions and distances.

A *position* is a struct with the fields ``latitude`` and ``longitude``, in degrees.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.errors import ConfigurationError
from airledger.functions.values import ColumnOrName, clamp, to_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180

_Z_ORDER_BITS = 24


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def __post_init__(self) -> None:
        if not (self.min_lat <= self.max_lat and self.min_lon <= self.max_lon):
            raise ConfigurationError(f"a minimum exceeds its maximum in {self}")

    def holds_row(self) -> Column:
        """Check whether the row is inside the box. Null and NaN coordinates never match."""
        lat_in_range = F.col("latitude").between(self.min_lat, self.max_lat)
        return lat_in_range & F.col("longitude").between(self.min_lon, self.max_lon)


GLOBE = BoundingBox(-90.0, 90.0, -180.0, 180.0)

# The region requested from the feed: the contiguous United States.
POLLED_BOX = BoundingBox(min_lat=24.4, max_lat=49.4, min_lon=-125.0, max_lon=-66.9)


def is_positioned() -> Column:
    """Check whether the row has a valid latitude and longitude."""
    return GLOBE.holds_row()


def position() -> Column:
    """Return the row's coordinates as a position struct."""
    return F.struct("latitude", "longitude")


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle (haversine) distance between two positions, in metres."""
    start, end = to_column(start), to_column(end)
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_angle = F.asin(
        F.sqrt(F.pow(sin_half_dlat, 2) + cos_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, rounding error can push the square root above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(half_angle, F.lit(math.pi / 2))


def bearing(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the initial bearing from ``start`` to ``end``, in degrees clockwise from north."""
    start, end = to_column(start), to_column(end)
    from_lat = F.radians(start["latitude"])
    to_lat = F.radians(end["latitude"])
    dlon = F.radians(end["longitude"] - start["longitude"])
    north = F.cos(from_lat) * F.sin(to_lat) - F.sin(from_lat) * F.cos(to_lat) * F.cos(
        dlon
    )
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(to_lat), north))


def destination(
    start: ColumnOrName, heading: ColumnOrName, metres: ColumnOrName
) -> Column:
    """Return the great-circle destination for a start position, initial heading and distance."""
    start = to_column(start)
    course = F.radians(heading)
    arc = to_column(metres) / EARTH_RADIUS_M
    from_lat = F.radians(start["latitude"])
    sin_lat = F.sin(from_lat) * F.cos(arc) + F.cos(from_lat) * F.sin(arc) * F.cos(
        course
    )
    east = F.sin(course) * F.sin(arc) * F.cos(from_lat)
    dlon = F.atan2(east, F.cos(arc) - F.sin(from_lat) * sin_lat)
    return F.struct(
        F.degrees(F.asin(clamp(sin_lat, -1.0, 1.0))).alias("latitude"),
        normalise_angle(start["longitude"] + F.degrees(dlon)).alias("longitude"),
    )


def normalise_angle(angle: Column) -> Column:
    """Wrap an angle, such as a heading or longitude difference, to the range [-180, 180)."""
    return F.pmod(angle + 180, F.lit(360)) - 180


def z_order() -> Column:
    """Return the Z-order (Morton) code of the row's position, which preserves spatial locality."""
    steps_per_degree = (2**_Z_ORDER_BITS - 1) / 360

    def spread_bits(degrees: str) -> str:
        steps = f"bigint(({degrees}) * {steps_per_degree}D)"
        return " | ".join(
            f"shiftleft({steps} & {1 << bit}, {bit})" for bit in range(_Z_ORDER_BITS)
        )

    lat_bits = spread_bits("latitude + 90")
    lon_bits = spread_bits("longitude + 180")
    return F.expr(f"shiftleft({lat_bits}, 1) | ({lon_bits})")
