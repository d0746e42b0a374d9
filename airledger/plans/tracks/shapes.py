"""Track geometry: resampling onto a regular time grid and polyline simplification."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import POLL_INTERVAL
from airledger.functions.values import nan_to_null
from airledger.operators.kernels import simplify_lines
from airledger.operators.sequences import (
    RUN_KEY,
    aggregate_daily_runs,
    with_previous,
    with_run_start,
)
from airledger.operators.sightings import positioned_sightings
from airledger.registry import query
from airledger.sources.tables import read_history

TOLERANCE_DEGREES = 0.02


def resample_tracks(history: DataFrame, interval: int = POLL_INTERVAL) -> DataFrame:
    """Resample each track at multiples of ``interval``, interpolating linearly between sightings."""
    position_cols = ("latitude", "longitude", "baro_altitude")
    lagged = with_previous(
        positioned_sightings(history, "baro_altitude"), *position_cols
    )
    poll_time, prev_time, grid_time = map(
        F.col, ("poll_time", "previous.poll_time", "grid_time")
    )
    lower_bound = F.coalesce(prev_time + 1, poll_time)
    grid_start = F.try_add(
        lower_bound, (interval - F.pmod(lower_bound, F.lit(interval))) % interval
    )
    is_interpolated = grid_time != poll_time

    def interpolate(name: str) -> Column:
        before = nan_to_null(f"previous.{name}")
        after = nan_to_null(name)
        interpolated = before + (after - before) * (grid_time - prev_time) / (
            poll_time - prev_time
        )
        return F.when(is_interpolated, interpolated).otherwise(F.col(name)).alias(name)

    return (
        lagged.filter(grid_start <= poll_time)
        .withColumn(
            "grid_time", F.explode(F.sequence(grid_start, poll_time, F.lit(interval)))
        )
        .withColumn("interpolated", is_interpolated)
        .select("icao24", "grid_time", *map(interpolate, position_cols), "interpolated")
    )


def simplify_tracks(
    history: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each track with the Douglas-Peucker algorithm, using ``tolerance`` in degrees.

    Each track is collected into a single array. It has at most one point per poll, which amounts
    to a few megabytes per year.
    """
    daily_runs = aggregate_daily_runs(
        with_run_start(
            with_previous(positioned_sightings(history)), F.isnull("previous")
        ),
        F.collect_list(F.struct("poll_time", "latitude", "longitude")).alias("points"),
    )
    tracks = daily_runs.groupBy(*RUN_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("points"))).alias("points")
    )

    @F.arrow_udf(tracks.schema["points"].dataType)
    def simplify_udf(points: pa.Array) -> pa.Array:
        return simplify_lines(points, tolerance)

    track_start = F.col("run_start").alias("track_start")
    simplified = tracks.select("icao24", track_start, F.inline(simplify_udf("points")))
    return simplified.select(
        "icao24", "poll_time", "track_start", "latitude", "longitude"
    )


@query
def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks onto a regular five-minute grid to correct for poll drift and missed polls."""
    return resample_tracks(read_history(spark, data_dir))


@query
def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks while preserving their shape, for rendering and long-term storage."""
    return simplify_tracks(read_history(spark, data_dir))
