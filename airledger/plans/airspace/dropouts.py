"""Coverage dropouts of airborne aircraft, by grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import seconds_between
from airledger.functions.geo import is_positioned
from airledger.functions.labels import is_unique_address, is_airborne
from airledger.operators.sequences import number_polls, forward_fill, with_lag_value
from airledger.operators.sightings import sightings
from airledger.plans.airspace.grid import DegreeGrid
from airledger.registry import query
from airledger.sources.folders import materialize
from airledger.sources.tables import read_history


def dropouts_by_cell(history: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Count steps (pairs of consecutive airborne sightings) and dropouts per grid cell.

    A dropout is a step of any duration that skips at least one recorded poll. Polls missed by the
    feed itself and sightings without a position do not count as dropouts. Each step is attributed
    to the cell of the aircraft's last known position, or to null if it has not reported one yet.
    """
    grid = DegreeGrid(cells_per_degree)
    polls = materialize(number_polls(history), "polls")
    sightings_df = sightings(
        history.filter(is_unique_address()), "latitude", "longitude", "on_ground"
    )
    cell = F.when(is_positioned(), grid.cell_id()).alias("cell")
    sightings_df = sightings_df.select("icao24", "poll_time", "on_ground", cell).join(
        polls, "poll_time"
    )
    contact_struct = F.struct("poll_time", "poll_no", "on_ground", "cell")
    contacts = forward_fill(sightings_df, "cell").withColumn("contact", contact_struct)

    missed_polls = F.col("poll_no") - F.col("before.poll_no") - 1
    dropout_seconds = F.when(
        missed_polls > 0, seconds_between("before.poll_time", "poll_time")
    )
    return (
        with_lag_value(contacts, ["icao24"], "contact", "before")
        .filter(is_airborne() & is_airborne("before.on_ground"))
        .groupBy(*grid.coordinates_of("before.cell"))
        .agg(
            F.count("*").alias("step_count"),
            F.count(dropout_seconds).alias("dropouts"),
            (F.count(dropout_seconds) / F.count("*")).alias("dropout_share"),
            F.sum(missed_polls).alias("missed_polls"),
            F.max(dropout_seconds).alias("longest_silence"),
        )
    )


@query
def coverage_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map in-flight coverage dropouts to show where another receiver would help most."""
    return dropouts_by_cell(read_history(spark, data_dir))
