"""Distinct aircraft counts over time and by other dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import HOUR, utc_day
from airledger.functions.labels import flight_phase, is_airborne
from airledger.operators.carriers import with_carrier
from airledger.operators.sequences import (
    count_returning_aircraft,
    cumulative_window,
    with_lag_value,
)
from airledger.operators.sightings import sightings
from airledger.registry import query
from airledger.sources.tables import read_history, read_table


def compute_rolling_counts(
    history: DataFrame, window_seconds: int = 2 * HOUR
) -> DataFrame:
    """Count distinct polls, aircraft and airborne aircraft in the trailing window of each poll.

    Time is split into buckets of ``window_seconds``. Only an aircraft's first and last poll in each
    bucket matter, as they determine when it enters and leaves the sliding window. A running sum of
    these deltas within each bucket gives the exact count without duplicating rows per window.
    """
    # Offsets are relative to the bucket start, so they cannot overflow for any poll time.
    offset = F.pmod("poll_time", F.lit(window_seconds))
    bucket = F.expr(
        f"poll_time DIV {window_seconds} - int(poll_time % {window_seconds} < 0) AS block"
    )
    airborne_offset = F.when(is_airborne(), offset)
    bounds = history.groupBy("icao24", bucket).agg(
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.min(airborne_offset).alias("first_airborne"),
        F.max(airborne_offset).alias("last_airborne"),
    )
    # Align each bucket's first offsets with the last offsets of the previous bucket.
    bound_cols = ("first", "first_airborne", "last", "last_airborne")
    shifted_bounds = bounds.selectExpr(
        "icao24",
        "stack(2, block, first, first_airborne, NULL, NULL,"
        f" block + 1, NULL, NULL, last, last_airborne) AS (block, {', '.join(bound_cols)})",
    )
    aligned_bounds = shifted_bounds.groupBy("icao24", "block").agg(
        *(F.max(c).alias(c) for c in bound_cols)
    )
    aircraft_deltas = F.concat(
        _count_deltas("aircraft", F.col("last"), F.col("first")),
        _count_deltas("airborne", F.col("last_airborne"), F.col("first_airborne")),
    )
    polls = history.select("poll_time", bucket, offset.alias("moment")).distinct()
    poll_deltas = polls.selectExpr(
        "stack(3, block, poll_time, 'polls', moment, 1, block + 1, NULL, 'polls', 0L, 1,"
        " block + 1, NULL, 'polls', moment + 1, -1)"
    )
    null_poll_time = F.lit(None).alias("poll_time")
    deltas = aligned_bounds.select(
        "block", null_poll_time, F.inline(aircraft_deltas)
    ).union(poll_deltas)

    def sum_deltas(measure: str) -> Column:
        delta = F.when(F.col("measure") == measure, F.col("change")).otherwise(0)
        return F.sum(delta).alias(measure)

    deltas_by_offset = deltas.filter(F.col("moment").isNotNull()).groupBy(
        "block", "moment"
    )
    net_deltas = map(sum_deltas, ("polls", "aircraft", "airborne"))
    running_window = cumulative_window(Window.partitionBy("block").orderBy("moment"))
    return (
        deltas_by_offset.agg(F.max("poll_time").alias("poll_time"), *net_deltas)
        .select(
            "poll_time",
            F.sum("polls").over(running_window).alias("polls"),
            F.sum("aircraft").over(running_window).alias("aircraft"),
            F.sum("airborne").over(running_window).alias("airborne_aircraft"),
        )
        .filter(F.col("poll_time").isNotNull())
    )


def _count_deltas(
    measure: str, prev_last_offset: Column, first_offset: Column
) -> Column:
    """Build an aircraft's +1/-1 deltas within a bucket. Deltas that do not apply have a null offset.

    The aircraft is counted from the bucket start through ``prev_last_offset`` (its last offset in
    the previous bucket), and again from ``first_offset`` onward.
    """
    overlaps = F.coalesce(first_offset <= prev_last_offset, F.lit(False))
    events = (
        (F.when(prev_last_offset.isNotNull(), F.lit(0).cast("bigint")), 1),
        (F.when(~overlaps, prev_last_offset + 1), -1),
        (F.when(~overlaps, first_offset), 1),
    )
    measure_col = F.lit(measure).alias("measure")
    return F.array(
        *(
            F.struct(measure_col, offset.alias("moment"), F.lit(delta).alias("change"))
            for offset, delta in events
        )
    )


def count_changes_between_polls(history: DataFrame) -> DataFrame:
    """For each poll, count aircraft that appeared, stayed or vanished since the previous poll."""
    polls = (
        count_returning_aircraft(history)
        .groupBy("poll_time")
        .agg(
            F.sum("aircraft").alias("aircraft"),
            F.max("seen_before").alias("latest_before"),
            F.max_by("aircraft", "seen_before").alias("seen_then"),
        )
        .withColumn("poll", F.struct("poll_time", "aircraft"))
    )
    prev_poll = F.col("before")
    retained_count = F.when(
        F.col("latest_before") == prev_poll.poll_time, F.col("seen_then")
    ).otherwise(0)
    return with_lag_value(polls, [], "poll", "before").select(
        "poll_time",
        prev_poll.poll_time.alias("previous_poll"),
        (F.col("aircraft") - retained_count).alias("appeared"),
        retained_count.alias("stayed"),
        (F.coalesce(prev_poll.aircraft, F.lit(0)) - retained_count).alias("vanished"),
    )


def build_airborne_cube(history: DataFrame, carrier_prefixes: DataFrame) -> DataFrame:
    """Count airborne sightings and distinct aircraft by day, carrier and phase, with all subtotals.

    The cube expands its input eightfold, so it is pre-aggregated to one row per aircraft and group.
    """
    dimensions = ["utc_day", "carrier", "phase"]
    airborne = sightings(history, "callsign", "on_ground", "vertical_rate").filter(
        is_airborne()
    )
    enriched = with_carrier(airborne, carrier_prefixes).withColumns(
        {"utc_day": utc_day(), "phase": flight_phase()}
    )
    cube = enriched.groupBy(*dimensions, "icao24").count().cube(*dimensions)
    totals = cube.agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("count").alias("sightings"),
        F.count_distinct("icao24").alias("aircraft"),
    )
    label_exprs = (f"coalesce(string({name}), 'ALL') AS {name}" for name in dimensions)
    return totals.selectExpr("rollup_level", *label_exprs, "sightings", "aircraft")


@query
def rolling_two_hour_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct aircraft count over a trailing two-hour window for each poll."""
    return compute_rolling_counts(read_history(spark, data_dir))


@query
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft that appear, stay or vanish between consecutive polls."""
    return count_changes_between_polls(read_history(spark, data_dir))


@query
def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic by day, carrier and phase, with all subtotals."""
    carrier_prefixes = read_table(spark, data_dir, "carrier_prefixes")
    return build_airborne_cube(read_history(spark, data_dir), carrier_prefixes)
