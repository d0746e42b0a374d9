"""Flight legs: sessionize sightings into legs and match their origin and destination airfields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import utc_day
from airledger.functions.geo import is_positioned
from airledger.functions.labels import is_airborne
from airledger.functions.values import nan_to_null, normal_callsign
from airledger.operators.proximity import with_nearest_site
from airledger.operators.sequences import (
    MAX_FLIGHT_GAP,
    RUN_KEY,
    aggregate_daily_runs,
    pair_consecutive_rows,
    with_previous,
    with_run_start,
)
from airledger.operators.sightings import positioned_sightings, sightings
from airledger.registry import query
from airledger.sources.tables import read_history, read_table

# Maximum distance for matching an aircraft on the ground to an airfield.
AIRFIELD_RADIUS_M = 5_000.0

_LEG_FIELDS = ("callsign", "latitude", "longitude", "baro_altitude", "on_ground")


def split_into_legs(history: DataFrame) -> DataFrame:
    """Return one row per contiguous run of airborne sightings, with its most frequent callsign."""
    return _build_legs(sightings(history, *_LEG_FIELDS)).drop("departure", "arrival")


def count_movements(history: DataFrame, airfields: DataFrame) -> DataFrame:
    """Count takeoffs and landings by the airfield and UTC day of their ground sighting."""
    state_cols = ("latitude", "longitude", "on_ground")
    states = positioned_sightings(history, "on_ground").filter(
        F.col("on_ground").isNotNull()
    )
    is_landing = F.col("on_ground")
    transitions = pair_consecutive_rows(states, *state_cols).filter(
        is_landing != F.col("previous.on_ground")
    )
    ground_row = F.when(is_landing, F.struct("poll_time", *state_cols)).otherwise(
        F.col("previous")
    )
    movements = transitions.select("on_ground", ground_row.alias("ground"))
    counts = (
        _with_airfield(movements, "ground", airfields, "airfield_id")
        .groupBy("airfield_id", utc_day("ground.poll_time").alias("utc_day"))
        .agg(
            F.count_if(~is_landing).alias("takeoffs"),
            F.count_if(is_landing).alias("landings"),
        )
    )
    enriched = counts.join(
        airfields.select("airfield_id", "airfield_name"), "airfield_id"
    )
    return enriched.select(
        "airfield_id", "utc_day", "airfield_name", "takeoffs", "landings"
    )


def build_flight_log(history: DataFrame, airfields: DataFrame) -> DataFrame:
    """Return the legs from :func:`split_into_legs` with their origin and destination airfields.

    ``departed_at`` and ``arrived_at`` are the poll times of the ground sightings before and after a
    leg, or null if the aircraft entered or left coverage while airborne. An airfield ID is also
    null if the ground sighting has no position or matches no airfield.
    """
    return _with_endpoints(
        _build_legs(sightings(history, *_LEG_FIELDS)), airfields
    ).drop("max_altitude")


def count_routes(history: DataFrame, airfields: DataFrame) -> DataFrame:
    """Count flights per origin-destination pair, using only sightings that have a position."""
    route_key = ["origin_id", "destination_id"]
    return (
        _with_endpoints(
            _build_legs(positioned_sightings(history, *_LEG_FIELDS)), airfields
        )
        .dropna(subset=route_key)
        .groupBy(*route_key)
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("icao24").alias("aircraft"),
            F.avg(F.col("arrived_at") - F.col("departed_at")).alias("mean_seconds"),
        )
    )


def _build_legs(states: DataFrame) -> DataFrame:
    """Build legs with their departure and arrival ground sightings.

    Each run consists of a leg and the ground sighting that ends it.
    """
    position_cols = ("latitude", "longitude")
    valid_states = states.filter(F.col("on_ground").isNotNull())
    valid_states = valid_states.withColumn(
        "callsign", F.when(is_airborne(), normal_callsign())
    )
    lagged = with_previous(
        valid_states, "on_ground", *position_cols, max_gap=MAX_FLIGHT_GAP
    )
    was_airborne = F.col("previous.on_ground").eqNullSafe(False)
    max_exprs = {
        "last_airborne": F.when(is_airborne(), F.col("poll_time")),
        "max_altitude": F.when(is_airborne(), nan_to_null("baro_altitude")),
    }
    # A run has at most one ground sighting per endpoint, so its fields can be aggregated separately.
    for name in ("poll_time", *position_cols):
        max_exprs[f"departure_{name}"] = F.when(
            F.col("previous.on_ground"), F.col("previous")[name]
        )
        max_exprs[f"arrival_{name}"] = F.when(F.col("on_ground"), F.col(name))
    daily_runs = aggregate_daily_runs(
        with_run_start(lagged.filter(is_airborne() | was_airborne), ~was_airborne),
        F.count_if(is_airborne()).alias("sightings"),
        *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
        max_gap=MAX_FLIGHT_GAP,
        by=["callsign"],
    )

    def build_endpoint_struct(endpoint: str) -> Column:
        fields = (
            F.col(f"{endpoint}_{name}").alias(name)
            for name in ("poll_time", *position_cols)
        )
        return F.struct(*fields).alias(endpoint)

    agg_exprs = [
        F.sum("sightings").alias("sightings"),
        *(F.max(n).alias(n) for n in max_exprs),
    ]
    callsign_sort_key = F.when(
        F.col("callsign").isNotNull(), F.struct(-F.col("sightings"), "callsign")
    )
    return (
        daily_runs.groupBy(*RUN_KEY, "callsign")
        .agg(*agg_exprs)
        .groupBy(*RUN_KEY)
        .agg(*agg_exprs, F.min(callsign_sort_key)["callsign"].alias("callsign"))
        .select(
            "icao24",
            F.col("run_start").alias("first_seen"),
            F.col("last_airborne").alias("last_seen"),
            "sightings",
            "callsign",
            "max_altitude",
            F.col("departure_poll_time").isNotNull().alias("took_off"),
            F.col("arrival_poll_time").isNotNull().alias("landed"),
            *map(build_endpoint_struct, ("departure", "arrival")),
        )
    )


def _with_endpoints(legs: DataFrame, airfields: DataFrame) -> DataFrame:
    """Replace the departure and arrival structs with their airfield IDs and poll times."""
    legs = _with_airfield(legs, "departure", airfields, "origin_id")
    legs = _with_airfield(legs, "arrival", airfields, "destination_id")
    time_cols = {
        "departed_at": F.col("departure.poll_time"),
        "arrived_at": F.col("arrival.poll_time"),
    }
    return legs.withColumns(time_cols).drop("departure", "arrival")


def _with_airfield(
    df: DataFrame, position_col: str, airfields: DataFrame, id_col: str
) -> DataFrame:
    """Add the ID of the airfield nearest to ``position_col``, or null if none is within range."""
    sites = airfields.filter(is_positioned()).withColumnRenamed("airfield_id", "id")
    points = df.select("*", f"{position_col}.latitude", f"{position_col}.longitude")
    points = points.withColumns(
        {
            name: F.when(is_positioned(), F.col(name))
            for name in ("latitude", "longitude")
        }
    )
    return with_nearest_site(points, sites, id_col, AIRFIELD_RADIUS_M).drop(
        "latitude", "longitude"
    )


@query
def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each aircraft's history into flight legs."""
    return split_into_legs(read_history(spark, data_dir))


@query
def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count takeoffs and landings per airfield and day."""
    return count_movements(
        read_history(spark, data_dir), read_table(spark, data_dir, "airfields")
    )


@query
def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per route for flights with a known origin and destination."""
    return count_routes(
        read_history(spark, data_dir), read_table(spark, data_dir, "airfields")
    )


@query
def flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every flight with its callsign and estimated origin and destination."""
    return build_flight_log(
        read_history(spark, data_dir), read_table(spark, data_dir, "airfields")
    )
