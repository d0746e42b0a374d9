"""Score flights by their deviation from baseline behaviour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.geo import distance_m, position, normalise_angle
from airledger.functions.labels import (
    MAX_PLAUSIBLE_SPEED,
    is_unique_address,
    is_airborne,
    is_emergency,
)
from airledger.functions.values import clamp, finite
from airledger.operators.sequences import (
    MAX_FLIGHT_GAP,
    RUN_KEY,
    aggregate_daily_runs,
    with_previous,
    with_run_start,
)
from airledger.operators.sightings import positioned_sightings
from airledger.registry import query
from airledger.sources.folders import materialize, new_scratch_path
from airledger.sources.tables import read_history

# Per-sighting features, each with the minimum scale used to normalise its deviation.
# Units are m/s, except for acceleration (m/s per second) and turn rate (degrees per second).
BEHAVIOUR_MIN_SCALES = {
    "speed": 10.0,
    "climb_rate": 1.0,
    "height_change": 1.0,
    "acceleration": 0.02,
    "turn_rate": 0.01,
    "speed_mismatch": 10.0,
}

_BASELINE_QUANTILES = (0.01, 0.5, 0.99)

# A single outlier must not outweigh a sustained anomaly, so deviations are capped and each
# flight's score is smoothed with a pseudo-count of normal sightings.
_DEVIATION_CAP = 8.0
_PRIOR_SIGHTINGS = 3

_ALTITUDE_BAND_M = 2_000
_MAX_ALTITUDE_BAND = 6


def score_flights(history: DataFrame, profile_path: str) -> DataFrame:
    """Return each flight's ``anomaly_score`` and the time and feature of its peak deviation.

    The baseline is the 1st, 50th and 99th percentile of each feature per altitude band, computed
    from sightings without an emergency code and written to ``profile_path``. A deviation of 1 is
    the boundary of that range. The score is the mean ``log2`` of the deviations, floored at 1: 0 for
    a flight that stays in range, and about 1 for one with a constant deviation of 2.

    Shared addresses and implausible position changes are data quality issues rather than flight
    anomalies, and are handled by ``position_jumps``.
    """
    features = materialize(
        _extract_behaviour_features(history.filter(is_unique_address())), "behaviour"
    )
    # Safe to broadcast: one row per altitude band, and the number of bands is fixed.
    profile = F.broadcast(
        _fit_baseline_profile(features.filter(~F.col("emergency")), profile_path)
    )
    max_deviation = F.greatest(*map(_scaled_deviation, BEHAVIOUR_MIN_SCALES))
    daily_runs = aggregate_daily_runs(
        features.join(profile, "altitude_band", "left").withColumn(
            "worst", max_deviation
        ),
        F.count("*").alias("sightings"),
        F.sum(F.log2(clamp("worst.deviation", 1.0, _DEVIATION_CAP))).alias("excess"),
        F.max("worst").alias("worst"),
        F.max("emergency").alias("emergency"),
        max_gap=MAX_FLIGHT_GAP,
    )
    flights = daily_runs.groupBy(*RUN_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        (F.sum("excess") / (F.sum("sightings") + _PRIOR_SIGHTINGS)).alias(
            "anomaly_score"
        ),
        F.max("worst")["deviation"].alias("peak_deviation"),
        F.max("worst")["poll_time"].alias("peak_poll"),
        F.max("worst")["behaviour"].alias("peak_behaviour"),
        F.max("emergency").alias("emergency_declared"),
    )
    return flights.drop("home_day", "run_start")


def _fit_baseline_profile(baseline_df: DataFrame, path: str) -> DataFrame:
    quantiles = (
        F.percentile_approx(name, _BASELINE_QUANTILES, 1_000).alias(name)
        for name in BEHAVIOUR_MIN_SCALES
    )
    profile = baseline_df.groupBy("altitude_band").agg(
        F.struct(*quantiles).alias("normal")
    )
    profile.write.parquet(path)
    return baseline_df.sparkSession.read.schema(profile.schema).parquet(path)


def _extract_behaviour_features(history: DataFrame) -> DataFrame:
    lag_cols = ("on_ground", "baro_altitude", "velocity", "true_track", "time_position")
    sightings_df = positioned_sightings(history, *lag_cols, "vertical_rate", "squawk")
    lagged = with_previous(
        sightings_df, "latitude", "longitude", *lag_cols, max_gap=MAX_FLIGHT_GAP
    )
    airborne = lagged.filter(is_airborne()).withColumn(
        "before", F.when(is_airborne("previous.on_ground"), F.col("previous"))
    )
    runs = with_run_start(airborne, F.isnull("before"))

    def delta(name: str) -> Column:
        return F.col(name).cast("double") - F.col(f"before.{name}")

    elapsed_s = F.col("poll_time") - F.col("before.poll_time")
    is_plausible = F.col("moved_m") <= MAX_PLAUSIBLE_SPEED * delta("time_position")
    implied_speed = F.when(
        is_plausible, F.try_divide("moved_m", delta("time_position"))
    )
    features = {
        "speed": F.col("velocity"),
        "climb_rate": F.col("vertical_rate"),
        "height_change": delta("baro_altitude") / elapsed_s,
        "acceleration": delta("velocity") / elapsed_s,
        "turn_rate": normalise_angle(delta("true_track")) / elapsed_s,
        "speed_mismatch": implied_speed
        - (F.col("velocity") + F.col("before.velocity")) / 2,
    }
    band = F.floor(
        clamp(
            F.abs("baro_altitude") / _ALTITUDE_BAND_M,
            -1,
            _MAX_ALTITUDE_BAND,
            missing=-1,
        )
    )
    return runs.withColumn("moved_m", distance_m("before", position())).select(
        "icao24",
        "poll_time",
        "day_no",
        "run_start",
        F.coalesce(is_emergency(), F.lit(False)).alias("emergency"),
        band.alias("altitude_band"),
        *(finite(features[name]).alias(name) for name in BEHAVIOUR_MIN_SCALES),
    )


def _scaled_deviation(name: str) -> Column:
    """Compute a feature's distance from its median, scaled by the baseline spread on that side."""
    value = F.col(name)
    low, median, high = (F.col("normal")[name][index] for index in range(3))
    baseline_spread = F.when(value > median, high - median).otherwise(median - low)
    deviation = F.abs(value - median) / F.greatest(
        baseline_spread, F.lit(BEHAVIOUR_MIN_SCALES[name])
    )
    deviation_or_zero = F.coalesce(deviation, F.lit(0.0)).alias("deviation")
    return F.struct(deviation_or_zero, "poll_time", F.lit(name).alias("behaviour"))


@query
def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per flight to detect incidents not signalled by a squawk code."""
    return score_flights(
        read_history(spark, data_dir), new_scratch_path(spark, "normal-profile")
    )
