"""Forecast an aircraft's position at its next sighting."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.geo import (
    bearing,
    destination,
    distance_m,
    position,
    normalise_angle,
)
from airledger.functions.labels import MAX_PLAUSIBLE_SPEED, is_airborne
from airledger.functions.values import clamp, is_finite
from airledger.operators.sequences import MAX_STEP_SECONDS, with_previous
from airledger.operators.sightings import positioned_sightings
from airledger.plans.learning.training import (
    ResidualModel,
    get_holdout_start,
    report_error_metrics,
)
from airledger.registry import query
from airledger.session import run_concurrently
from airledger.sources.folders import Folder, materialize, new_scratch_path
from airledger.sources.tables import read_history

_RESIDUAL_MODELS = (
    ResidualModel(
        "ahead_m", ["reckoned_m", "speeding_m", "climbing_m", "sinking_m", "stale_m"]
    ),
    ResidualModel("aside_m", ["turning_m", "curving_m"]),
)


def forecast_positions(history: DataFrame, model_path: str) -> DataFrame:
    """Forecast the end position of every airborne step that starts on the latest day.

    Dead reckoning from the last fix provides the baseline. Two models, trained on earlier days, predict
    the along-track and cross-track (positive right) residuals from climbing, accelerating or turning.
    """
    examples = materialize(_build_examples(history), "forecast-examples")
    holdout_start = get_holdout_start(history)
    train_df = examples.filter(F.col("next_poll") < holdout_start)
    model_dir = Folder(history.sparkSession, model_path)
    fit_tasks = [
        partial(model.prediction, train_df, model_dir) for model in _RESIDUAL_MODELS
    ]
    along_track_residual, cross_track_residual = run_concurrently(
        history.sparkSession, fit_tasks
    )

    along_track_m = F.col("reckoned_m") + along_track_residual
    course = F.col("heading") + F.degrees(F.atan2(cross_track_residual, along_track_m))
    scored = (
        examples.filter(F.col("poll_time") >= holdout_start)
        .withColumns(
            {"course": course, "way_m": F.hypot(cross_track_residual, along_track_m)}
        )
        .withColumn("predicted", destination("start", "course", "way_m"))
    )
    metrics = scored.agg(
        F.percentile_approx(distance_m("predicted", "end"), 0.5, 1_000).alias(
            "median_error_m"
        ),
        F.percentile_approx("moved_m", 0.5, 1_000).alias("median_standstill_error_m"),
    )
    report_error_metrics(metrics, model_dir)
    return scored.selectExpr(
        "icao24",
        "poll_time",
        "next_poll",
        "predicted.latitude AS predicted_latitude",
        "predicted.longitude AS predicted_longitude",
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Build one example per step. Features use nothing from the later sighting except its poll time."""
    input_cols = (
        "time_position",
        "on_ground",
        "velocity",
        "true_track",
        "vertical_rate",
    )
    sightings_df = positioned_sightings(history, *input_cols)
    lagged = with_previous(
        sightings_df,
        "latitude",
        "longitude",
        *input_cols,
        max_gap=2 * MAX_STEP_SECONDS,
        depth=2,
    )
    start = F.col("previous")
    elapsed_s = F.col("poll_time") - start.poll_time
    has_valid_start = (
        is_airborne(start.on_ground)
        & is_finite(start.velocity)
        & is_finite(start.true_track)
    )
    fix_age = clamp(
        start.poll_time.cast("double") - start.time_position, 0, MAX_STEP_SECONDS
    )
    steps = lagged.filter((elapsed_s <= MAX_STEP_SECONDS) & has_valid_start).select(
        "icao24",
        start.poll_time.alias("poll_time"),
        F.col("poll_time").alias("next_poll"),
        F.struct("previous.latitude", "previous.longitude").alias("start"),
        position().alias("end"),
        start.true_track.alias("heading"),
        distance_m(start, position()).alias("moved_m"),
        F.radians(bearing(start, position()) - start.true_track).alias("drift"),
        clamp(start.velocity, 0.0, MAX_PLAUSIBLE_SPEED).alias("speed"),
        clamp(start.vertical_rate, -50.0, 50.0).alias("climb"),
        fix_age.alias("fix_age"),
        (elapsed_s + fix_age).alias("horizon"),
        *_acceleration_and_turn_rate(start, F.col("previous_2")),
    )
    return steps.selectExpr(
        *("icao24", "poll_time", "next_poll", "start", "end", "heading", "moved_m"),
        "moved_m * cos(drift) - speed * horizon AS ahead_m",
        "moved_m * sin(drift) AS aside_m",
        "speed * horizon AS reckoned_m",
        "acceleration * horizon * horizon / 2 AS speeding_m",
        "greatest(climb, 0) * horizon AS climbing_m",
        "least(climb, 0) * horizon AS sinking_m",
        "speed * fix_age AS stale_m",
        "radians(turn_rate) * speed * horizon * horizon / 2 AS turning_m",
        "sin(radians(heading)) * sin(radians(start.latitude)) * speed * horizon AS curving_m",
    )


def _acceleration_and_turn_rate(
    current: Column, previous: Column
) -> tuple[Column, Column]:
    """Return the per-second change in speed and heading since the previous row, or 0 if unknown."""
    elapsed_s = current.poll_time - previous.poll_time
    heading_delta = normalise_angle(current.true_track - previous.true_track)
    return (
        clamp((current.velocity - previous.velocity) / elapsed_s, -1.0, 1.0).alias(
            "acceleration"
        ),
        clamp(heading_delta / elapsed_s, -0.05, 0.05).alias("turn_rate"),
    )


@query
def forecast_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airborne aircraft's position at its next sighting, for the latest day."""
    return forecast_positions(
        read_history(spark, data_dir), new_scratch_path(spark, "forecast-model")
    )
