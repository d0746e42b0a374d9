"""Estimate geometric (GNSS) altitude for aircraft that do not report it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.values import clamp, is_finite
from airledger.operators.sightings import positioned_sightings
from airledger.plans.learning.training import (
    ResidualModel,
    get_holdout_start,
    report_error_metrics,
)
from airledger.registry import query
from airledger.sources.folders import Folder, materialize, new_scratch_path
from airledger.sources.tables import read_history


def predict_geo_altitudes(history: DataFrame, model_path: str) -> DataFrame:
    """Fit the geometric-barometric altitude residual on earlier days and apply it to the latest day."""
    sightings_df = positioned_sightings(history, "baro_altitude", "geo_altitude")
    features = _feature_columns()
    examples = materialize(
        sightings_df.filter(is_finite("baro_altitude")), "altitude-examples"
    ).withColumns(
        {**features, "altitude_gap": F.col("geo_altitude") - F.col("baro_altitude")}
    )
    is_holdout = F.col("poll_time") >= get_holdout_start(history)
    model_dir = Folder(history.sparkSession, model_path)
    residual = ResidualModel("altitude_gap", list(features)).prediction(
        examples.filter(~is_holdout), model_dir
    )

    scored = examples.filter(is_holdout).withColumn(
        "predicted_altitude", F.col("baro_altitude") + residual
    )
    error = F.col("predicted_altitude") - F.col("geo_altitude")
    metrics = scored.filter(is_finite("geo_altitude")).agg(
        F.percentile_approx(F.abs(error), 0.5, 1_000).alias("median_error_m"),
        F.percentile_approx(F.abs("altitude_gap"), 0.5, 1_000).alias(
            "median_barometric_error_m"
        ),
    )
    report_error_metrics(metrics, model_dir)
    return scored.select("icao24", "poll_time", "geo_altitude", "predicted_altitude")


def _feature_columns() -> dict[str, Column]:
    """Return the altitude and position features.

    Barometric altitude assumes a standard atmosphere, so its error grows with height and temperature.
    """
    scaled_altitude = clamp("baro_altitude", -1_000.0, 20_000.0) / 10_000
    scaled_lat = F.col("latitude") / 90
    scaled_lon = F.col("longitude") / 180
    return {
        "height": scaled_altitude,
        "height_squared": scaled_altitude * scaled_altitude,
        "north": scaled_lat,
        "east": scaled_lon,
        "height_north": scaled_altitude * scaled_lat,
        "height_east": scaled_altitude * scaled_lon,
    }


@query
def learn_geo_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest day's geometric altitudes from barometric altitude and position."""
    model_path = new_scratch_path(spark, "altitude-model")
    return predict_geo_altitudes(read_history(spark, data_dir), model_path)
