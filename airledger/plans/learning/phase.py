"""Classify the flight phase without using the vertical rate."""

import logging

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import flight_phase, is_airborne
from airledger.functions.values import finite
from airledger.operators.sequences import MAX_STEP_SECONDS, with_previous
from airledger.operators.sightings import sightings
from airledger.plans.learning.training import (
    feature_vector,
    get_holdout_start,
    report_error_metrics,
    save_model,
)
from airledger.registry import query
from airledger.sources.folders import Folder, materialize, new_scratch_path
from airledger.sources.tables import read_history

log = logging.getLogger(__name__)

PHASES = ["cruising", "climbing", "descending"]

# Sentinel for missing features. It is below every real value, so the tree can split it off.
_MISSING_SENTINEL = -1e6


def predict_phases(history: DataFrame, model_path: str) -> DataFrame:
    """Classify the latest day's airborne rows with a decision tree trained on earlier days."""
    features = _feature_columns()
    examples = materialize(_build_examples(history, features), "phase-examples")
    examples = examples.withColumn("features", feature_vector(list(features)))
    is_holdout = F.col("poll_time") >= get_holdout_start(history)
    has_label = F.col("actual_phase").isin(PHASES)

    model_dir = Folder(history.sparkSession, model_path)
    if tree := _train_and_save_tree(
        examples.filter(~is_holdout & has_label), model_dir
    ):
        scored = tree.transform(examples.filter(is_holdout))
    else:
        log.warning(
            "no rows to learn the phase from; every flight is taken to be cruising"
        )
        scored = examples.filter(is_holdout).withColumn("prediction", F.lit(0))

    predicted_phase = F.lit(PHASES)[F.col("prediction").cast("int")].alias(
        "predicted_phase"
    )
    scored = scored.select("icao24", "poll_time", "actual_phase", predicted_phase)
    is_correct = (F.col("actual_phase") == F.col("predicted_phase")).cast("int")
    recalls = (
        scored.filter(has_label)
        .groupBy("actual_phase")
        .agg(F.avg(is_correct).alias("recall"))
    )
    report_error_metrics(recalls.agg(F.avg("recall").alias("mean_recall")), model_dir)
    return scored


def _train_and_save_tree(
    train_df: DataFrame, model_dir: Folder
) -> DecisionTreeClassificationModel | None:
    """Load the saved tree, training it first if needed. Return None if there is no tree and no data.

    Class weights are balanced so that cruising, the majority class, does not dominate the fit.
    """
    if not (model_dir / "tree").exists():
        class_counts = dict(train_df.groupBy("actual_phase").count().collect())
        if not class_counts:
            return None
        label = (F.array_position(F.lit(PHASES), F.col("actual_phase")) - 1).cast("int")
        class_weights = F.lit(
            [
                max(class_counts.values()) / class_counts.get(phase, 1)
                for phase in PHASES
            ]
        )
        weighted = train_df.select(
            "features", label.alias("label"), class_weights[label].alias("weight")
        )
        estimator = DecisionTreeClassifier(
            weightCol="weight",
            probabilityCol="",
            rawPredictionCol="",
            maxDepth=6,
            maxBins=64,
            minInstancesPerNode=10,
            seed=0,
        )
        save_model(estimator.fit(weighted), model_dir, "tree")
    return DecisionTreeClassificationModel.load((model_dir / "tree").path)


def _feature_columns() -> dict[str, Column]:
    def rate_of_change(
        name: str, start_struct: str = "previous", end_prefix: str = ""
    ) -> Column:
        delta = F.col(f"{end_prefix}{name}") - F.col(f"{start_struct}.{name}")
        return finite(
            delta
            / (F.col(f"{end_prefix}poll_time") - F.col(f"{start_struct}.poll_time"))
        )

    def climb_rate(*endpoints: str) -> Column:
        return F.coalesce(
            rate_of_change("baro_altitude", *endpoints),
            rate_of_change("geo_altitude", *endpoints),
        )

    return {
        "altitude": F.coalesce(finite("baro_altitude"), finite("geo_altitude")),
        "speed": finite("velocity"),
        "last_climb": F.coalesce(climb_rate("previous"), climb_rate("previous_2")),
        "climb_before": climb_rate("previous_2", "previous."),
        "climb_change": climb_rate("previous") - climb_rate("previous_2", "previous."),
        "acceleration": rate_of_change("velocity"),
        "was_on_ground": F.col("previous.on_ground").cast("double"),
    }


def _build_examples(history: DataFrame, features: dict[str, Column]) -> DataFrame:
    input_cols = ("on_ground", "baro_altitude", "geo_altitude", "velocity")
    sightings_df = sightings(history, "vertical_rate", *input_cols)
    labelled = sightings_df.withColumn("actual_phase", flight_phase()).drop(
        "vertical_rate"
    )
    lagged = with_previous(labelled, *input_cols, max_gap=2 * MAX_STEP_SECONDS, depth=2)
    imputed_cols = (
        F.coalesce(value, F.lit(_MISSING_SENTINEL)).alias(name)
        for name, value in features.items()
    )
    return lagged.filter(is_airborne()).select(
        "icao24", "poll_time", "actual_phase", *imputed_cols
    )


@query
def learn_flight_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest day's flight phases without using the vertical rate as a feature."""
    return predict_phases(
        read_history(spark, data_dir), new_scratch_path(spark, "phase-model")
    )
