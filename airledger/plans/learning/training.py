"""Shared helpers for supervised jobs: time-based splitting, model persistence and error reporting.

A job trains a model only if its model directory has none yet, and always predicts from the saved
copy. Later runs with the same directory only score; use a new directory to retrain.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airledger.functions.clock import DAY
from airledger.functions.values import is_finite
from airledger.operators.sightings import newest_poll
from airledger.sources.folders import Folder

log = logging.getLogger(__name__)

# A label this many times the median absolute label gets weight 0.5; much larger ones get almost 0.
_OUTLIER_FACTOR = 6.0


def get_holdout_start(history: DataFrame) -> int:
    """Return the start of the latest poll's UTC day in epoch seconds. Training uses only earlier data."""
    return (newest_poll(history) or 0) // DAY * DAY


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns into a Spark ML ``features`` vector."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def save_model(model: Model, model_dir: Folder, name: str) -> None:
    """Atomically save a fitted model as ``name`` in ``model_dir``."""
    with model_dir.staging() as staging_dir:
        model.save(staging_dir.path)
        staging_dir.move_to(model_dir / name)


@dataclass(frozen=True)
class ResidualModel:
    """A linear model of a baseline's residuals. Predicts 0 if there is no training data."""

    label: str
    features: Sequence[str]

    def prediction(self, train_df: DataFrame, model_dir: Folder) -> Column:
        """Return the saved model's prediction as a column expression, training it first if needed."""
        saved_model_dir = model_dir / self.label
        if not saved_model_dir.exists():
            if not (fitted_model := self._fit(train_df.filter(is_finite(self.label)))):
                log.warning(
                    "no rows to learn %s from; the uncorrected rule is used", self.label
                )
                return F.lit(0.0)
            save_model(fitted_model, model_dir, self.label)
        model = LinearRegressionModel.load(saved_model_dir.path)
        terms = zip(self.features, model.coefficients, strict=True)
        return sum(
            (F.col(name) * float(coef) for name, coef in terms), F.lit(model.intercept)
        )

    def _fit(self, train_df: DataFrame) -> LinearRegressionModel | None:
        """Fit a weighted linear regression, or return None if there is no training data.

        Bad position fixes produce labels thousands of times too large. These outliers are
        downweighted so that a single pass with the normal equations suffices.
        """
        median = train_df.agg(F.percentile_approx(F.abs(self.label), 0.5, 100)).first()[
            0
        ]
        if median is None:
            return None
        scaled_label = F.col(self.label) / (_OUTLIER_FACTOR * max(median, 1.0))
        weighted = train_df.select(
            feature_vector(self.features),
            self.label,
            (1 / (1 + scaled_label**4)).alias("weight"),
        )
        estimator = LinearRegression(
            labelCol=self.label, weightCol="weight", solver="normal", regParam=1e-6
        )
        return estimator.fit(weighted)


def report_error_metrics(metrics: DataFrame, model_dir: Folder) -> None:
    """Log a single-row DataFrame of error metrics and append it to ``report`` in ``model_dir``."""
    observation = Observation()
    metric_exprs = (F.max(name).alias(name) for name in metrics.columns)
    report = metrics.observe(observation, *metric_exprs).withColumn(
        "reported_at", F.current_timestamp()
    )
    report.write.parquet((model_dir / "report").path, mode="append")
    log.info("error on the held-out day of %s: %s", model_dir.path, observation.get)
