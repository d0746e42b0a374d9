"""Cluster sightings into flight regimes by speed, altitude and climb rate."""

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import is_airborne
from airledger.functions.values import is_finite
from airledger.operators.sightings import sightings
from airledger.plans.learning.training import feature_vector
from airledger.registry import query
from airledger.sources.folders import materialize, new_scratch_path
from airledger.sources.tables import read_history

# The difference in each feature that corresponds to a distance of 1 after scaling.
FEATURE_SCALES = {"velocity": 100.0, "baro_altitude": 4_000.0, "vertical_rate": 5.0}

_SCALED_COLUMNS = [f"scaled_{name}" for name in FEATURE_SCALES]

# Retry with another seed if the fraction of unexplained variance exceeds this threshold.
_ACCEPTED_SPREAD = 0.2
_MAX_INITIALIZATIONS = 4


def cluster_states(
    history: DataFrame, centroids_path: str, num_clusters: int = 6
) -> DataFrame:
    """Assign a ``cluster_no`` to each airborne sighting with complete features and save the centroids.

    Centroids are written in the original units, each with its number of ``sightings``.
    """
    is_valid = reduce(and_, map(is_finite, FEATURE_SCALES), is_airborne())
    sightings_df = (
        sightings(history, "on_ground", *FEATURE_SCALES)
        .filter(is_valid)
        .drop("on_ground")
    )
    points = materialize(sightings_df, "flight-states").withColumns(
        {
            f"scaled_{name}": F.col(name) / scale
            for name, scale in FEATURE_SCALES.items()
        }
    )
    if model := _fit(points, num_clusters):
        assignments = model.transform(
            points.withColumn("features", feature_vector(_SCALED_COLUMNS))
        )
    else:
        assignments = points.withColumn("cluster_no", F.lit(0))
    means = (F.avg(name).alias(name) for name in FEATURE_SCALES)
    centroids = assignments.groupBy("cluster_no").agg(
        *means, F.count("*").alias("sightings")
    )
    centroids.write.parquet(centroids_path)
    return assignments.select("icao24", "poll_time", "cluster_no")


def _fit(points: DataFrame, num_clusters: int) -> KMeansModel | None:
    """Fit k-means on all points. The convergence tolerance scales with their spread, however small."""
    variance_expr = " + ".join(f"var_pop({name})" for name in _SCALED_COLUMNS)
    count, variance = points.selectExpr("count(*)", variance_expr).first()
    if not count:
        return None

    features = points.select(feature_vector(_SCALED_COLUMNS))
    tolerance = 0.01 * variance**0.5
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        estimator = KMeans(
            k=num_clusters, predictionCol="cluster_no", tol=tolerance, seed=seed
        )
        models.append(estimator.fit(features))
        if models[-1].summary.trainingCost <= _ACCEPTED_SPREAD * count * variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


@query
def flight_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sightings into six flight regimes, a finer-grained alternative to the fixed phases."""
    return cluster_states(
        read_history(spark, data_dir), new_scratch_path(spark, "regime-centres")
    )
