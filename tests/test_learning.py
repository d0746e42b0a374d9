"""Tests for model accuracy on a holdout day and pattern detection in synthetic flights."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.functions.geo import METRES_PER_DEGREE
from airledger.plans.learning import (
    altitude,
    anomalies,
    corridors,
    forecast,
    phase,
    regimes,
)
from airledger.plans.learning.training import get_holdout_start
from airledger.sources.tables import read_history
from tests.comparison import assert_rows_equal, collect_sorted_tuples
from tests.rows import MIDNIGHT, make_history_df, state

KEY_COLUMNS = ["icao24", "poll_time"]
HOLDOUT_PREDICATE = (
    "poll_time // 86400 = (SELECT max(poll_time) // 86400 FROM bronze_states)"
)

PHASE_ROWS_SQL = f"""
    SELECT icao24, poll_time, {{flight_phase(vertical_rate)}} AS actual_phase
    FROM kept_states WHERE NOT on_ground AND {HOLDOUT_PREDICATE}"""
ALTITUDE_ROWS_SQL = f"""
    SELECT icao24, poll_time, geo_altitude, baro_altitude
    FROM positioned_states WHERE isfinite(baro_altitude) AND {HOLDOUT_PREDICATE}"""
FORECAST_ROWS_SQL = f"""
    SELECT icao24, poll_time, lead(poll_time) OVER track AS next_poll, latitude, longitude,
           lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
    FROM positioned_states
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
    QUALIFY next_poll - poll_time <= 900 AND NOT on_ground
        AND isfinite(velocity) AND isfinite(true_track) AND {HOLDOUT_PREDICATE}"""
REGIME_ROWS_SQL = """
    SELECT icao24, poll_time, velocity / 100 AS x, baro_altitude / 4000 AS y, vertical_rate / 5 AS z
    FROM kept_states WHERE NOT on_ground AND isfinite(x) AND isfinite(y) AND isfinite(z)"""


def make_flight(icao24, start, heading, rng, **overrides):
    """Build 12 sightings on a straight track spanning midnight; ``overrides`` apply to the last six."""
    north = math.cos(math.radians(heading))
    east = math.sin(math.radians(heading))
    degrees_per_poll = 220 * 300 / METRES_PER_DEGREE
    return [
        state(
            icao24,
            MIDNIGHT + 300 * (i - 5),
            latitude=start[0] + i * degrees_per_poll * north + rng.gauss(0, 0.005),
            longitude=start[1] + i * degrees_per_poll * east + rng.gauss(0, 0.005),
            true_track=float(heading),
            **(overrides if i >= 6 else {}),
        )
        for i in range(12)
    ]


@pytest.mark.parametrize(
    "predict",
    [phase.predict_phases, altitude.predict_geo_altitudes, forecast.forecast_positions],
)
def test_saved_model_scores_without_training_data(
    spark, awkward_dir, tmp_path, predict
):
    states_df = read_history(spark, awkward_dir)
    expected = collect_sorted_tuples(predict(states_df, str(tmp_path)))
    recent_df = states_df.where(
        F.col("poll_time") >= get_holdout_start(states_df) - 1_800
    )
    assert_rows_equal(predict(recent_df, str(tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/report").count() == 2


def test_holdout_labels_do_not_leak_into_phase_model(spark, awkward_dir, tmp_path):
    states = read_history(spark, awkward_dir).dropDuplicates(KEY_COLUMNS).toArrow()
    states = spark.createDataFrame(states)
    is_training = F.col("poll_time") < get_holdout_start(states)
    masked_states = states.withColumn(
        "vertical_rate", F.when(is_training, F.col("vertical_rate"))
    )
    predictions_df = phase.predict_phases(states, f"{tmp_path}/one").drop(
        "actual_phase"
    )
    masked_predictions_df = phase.predict_phases(masked_states, f"{tmp_path}/two").drop(
        "actual_phase"
    )
    assert_rows_equal(masked_predictions_df, collect_sorted_tuples(predictions_df))
    assert {row.predicted_phase for row in predictions_df.collect()} <= set(
        phase.PHASES
    )


def test_anomaly_score_flags_rapid_descent_but_not_position_outlier(spark, tmp_path):
    rng = Random(1)
    rows = [row for i in range(100) for row in make_flight(f"calm{i}", (0, 0), 90, rng)]
    rows += make_flight("diving", (0, 0), 90, rng, vertical_rate=-40.0)
    rows[3].update(latitude=60.0)
    scores_df = anomalies.score_flights(
        make_history_df(spark, *rows), f"{tmp_path}/profile"
    )
    highest, second, *others = scores_df.orderBy(F.desc("anomaly_score")).collect()
    assert (highest.icao24, highest.peak_behaviour, highest.sightings) == (
        "diving",
        "climb_rate",
        12,
    )
    assert highest.anomaly_score > 1 > second.anomaly_score and len(others) == 99


def test_low_variance_input_yields_six_clusters(spark, tmp_path):
    cruise_samples = np.random.default_rng(3).uniform(
        (226, 10_000), (249, 11_000), (2_000, 2)
    )
    rows = [
        state(poll_time=n, velocity=v, baro_altitude=h)
        for n, (v, h) in enumerate(cruise_samples)
    ]
    clustered_df = regimes.cluster_states(
        make_history_df(spark, *rows), f"{tmp_path}/centres"
    )
    cluster_ids = clustered_df.orderBy("poll_time").toPandas().cluster_no
    points = cruise_samples / (100, 4_000)
    clusters = [points[cluster_ids == cluster_id] for cluster_id in range(6)]
    assert all(map(len, clusters))
    inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
    assert inertia <= 0.25 * len(points) * points.var(axis=0).sum()


def test_finds_one_corridor_per_route_and_direction(spark, tmp_path):
    rng = Random(2)
    routes = [
        route
        for lat in range(-20, 30, 5)
        for lon in range(-170, 130, 30)
        for route in (((lat, lon), 90), ((lat, lon + 6.5), 270), ((lat, lon), 0))
    ]
    flights = [
        make_flight(f"{n}-{k}", *route, rng)
        for n, route in enumerate(routes)
        for k in "abc"
    ]
    flights[0][4].update(latitude=60.0)
    flights[1][3].update(latitude=None)
    detour = make_flight("detour", *routes[0], rng)
    for i, row in enumerate(detour):
        row["latitude"] += 0.25 * min(i, 11 - i)
    single_point_flights = [
        make_flight(f"hop{n}", (50, 0), 90, rng)[:1] for n in range(2)
    ]
    flights += [detour, *single_point_flights, make_flight("lone", (45, 45), 45, rng)]
    states_df = make_history_df(
        spark, *(row for rows in flights for row in rows), state("ffffff")
    )

    assignments = corridors.find_corridors(states_df, f"{tmp_path}/corridors").collect()
    members = defaultdict(list)
    for row in assignments:
        members[row.corridor_id].append(row.icao24.split("-")[0])
    assert sorted(members.pop(None)) == ["detour", "hop0", "hop1", "lone"]
    assert sorted(members.values()) == sorted([str(n)] * 3 for n in range(300))
    assert all(
        r.corridor_flights == 3 and r.deviation_m < 5_000
        for r in assignments
        if r.corridor_id
    )
