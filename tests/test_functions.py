"""Tests for column expressions, covering boundary values and nulls."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from airledger.errors import ConfigurationError
from airledger.functions import clock, geo, labels, values
from tests.rows import make_df


def evaluate_expression(spark, expression, data_type, inputs):
    df = make_df(spark, {"value": data_type}, [(value,) for value in inputs])
    return [row[0] for row in df.select(expression("value")).collect()]


def place(latitude, longitude):
    return F.struct(
        F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude")
    )


@pytest.mark.parametrize(
    ("expression", "kind", "expected"),
    [
        (labels.flight_phase, "double", {2.0: "cruising", -2.0: "cruising"}),
        (labels.flight_phase, "double", {2.01: "climbing", -2.01: "descending"}),
        (labels.flight_phase, "double", {math.nan: "unknown", None: "unknown"}),
        (
            labels.is_likely_military,
            "double",
            {290.0: False, 290.01: True, math.nan: False},
        ),
        (
            labels.emergency_type,
            "string",
            {"7500": "HIJACK", "7700 ": None, "77": None},
        ),
        (
            labels.source_name,
            "int",
            {0: "ADS-B", 3: "FLARM", 4: None, -1: None, None: None},
        ),
        (labels.is_airborne, "boolean", {False: True, True: False, None: None}),
        (
            values.normal_callsign,
            "string",
            {" aal12  ": "AAL12", "   ": None, None: None},
        ),
        (
            values.finite,
            "double",
            {-1.5: -1.5, math.inf: None, -math.inf: None, math.nan: None},
        ),
    ],
)
def test_label_and_cleaning_expressions(spark, expression, kind, expected):
    assert evaluate_expression(spark, expression, kind, expected) == list(
        expected.values()
    )


def test_utc_day_converts_epochs_and_clamps_out_of_range_values(spark):
    expected = {
        1_780_290_000: date(2026, 6, 1),
        -1: date(1969, 12, 31),
        2**63 - 1: date(9999, 12, 31),
        -(2**63): date(1, 1, 1),
    }
    assert evaluate_expression(spark, clock.utc_day, "bigint", expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [
        ((0.0, 179.5), (0.0, -179.5), 1),
        ((89.0, 0.0), (89.0, 180.0), 2),
        ((10.0, 20.0), (-10.0, -160.0), 180),
        ((40.0, -100.0), (40.0, -100.0), 0),
    ],
)
def test_distance_uses_shortest_great_circle_arc(spark, start, end, degrees):
    metres = (
        spark.range(1).select(geo.distance_m(place(*start), place(*end))).first()[0]
    )
    assert metres == pytest.approx(degrees * geo.METRES_PER_DEGREE)


def test_destination_inverts_bearing_and_distance(spark):
    start = place(51.0, 179.0)
    end = place(48.5, -170.25)
    destination = geo.destination(
        start, geo.bearing(start, end), geo.distance_m(start, end)
    )
    assert tuple(spark.range(1).select(destination).first()[0]) == pytest.approx(
        (48.5, -170.25)
    )


def test_bounding_box_rejects_inverted_bounds():
    with pytest.raises(ConfigurationError):
        geo.BoundingBox(50.0, 40.0, -10.0, 10.0)
