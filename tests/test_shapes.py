"""Tests for track simplification, with a reference Douglas-Peucker implementation."""

import math
from itertools import pairwise

import pytest

from airledger.plans.tracks.shapes import TOLERANCE_DEGREES, simplify_tracks
from tests.comparison import assert_rows_equal
from tests.rows import make_history_df, state


def distance_to_segment(point, start, end):
    """Return the planar distance from a ``(poll_time, y, x)`` point to a line segment."""
    p, a, b = (complex(x, y) for _, y, x in (point, start, end))
    fraction = min(max(((p - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(p - a - fraction * (b - a))


def douglas_peucker(points):
    distances = [distance_to_segment(point, points[0], points[-1]) for point in points]
    if max(distances) <= TOLERANCE_DEGREES:
        return {points[0], points[-1]}
    split_index = distances.index(max(distances))
    return douglas_peucker(points[: split_index + 1]) | douglas_peucker(
        points[split_index:]
    )


def test_long_stationary_track_simplifies_to_endpoints(spark):
    stationary_df = make_history_df(
        spark, *(state(poll_time=poll) for poll in range(0, 65 * 86_400, 900))
    )
    assert_rows_equal(
        simplify_tracks(stationary_df).select("poll_time"), [(0,), (65 * 86_400 - 900,)]
    )
