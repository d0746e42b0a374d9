"""Tests for deduplication by aircraft and poll, and for lag and sessionization across polls."""

import math

from pyspark.sql import functions as F

from airledger.functions.clock import DAY
from airledger.operators.sequences import (
    RUN_KEY,
    aggregate_daily_runs,
    with_previous,
    with_run_start,
    with_lag_value,
)
from airledger.operators.sightings import sightings
from airledger.sources.tables import read_history
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.rows import MIDNIGHT, at, make_history_df, state

# Pairs of field overrides for duplicate rows. The second of each pair takes precedence.
DEDUP_PRECEDENCE_CASES = [
    ({"last_contact": None}, {"last_contact": -1}),
    (
        {"last_contact": 1, "ingested_at": at(9)},
        {"last_contact": 2, "ingested_at": at(8)},
    ),
    (
        {"ingested_at": at(8), "time_position": 9},
        {"ingested_at": at(9), "time_position": None},
    ),
    ({"callsign": "Z", "velocity": 9.0}, {"callsign": "a", "velocity": 1.0}),
    ({"on_ground": False}, {"on_ground": True}),
    ({"velocity": math.inf}, {"velocity": math.nan}),
    ({"sensors": None}, {"sensors": []}),
    ({"sensors": [1]}, {"sensors": [1, 0]}),
    ({"sensors": [1, 9]}, {"sensors": [2]}),
]


def test_deduplication_uses_partial_aggregation_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(sightings(read_history(spark, awkward_dir), "callsign"))
    assert "partial_max" in plan and "Window" not in plan
    assert "latitude" not in plan


def test_finds_previous_row_across_midnight(spark):
    polls = [
        MIDNIGHT - 900,
        MIDNIGHT,
        MIDNIGHT + 901,
        MIDNIGHT + DAY - 1,
        MIDNIGHT + DAY + 899,
    ]
    lagged_df = with_previous(
        make_history_df(spark, *(state(poll_time=poll) for poll in polls))
    )
    previous_polls = [None, polls[0], None, None, polls[3]]
    assert_rows_equal(
        lagged_df.select("poll_time", lagged_df.previous.poll_time),
        zip(polls, previous_polls),
    )


def test_run_can_span_multiple_days(spark):
    long_run = range(MIDNIGHT - 1_800, MIDNIGHT + 3 * DAY, 900)
    polls = [MIDNIGHT - DAY, *long_run, long_run[-1] + 901]
    lagged_df = with_previous(
        make_history_df(spark, *(state(poll_time=poll) for poll in polls))
    )
    daily_runs_df = aggregate_daily_runs(
        with_run_start(lagged_df, F.isnull("previous")), F.count("*").alias("rows")
    )
    runs_df = (
        daily_runs_df.groupBy(*RUN_KEY)
        .agg(F.sum("rows").alias("rows"))
        .select("run_start", "rows")
    )
    assert_rows_equal(
        runs_df, [(polls[0], 1), (long_run[0], len(long_run)), (polls[-1], 1)]
    )


def test_lag_value_spans_any_gap_and_preserves_nulls(spark):
    squawks = {0: "a", 300: None, 600: "b", 900: None, 50 * DAY: "c", 90 * DAY: "d"}
    df = make_history_df(
        spark, *(state(poll_time=poll, squawk=code) for poll, code in squawks.items())
    )
    lagged_df = with_lag_value(df, ["icao24"], "squawk", "before").select(
        "poll_time", "before"
    )
    assert_rows_equal(lagged_df, zip(squawks, [None, *squawks.values()]))
