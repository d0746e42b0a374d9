"""Tests for history table maintenance and filtered reads."""

from datetime import date
from pathlib import Path

import pytest

from airledger.errors import DataQualityError, ConfigurationError
from airledger.functions.clock import DAY
from airledger.functions.geo import BoundingBox
from airledger.operators.constraints import check_same_counts
from airledger.plans.ingest.monthly_store import MonthlyPartitionStore
from airledger.plans.lookups import extracts, latest
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.rows import MIDNIGHT, make_history_df, list_parquet_files, state


def test_count_check_detects_missing_row_masked_by_duplicate(spark):
    first_row = state(poll_time=1)
    second_row = state(poll_time=2)
    counts_df = (
        make_history_df(spark, first_row, second_row).groupBy("poll_time").count()
    )
    with pytest.raises(DataQualityError):
        check_same_counts(
            counts_df, make_history_df(spark, first_row, first_row), "poll_time"
        )


def test_date_range_read_prunes_monthly_partitions(spark, tmp_path):
    store = MonthlyPartitionStore(
        spark, str(tmp_path), months=[date(2026, 6, 1), date(2026, 7, 1)]
    )
    polls = [MIDNIGHT - 1, MIDNIGHT, MIDNIGHT + 30 * DAY, MIDNIGHT + 31 * DAY]
    assert (
        store.append(make_history_df(spark, *(state(poll_time=poll) for poll in polls)))
        == 1
    )

    july_df = store.read_dates(date(2026, 7, 1), date(2026, 7, 31))
    assert_rows_equal(july_df.select("poll_time"), zip(polls[1:3]))
    plan = get_physical_plan(july_df)
    assert (
        "states_2026_07" in plan
        and "states_2026_06" not in plan
        and "default" not in plan
    )
    cross_month_df = store.read_dates(date(2026, 7, 2), date(2026, 8, 1))
    assert_rows_equal(cross_month_df.select("poll_time"), zip(polls[2:]))


def test_rollover_drains_default_partition_idempotently_and_routes_new_loads(
    spark, tmp_path
):
    store = MonthlyPartitionStore(spark, str(tmp_path), months=[date(2026, 7, 1)])
    december_row = state("stray", poll_date=date(2026, 12, 31), sensors=[1, 2])
    store.append(make_history_df(spark, state(), december_row, december_row))
    files_before = list_parquet_files(tmp_path)

    assert_rows_equal(
        store.roll_over(),
        [
            ("states_2026_07", date(2026, 7, 1), date(2026, 8, 1), False, 1, 1),
            ("states_2026_12", date(2026, 12, 1), date(2027, 1, 1), True, 0, 2),
            ("states_2027_01", date(2027, 1, 1), date(2027, 2, 1), True, 0, 0),
            ("states_default", None, None, False, 2, 0),
        ],
    )
    files_after = list_parquet_files(tmp_path)
    assert files_before < files_after and all(
        "states_2026_12" in str(path) for path in files_after - files_before
    )
    december_df = store.read_dates(date(2026, 12, 1), date(2026, 12, 31))
    assert_rows_equal(december_df, [tuple(december_row.values())] * 2)

    reopened_store = MonthlyPartitionStore(spark, str(tmp_path))
    assert (
        reopened_store.roll_over()
        .filter("added OR rows_before != rows_after")
        .isEmpty()
    )
    assert list_parquet_files(tmp_path) == files_after
    assert (
        reopened_store.append(make_history_df(spark, state(poll_date=date(2027, 1, 5))))
        == 0
    )

    ddl = Path(store.statements_path(), "create_table.sql").read_text()
    assert ddl.count("FOR VALUES") == 3 and "bronze.states DEFAULT;" in ddl
    statements = Path(store.statements_path(), "roll_over.sql").read_text().splitlines()
    partition_ops = ["CREATE", "INSERT", "DELETE"] * 2
    assert [stmt.split()[0] for stmt in statements] == [
        "BEGIN;",
        "ALTER",
        *partition_ops,
        "ALTER",
        "COMMIT;",
    ]
    assert statements[2].endswith("FOR VALUES FROM ('2026-12-01') TO ('2027-01-01');")


def test_get_track_filters_by_icao24_and_time_window(spark):
    df = make_history_df(
        spark, *(state(icao24, poll) for icao24 in "aA" for poll in (99, 100, 200, 201))
    )
    track_df = extracts.get_track(df, "a", end=200, seconds=100)
    assert_rows_equal(
        track_df.select("icao24", "poll_time", "point_no"),
        [("a", 100, 1), ("a", 200, 2)],
    )
    with pytest.raises(ConfigurationError):
        extracts.get_track(df, "a", seconds=30 * DAY + 1)


def test_bounding_box_is_configurable(spark):
    df = make_history_df(spark, state("in", latitude=1.0, longitude=2.0), state("out"))
    filtered_df = extracts.filter_by_bounding_box(df, BoundingBox(0.0, 1.0, 2.0, 3.0))
    assert_rows_equal(filtered_df.select("icao24"), [("in",)])


@pytest.mark.parametrize(
    ("run", "pushed"),
    [
        (latest.latest_snapshot, "EqualTo(poll_time,"),
        (extracts.poll_range_extract, "GreaterThanOrEqual(poll_time,"),
        (extracts.aircraft_track_lookup, "EqualTo(icao24,"),
        (extracts.bounding_box_extract, "LessThanOrEqual(longitude,"),
        (extracts.emergency_squawk_extract, "In(squawk,"),
    ],
)
def test_predicates_are_pushed_down(spark, awkward_dir, run, pushed):
    assert pushed in get_physical_plan(run(spark, awkward_dir))
