"""Tests for data skipping: queries on the latest polls read only the loads that contain them."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from airledger.functions.clock import DAY
from airledger.plans.lookups.flight_lookups import flights_in_window
from airledger.schema import BRONZE_SCHEMA
from airledger.sources.tables import history_table
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.rows import (
    MIDNIGHT,
    make_arrow_table,
    make_history_df,
    list_parquet_files,
    state,
    write_history,
    write_tables,
)

OLD_ROWS = [state("old", MIDNIGHT - days * DAY, squawk="7700") for days in range(3, 9)]
RECENT_LOADS = [
    [state("a"), state("b"), state("a", MIDNIGHT - 300)],
    [state("misdated", poll_date=date(2026, 6, 25))],
    [state("late", MIDNIGHT - 600)],
]


def corrupt_files(files):
    """Overwrite the files with invalid Parquet so that any job that opens one fails."""
    for path in files:
        path.write_bytes(b"not Parquet")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return a data directory with corrupt old loads and a plain Parquet one with the same rows."""
    tables = {
        **make_edge_case_tables(),
        "bronze_states": [row for rows in (OLD_ROWS, *RECENT_LOADS) for row in rows],
    }
    plain_dir = write_tables(tmp_path_factory.mktemp("plain"), **tables)
    lake_dir = tmp_path_factory.mktemp("lake")
    del tables["bronze_states"]
    write_history(spark, lake_dir, OLD_ROWS)
    corrupt_files(list_parquet_files(lake_dir))
    write_history(spark, lake_dir, *RECENT_LOADS)
    return write_tables(lake_dir, **tables), plain_dir


def test_flights_in_window_skips_old_loads_and_logs_count(spark, folders, caplog):
    with caplog.at_level(logging.INFO, "airledger"):
        flights_df = flights_in_window(spark, folders[0])
    assert_rows_equal(flights_df.select("icao24"), zip(["a", "b", "late", "misdated"]))
    assert "4 flights" in caplog.text


def test_newest_poll_ignores_span_marker_of_incomplete_load(spark, tmp_path):
    table = write_history(spark, tmp_path, [state()])
    (
        table.folder / "_spans" / f"span={MIDNIGHT}_{MIDNIGHT + 300}_2026-07-01_lost"
    ).create()
    assert table.newest_poll() == MIDNIGHT
    assert table.read_up_to(MIDNIGHT).count() == 1


def test_externally_created_table_falls_back_to_full_scan(spark, tmp_path):
    external_dir = f"{tmp_path}/bronze_states.parquet/poll_date=2026-07-01/load=theirs"
    make_history_df(spark, state("theirs")).drop("poll_date").write.parquet(
        external_dir
    )
    table = write_history(spark, tmp_path, [state("ours", MIDNIGHT - 1)])
    assert table.newest_poll() == MIDNIGHT
    assert_rows_equal(
        table.read_up_to(MIDNIGHT, 1).select("icao24"), [("ours",), ("theirs",)]
    )


def test_newest_poll_skips_old_files_using_footer_statistics(spark, tmp_path):
    (table_dir := tmp_path / "bronze_states.parquet").mkdir()
    for name, rows in {
        "a": OLD_ROWS,
        "b": [state()],
        "c": [state(poll_time=MIDNIGHT - 300)],
    }.items():
        pq.write_table(make_arrow_table(BRONZE_SCHEMA, rows), table_dir / name)
    # Corrupt everything before the footer so that reading the data pages would fail.
    content = (table_dir / "a").read_bytes()
    footer_size = pq.read_metadata(table_dir / "a").serialized_size
    (table_dir / "a").write_bytes(
        content[-footer_size - 8 :].rjust(len(content), b"\xff")
    )
    assert history_table(spark, str(tmp_path)).newest_poll() == MIDNIGHT
