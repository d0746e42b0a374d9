"""End-to-end CLI tests, from raw API responses to dashboard queries."""

import json
import shlex

import pytest

from airledger.cli import build_parser, main
from airledger.sources.tables import read_history
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.rows import MIDNIGHT, make_response, state, vector, write_tables


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("airledger.cli.build_session", lambda name: spark)
        yield


@pytest.fixture(scope="module")
def lake(shared_session, tmp_path_factory):
    """Return a data directory with two polls ingested into its topic and history table."""
    polls = {
        MIDNIGHT - 300: [state("a"), state("b", squawk="7700")],
        MIDNIGHT: [state("a"), state("a"), state("c", velocity=300.0), state(None)],
    }
    bodies = [
        {"time": poll, "states": list(map(vector, rows))}
        for poll, rows in polls.items()
    ]
    tables = make_edge_case_tables()
    data_dir = write_tables(
        tmp_path_factory.mktemp("lake"),
        poll_responses=[make_response(i, body) for i, body in enumerate(bodies)],
        carrier_prefixes=tables["carrier_prefixes"],
        region_boxes=tables["region_boxes"],
    )
    run(
        f"produce --responses {data_dir}/poll_responses.parquet {run_once_args(data_dir)}"
    )
    run(f"consume bronze --start earliest {run_once_args(data_dir)}")
    return data_dir


@pytest.fixture
def answer(spark, lake, tmp_path_factory):
    """Return a function that runs a query command and selects columns from its output."""

    def run_query(command, *columns):
        output = tmp_path_factory.mktemp("answer") / "rows"
        run(f"{command} --data {lake} --output {output}")
        return spark.read.parquet(str(output)).select(*columns)

    return run_query


def run(command):
    assert main(shlex.split(command)) == 0


def run_once_args(data_dir):
    return f"--data {data_dir} --topic {data_dir}/topic --once"


def test_consumer_defaults_to_latest_offset_and_five_minute_trigger():
    args = build_parser().parse_args("consume bronze --data d --topic t".split())
    assert (args.start, args.trigger, args.once) == ("latest", "5 minutes", False)


def test_queries_and_extracts_read_ingested_rows(answer):
    assert_rows_equal(answer("query bronze_freshness", "row_count"), [(5,)])
    assert_rows_equal(
        answer("track --icao24 a --end 2026-06-30T23:59", "poll_time"),
        [(MIDNIGHT - 300,)],
    )
    assert_rows_equal(
        answer("extract --box 0 50 -120 -90 --only airborne emergency", "icao24"), ["b"]
    )


def test_predict_scores_latest_day(answer, tmp_path):
    predictions_df = answer(
        f"predict altitude --model {tmp_path}", "icao24", "predicted_altitude"
    )
    assert_rows_equal(predictions_df, [("a", 9_100.0), ("c", 9_100.0)])


def test_consumer_outputs_are_queryable_with_sql(lake, answer):
    for consumer in ("alerts", "dedup"):
        run(f"consume {consumer} --start earliest {run_once_args(lake)}")
    # The polls were published long after their event time, so dedup routes them all to late_messages.
    join_command = (
        "sql 'SELECT * FROM squawk_alerts JOIN late_messages USING (icao24, poll_time)'"
    )
    assert_rows_equal(
        answer(join_command, "icao24", "alert", "velocity"), [("b", "raised", 220.5)]
    )


def test_maintenance_commands_preserve_history(spark, lake, answer, tmp_path, capsys):
    run(f"lane --data {lake} --responses {lake}/poll_responses.parquet")
    run(f"catch-up --data {lake} --topic {lake}/topic")
    run(f"backfill --data {lake} --days 2026-07-01")
    run(f"compact --data {lake} --output {tmp_path}/compacted")
    run(f"repair-dates --data {lake} --output {tmp_path}/repaired")
    run(f"archive --data {lake} --output {tmp_path}/archive --months 2026-07")
    assert "states_2026_07" in capsys.readouterr().out
    assert_rows_equal(answer("sql 'TABLE summary_history'", "flights_in_air"), [(2,)])
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == 4
    assert read_history(spark, f"{tmp_path}/repaired").count() == 5
    assert read_history(spark, lake).count() == 5


def test_invalid_configuration_exits_with_status_two(lake):
    assert main(f"track --data {lake} --seconds 2592001".split()) == 2
    assert main(f"repair-dates --data {lake} --output {lake}".split()) == 2
    assert main(f"consume database {run_once_args(lake)}".split()) == 2
