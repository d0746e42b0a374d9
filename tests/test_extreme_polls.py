"""Ingestion accepts any poll time, so every query must handle extreme values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.functions.clock import BIGINT_MIN, BIGINT_MAX
from airledger.registry import all_queries
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.rows import (
    MIDNIGHT,
    at,
    make_record,
    make_response,
    state,
    vector,
    write_tables,
)

QUERIES = all_queries()
POLL_TIMES = [BIGINT_MIN, BIGINT_MIN + 300, MIDNIGHT, BIGINT_MAX - 300, BIGINT_MAX]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield their futures, keyed by query name."""
    rows = [
        {**state(icao24, squawk="7700"), "poll_time": p}
        for icao24 in "ab"
        for p in POLL_TIMES
    ]
    bodies = [{"time": poll, "states": [vector(state())]} for poll in POLL_TIMES]
    windows = [
        (icao24, *POLL_TIMES[n : n + 2]) for icao24 in ("a", None) for n in range(4)
    ]
    tables = {
        "bronze_states": rows,
        "state_messages": [
            make_record(n, row, MIDNIGHT + n) for n, row in enumerate(rows)
        ],
        "poll_responses": [make_response(n, body) for n, body in enumerate(bodies)],
        "track_requests": [
            (n, *window, at(MIDNIGHT)) for n, window in enumerate(windows)
        ],
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("extreme"), **(make_edge_case_tables() | tables)
    )

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = dict.fromkeys(
        params["tried"] for params in test_params if "tried" in params
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tried", QUERIES)
def test_query_handles_extreme_poll_times(results, tried):
    assert results[tried].result().num_columns


@pytest.mark.parametrize(
    ("tried", "columns", "expected"),
    [
        (
            "flight_legs",
            ["first_seen", "last_seen"],
            [POLL_TIMES[:2], [MIDNIGHT] * 2, POLL_TIMES[3:]] * 2,
        ),
        (
            "rolling_two_hour_aircraft",
            ["poll_time", "polls"],
            list(zip(POLL_TIMES, (1, 2, 1, 1, 2))),
        ),
    ],
)
def test_rows_with_extreme_poll_times_are_not_dropped(
    results, tried, columns, expected
):
    assert_rows_equal(results[tried].result().select(columns), expected)
