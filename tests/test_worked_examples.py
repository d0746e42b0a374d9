"""Small test cases with hand-computed expected results, independent of any SQL definition."""

import pytest

from airledger.errors import ConfigurationError
from airledger.functions.clock import DAY
from airledger.plans.lookups.flight_lookups import find_active_flights
from airledger.registry import all_queries
from airledger.schema import INPUT_TABLE_SCHEMAS
from tests.comparison import assert_rows_equal
from tests.rows import at, make_df, state, write_history, write_tables

FIRST_DAY = at(0).date()
AIRFIELDS = [(1, "West", 40.0, -100.0, None), (2, "East", 40.0, -98.0, None)]


def make_sighting(icao24, poll_time, longitude, on_ground=False, **overrides):
    return state(
        icao24, poll_time, longitude=longitude, on_ground=on_ground, **overrides
    )


# "a" flies from West to East and back, "b" from West to East, and "c" enters coverage in the air
# and lands 8.5 km from East.
TRIP_ROWS = [
    *(
        make_sighting("a", 0, -100.0, True),
        make_sighting("a", 300, -99.5, callsign="OUT1"),
        make_sighting("a", 600, None),
    ),
    *(
        make_sighting("a", 900, -98.5, callsign=" out1"),
        make_sighting("a", 1_200, -98.01, True),
    ),
    *(
        make_sighting("a", 1_500, -99.0, callsign="BACK2"),
        make_sighting("a", 1_800, -100.0, True),
    ),
    *(
        make_sighting("b", 0, -100.0, True),
        make_sighting("b", 300, -99.0),
        make_sighting("b", 600, -98.0, True),
    ),
    *(
        make_sighting("c", 300, -98.5, callsign=None),
        make_sighting("c", 600, -98.1, True),
    ),
]
OUTBOUND_FLIGHT = (300, 900, 3, "OUT1", True, True, 1, 2)
RETURN_FLIGHT = (1_500, 1_500, 1, "BACK2", True, True, 2, 1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables."""
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_flight_log(answer):
    assert_rows_equal(
        answer("flight_log", bronze_states=TRIP_ROWS, airfields=AIRFIELDS),
        [
            ("a", *OUTBOUND_FLIGHT, 0, 1_200),
            ("a", *RETURN_FLIGHT, 1_200, 1_800),
            ("b", 300, 300, 1, "AAL12", True, True, 1, 2, 0, 600),
            ("c", 300, 300, 1, None, False, True, None, None, None, 600),
        ],
    )


def test_route_counts(answer):
    routes_df = answer("route_counts", bronze_states=TRIP_ROWS, airfields=AIRFIELDS)
    assert_rows_equal(routes_df, [(1, 2, 2, 2, 900.0), (2, 1, 1, 1, 600.0)])


def test_airfield_movements(answer):
    movements_df = answer(
        "airfield_movements", bronze_states=TRIP_ROWS, airfields=AIRFIELDS
    )
    assert_rows_equal(
        movements_df, [(1, FIRST_DAY, "West", 2, 1), (2, FIRST_DAY, "East", 1, 2)]
    )


def test_flight_request_answers(answer):
    windows = [
        ("a", 900, 1_500),
        ("a", 400, 500),
        ("a", 901, 1_499),
        ("a", 5, 4),
        (None, 0, 900),
    ]
    requests = [
        (n, *request, at(0))
        for n, request in enumerate([*windows, ("a", 0, 30 * DAY + 1)])
    ]
    tables = {
        "bronze_states": TRIP_ROWS * 2,
        "airfields": AIRFIELDS,
        "track_requests": requests,
    }
    null_flight = [None] * len(OUTBOUND_FLIGHT)
    assert_rows_equal(
        answer("flight_request_answers", **tables),
        [
            (0, 1, "ok", "a", *OUTBOUND_FLIGHT),
            (0, 2, "ok", "a", *RETURN_FLIGHT),
            (1, 1, "ok", "a", *OUTBOUND_FLIGHT),
            (2, 0, "ok", "a", *null_flight),
            (3, 0, "invalid", "a", *null_flight),
            (5, 0, "too_long", "a", *null_flight),
        ],
    )


def test_short_window_does_not_truncate_multi_day_flight(spark, tmp_path):
    airborne_rows = [
        make_sighting("balloon", poll, -99.0)
        for poll in range(-3 * DAY, 2 * DAY + 1, 1_800)
    ]
    launch_row = make_sighting("balloon", -3 * DAY - 1, -100.0, True)
    table = write_history(spark, tmp_path, [launch_row, *airborne_rows], TRIP_ROWS)
    airfields_df = make_df(spark, INPUT_TABLE_SCHEMAS["airfields"], AIRFIELDS)
    assert_rows_equal(
        find_active_flights(table, airfields_df, end=1_000, seconds=100),
        [
            ("a", *OUTBOUND_FLIGHT),
            ("balloon", -3 * DAY, 2 * DAY, 241, "AAL12", True, False, 1, None),
        ],
    )
    with pytest.raises(ConfigurationError):
        find_active_flights(table, airfields_df, seconds=7_201)


def test_track_resample(answer):
    track = [
        make_sighting("a", 200, -100.0),
        make_sighting("a", 600, -96.0),
        make_sighting("a", 1_501, -90.0),
    ]
    resampled_df = answer("track_resample", bronze_states=track)
    expected = [(300, -99.0, True), (600, -96.0, False)]
    assert_rows_equal(
        resampled_df.select("grid_time", "longitude", "interpolated"), expected
    )


def test_coverage_dropouts(answer):
    # The feed misses the poll at 300, and "a" reports no position at 900, just before its dropout.
    polls = [state("ffffff", poll) for poll in range(0, 4_000, 300) if poll != 300]
    track = [
        make_sighting("a", 0, -100.0),
        make_sighting("a", 600, -99.0),
        make_sighting("a", 900, None),
        make_sighting("a", 3_600, -90.0),
    ]
    assert_rows_equal(
        answer("coverage_dropouts", bronze_states=polls + track),
        [(40, -100, 1, 0, 0.0, 0, None), (40, -99, 2, 1, 0.5, 8, 2_700)],
    )


def test_callsign_conflicts(answer):
    reports = [
        ("a", 0, "DAL77"),
        ("b", 0, " dal77"),
        ("c", 0, "DAL77"),
        ("a", 300, "DAL77"),
    ]
    reports += [("b", 300, "DAL77"), ("a", 600, "DAL77"), ("a", 600, "DAL77")]
    reports += [("ffffff", 600, "DAL77"), ("d", 0, "CUT"), ("e", 0, "CUT")]
    rows = [
        state(icao24, poll, callsign=callsign) for icao24, poll, callsign in reports
    ]
    rows.append(state("parked", 600, callsign="DAL77", on_ground=True))
    conflicts_df = answer("callsign_conflicts", bronze_states=rows)
    assert_rows_equal(conflicts_df, [(FIRST_DAY, "DAL77", 2, 3, 0, 300)])


def test_traffic_by_area(answer):
    # Concave polygon: a square with a notch from its northern edge to its centre.
    polygon = [
        {"longitude": x, "latitude": y}
        for x, y in [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    ]
    positions = [
        ("a", 0, 2.0, 1.0),
        ("a", 300, 0.5, 3.0),
        ("b", 0, 3.5, 3.0),
        ("notch", 0, 2.0, 3.0),
    ]
    rows = [
        make_sighting(icao24, poll, x, latitude=y) for icao24, poll, x, y in positions
    ]
    rows.append(make_sighting("parked", 0, 1.0, True, latitude=1.0))
    traffic_df = answer(
        "traffic_by_area", bronze_states=rows, region_areas=[(7, "M", "West", polygon)]
    )
    assert_rows_equal(traffic_df, [(FIRST_DAY, 7, "M", "West", 3, 2)])


def test_traffic_hotspots(answer):
    # 18 sightings in nine cells give a threshold of four. Two hotspot cells are diagonally adjacent.
    cell_counts = {(0, 0): 4, (1, 1): 4, (1, 3): 4, **{(9, x): 1 for x in range(6)}}
    rows = [
        make_sighting(f"{y}-{x}-{n}", 0, x / 4, latitude=y / 4)
        for (y, x), sighting_count in cell_counts.items()
        for n in range(sighting_count)
    ]
    expected = [(0, 0, 4, 0, 0, 2, 8), (1, 1, 4, 0, 0, 2, 8), (1, 3, 4, 1, 3, 1, 4)]
    assert_rows_equal(answer("traffic_hotspots", bronze_states=rows), expected)
