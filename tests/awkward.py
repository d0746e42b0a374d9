"""Synthetic input tables that consist mostly of edge cases.

The data is skewed: a third of the rows share one address. Polls cross two midnights and a month
boundary, with gaps at every threshold. Positions fall on region borders, across the antimeridian,
at a pole and outside the valid coordinate range.
"""

import json
import math
from itertools import accumulate
from random import Random

from tests.rows import (
    MIDNIGHT,
    at,
    encode_message,
    make_record,
    make_response,
    state,
    vector,
)

_POLL_GAPS = [
    300,
    301,
    299,
    600,
    900,
    901,
    450,
    449,
    1_800,
    1_801,
    599,
    7_200,
    7_201,
    300,
    300,
    1,
]
_GAPS_BEFORE_MIDNIGHT = [40 * 86_400, *_POLL_GAPS]
_GAPS_AFTER_MIDNIGHT = [*[900] * 95, 700, 310, *_POLL_GAPS[:4], 300, 300]
_FIRST_POLL_TIME = MIDNIGHT - sum(_GAPS_BEFORE_MIDNIGHT)
POLL_TIMES = list(
    accumulate([_FIRST_POLL_TIME, *_GAPS_BEFORE_MIDNIGHT, *_GAPS_AFTER_MIDNIGHT])
)

_ADDRESSES = ["", "ABC123", "abc123", "abc123 ", "é1", *(f"a0000{n}" for n in range(8))]

_HUBS = [
    (40.0, -100.0),
    (40.03, -100.02),
    (36.99, -80.52),
    (0.0, 179.995),
    (89.99, 10.0),
]
_FIXED_POSITIONS = [
    *[
        (40.0, -100.0),
        (37.0, -90.0),
        (24.4, -125.0),
        (49.4, -66.9),
        (39.0, -101.0),
        (40.5, -99.5),
    ],
    *[(0.0, 180.0), (0.001, -179.999), (90.0, 0.0), (-33.3, 151.2)],
    *[
        (None, -100.0),
        (40.0, None),
        (None, None),
        (math.nan, -100.0),
        (93.0, 0.0),
        (0.0, -187.5),
    ],
]
_FIELD_VALUES = {
    "callsign": [
        "AAL12   ",
        " aal12",
        "DAL7",
        "NKS55",
        "N123AB",
        "NX",
        "ÅSA1",
        "    ",
        "",
        None,
    ],
    "origin_country": ["Norhalt", "norhalt", "Žarovia, Republic of", "", None],
    "baro_altitude": [
        0.0,
        149.9,
        150.0,
        1_199.0,
        1_201.0,
        3_000.0,
        -30.5,
        math.nan,
        None,
    ],
    "on_ground": [False, False, False, False, True, True, None],
    "velocity": [0.0, 120.5, 290.0, 290.01, 310.0, 310.0, math.nan, None],
    "true_track": [0.0, 90.0, 359.9, math.inf, None],
    "vertical_rate": [0.0, 2.0, -2.0, 2.01, -2.01, 12.0, -math.inf, math.nan, None],
    "sensors": [None, None, [], [1], [1, 1], [2, 1], [1, 2], [3, None]],
    "geo_altitude": [10.0, 1_250.0, math.nan, None],
    "squawk": ["1200", "1200", "4321", "7700", "7600", "7500", "770", "7800", "", None],
    "spi": [False, True, None],
    "position_source": [0, 1, 2, 3, 9, None],
}


def make_edge_case_tables() -> dict[str, list]:
    """Generate all input tables deterministically."""
    rng = Random(7)
    return {
        "bronze_states": _history(rng),
        "state_messages": _make_messages(rng),
        "poll_responses": _make_responses(rng),
        "emergency_board": _make_board_rows(),
        "track_requests": _make_requests(rng),
        "carrier_prefixes": [
            ("AAL", "American"),
            ("DAL", "American"),
            ("NKS", "Northern"),
        ],
        "region_boxes": [
            (2, "South", 24.0, 37.0, -126.0, -66.0),
            (1, "West", 24.0, 50.0, -126.0, -100.0),
            (3, "Midwest", 24.0, 50.0, -126.0, -80.52),
        ],
        "region_areas": [
            _make_area(1, (-101, 39), (-99, 39), (-99, 41), (-100, 40), (-101, 41)),
            _make_area(2, (-101, 41), (-100, 40), (-99, 41)),
            _make_area(3, (-110, 30), (-80.52, 30), (-80.52, 45), (-110, 45)),
            _make_area(0, (-125, 24.4), (-66.9, 49.4)),
        ],
        "airfields": [
            *(
                (airfield_id, "Field", *hub, None)
                for airfield_id, hub in enumerate(_HUBS, 1)
            ),
            (0, "Twin", *_HUBS[0], 12.0),
        ],
    }


def _random_state(rng: Random, icao24: str, poll_time: int) -> dict:
    latitude, longitude = rng.choice(_FIXED_POSITIONS)
    if rng.random() < 0.7:
        hub = rng.choices(_HUBS, weights=[6, 3, 1, 1, 1])[0]
        latitude, longitude = (degrees + rng.uniform(-0.01, 0.005) for degrees in hub)
    return state(
        icao24,
        poll_time,
        latitude=latitude,
        longitude=longitude,
        time_position=rng.choice([poll_time, poll_time - 60, poll_time - 61, None]),
        last_contact=rng.choice([poll_time, poll_time, poll_time - 5, None]),
        poll_date=at(poll_time - rng.choice([0, 0, 0, 7 * 3_600])).date(),
        ingested_at=at(poll_time + rng.choice([-3.5, 600.9, 600.9, 601, 90_000])),
        **{name: rng.choice(values) for name, values in _FIELD_VALUES.items()},
    )


def _make_poll_rows(rng: Random, poll_time: int) -> list[dict]:
    """Generate one poll's rows, with missing aircraft, repeated ones and an exact duplicate."""
    addresses = [*rng.choices(_ADDRESSES, k=12), *["ffffff"] * 7]
    rows = [_random_state(rng, icao24, poll_time) for icao24 in addresses]
    return [*rows, rows[0]]


def _history(rng: Random) -> list[dict]:
    rows = [row for poll_time in POLL_TIMES for row in _make_poll_rows(rng, poll_time)]
    for i, poll_time in enumerate(POLL_TIMES):
        position = {"latitude": 40 + math.sin(i / 5), "longitude": -120 + i / 3}
        rows.append(
            state("endless", poll_time, callsign="LONG1", squawk="7600", **position)
        )
        rows.append(
            state(f"link{i // 2:02d}", poll_time, callsign=f"LINK{(i + 1) // 2}")
        )
    rows.append(state("far too long an address", POLL_TIMES[0], squawk="12345"))
    rng.shuffle(rows)
    return rows


def _make_messages(rng: Random) -> list[dict]:
    delays = [2] * 12 + [-30, 700, 3_600, 3_600.5, 20_000]
    poll_times = [*POLL_TIMES[1:22], *POLL_TIMES[-9:]]
    messages = [
        (ts + rng.choice(delays), row)
        for ts in poll_times
        for row in _make_poll_rows(rng, ts)
    ]
    # Deliberately corrupted values.
    corrupt_values = [
        *(
            None,
            b"",
            b"null",
            b"{}",
            b"not json",
            b"\xff\xfe",
            encode_message(state())[:40],
        ),
        *(b"[" + encode_message(state()) + b"]", state(None), state(squawk="77000")),
        *(
            state(velocity="fast"),
            state(sensors=[1, "x"]),
            {**state(), "poll_time": "5"},
        ),
        *(state(123456, squawk=7700), b'{"ICAO24": "a", "category": 1, "category": 2}'),
    ]
    messages += [(rng.choice(poll_times), value) for value in corrupt_values]
    messages.sort(key=lambda pair: pair[0])
    return [
        make_record(
            3 * i + rng.randrange(3),
            value,
            arrival_time,
            msg_partition=rng.choice([0, 0, 1, 5]),
            msg_key=rng.choice([b"ffffff", b"abc123", None]),
        )
        for i, (arrival_time, value) in enumerate(messages)
    ]


def _make_responses(rng: Random) -> list[dict]:
    valid_vector = vector(state())
    poll_times = POLL_TIMES[15:19]
    # Deliberately malformed vectors and corrupted response bodies.
    malformed_vectors = [
        *(
            valid_vector[:3],
            [],
            [*valid_vector, "extra"],
            vector(state(None)),
            vector(state(squawk="77000")),
        ),
        vector(state(velocity="fast", on_ground=1, last_contact=5.0, sensors=[1, "x"])),
    ]
    bodies = [
        {"time": MIDNIGHT, "states": malformed_vectors},
        *(
            {"time": ts, "states": list(map(vector, _make_poll_rows(rng, ts)))}
            for ts in poll_times
        ),
        *(
            {"time": POLL_TIMES[0], "states": states}
            for states in ([valid_vector], None, [], [valid_vector], "none")
        ),
        *({"time": ts, "states": [valid_vector]} for ts in (None, "5", 5.5)),
        *(
            None,
            "",
            "Bad Gateway",
            json.dumps({"time": MIDNIGHT, "states": [valid_vector]})[:-9],
        ),
    ]
    failed_response = make_response(
        99, {"time": MIDNIGHT, "states": [valid_vector]}, status=400
    )
    return [failed_response, *(make_response(i, body) for i, body in enumerate(bodies))]


def _make_board_rows() -> list[tuple]:
    now = POLL_TIMES[-1]
    ages = {"ffffff": -5, "endless": 0, "abc123": 599.5, "gone": 600, "ABC123": 10**7}
    return [
        (
            icao24,
            None,
            "7500" if age else "7600",
            "HIJACK",
            None,
            1.5,
            at(now - age),
            at(now),
        )
        for icao24, age in ages.items()
    ]


def _make_requests(rng: Random) -> list[tuple]:
    durations = [-1, 0, 300, 7_200, 7_201, 86_400, 200_000, 2_592_000, 2_592_001]
    requests = [("abc123", None, MIDNIGHT), (None, MIDNIGHT, None)]
    for _ in range(150):
        start_time = rng.choice(POLL_TIMES) + rng.choice([0, 0, -1, 1])
        icao24 = rng.choice(
            [None, None, "ffffff", "ffffff", "abc123", "endless", "", "unknown"]
        )
        requests.append((icao24, start_time, start_time + rng.choice(durations)))
    return [
        (request_id, *request, at(MIDNIGHT))
        for request_id, request in enumerate(requests)
    ]


def _make_area(area_id: int, *vertices: tuple[float, float]) -> tuple:
    polygon = [
        {"longitude": longitude, "latitude": latitude}
        for longitude, latitude in vertices
    ]
    return area_id, "Area", "West", polygon
