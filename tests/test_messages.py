"""Tests for message decoding and validation. The corrupt payloads are synthetic."""

import math

import pytest

from airledger.operators.messages import (
    accepted_messages,
    quarantine_rows,
    validate_messages,
)
from airledger.schema import STATE_SCHEMA
from tests.rows import encode_message, make_records_df, state

KEY_FIELDS = {"icao24": "a", "poll_time": 5}


def make_message_with_keys(extra_fields: str) -> bytes:
    return f'{{"icao24": "a", "poll_time": 5, {extra_fields}}}'.encode()


# Each case is (record value, expected non-null fields after decoding, quarantine reason).
CASES = [
    (b'\n{ "icao24": "a",\r\n\t"poll_time": 5 }\n', KEY_FIELDS, None),
    (make_message_with_keys('"category": {"icao24": "inner"}'), KEY_FIELDS, None),
    (
        make_message_with_keys('"velocity": 7, "sensors": []'),
        {**KEY_FIELDS, "velocity": 7.0, "sensors": []},
        None,
    ),
    (
        make_message_with_keys('"velocity": NaN'),
        {**KEY_FIELDS, "velocity": math.nan},
        None,
    ),
    (
        make_message_with_keys('"velocity": "fast", "velocity": 2.5'),
        {**KEY_FIELDS, "velocity": 2.5},
        None,
    ),
    (make_message_with_keys('"squawk": 7700'), {**KEY_FIELDS, "squawk": "7700"}, None),
    (
        make_message_with_keys('"callsign": true'),
        {**KEY_FIELDS, "callsign": "true"},
        None,
    ),
    (
        make_message_with_keys(r'"callsign": " \u00e9\"} "'),
        {**KEY_FIELDS, "callsign": ' é"} '},
        None,
    ),
    (
        make_message_with_keys('"squawk": "éééé"'),
        {**KEY_FIELDS, "squawk": "éééé"},
        None,
    ),
    (make_message_with_keys('"icao24": ""'), {**KEY_FIELDS, "icao24": ""}, None),
    (
        make_message_with_keys('"velocity": "fast", "spi": true'),
        {**KEY_FIELDS, "spi": True},
        "partial",
    ),
    (
        make_message_with_keys('"velocity": 2.5, "velocity": "fast"'),
        KEY_FIELDS,
        "partial",
    ),
    (make_message_with_keys('"velocity": "NaN"'), KEY_FIELDS, "partial"),
    (make_message_with_keys('"velocity": {"a": 1, "a": 2}'), KEY_FIELDS, "partial"),
    (make_message_with_keys('"last_contact": 5.0'), KEY_FIELDS, "partial"),
    (make_message_with_keys('"position_source": 3000000000'), KEY_FIELDS, "partial"),
    (make_message_with_keys('"on_ground": "true"'), KEY_FIELDS, "partial"),
    (
        make_message_with_keys('"sensors": [1, "x"], "spi": true'),
        {**KEY_FIELDS, "spi": True},
        "partial",
    ),
    (make_message_with_keys('"sensors": [1, 3000000000]'), KEY_FIELDS, "partial"),
    (
        make_message_with_keys('"squawk": "7700 ", "spi": 1'),
        {**KEY_FIELDS, "squawk": "7700 "},
        "too_long",
    ),
    (b'{"ICAO24": "a", "poll_time": 5}', {"poll_time": 5}, "missing_key"),
    (b'{"icao24": "a", "poll_time": null}', {"icao24": "a"}, "missing_key"),
    (b"{}", {}, "missing_key"),
    (b"", {}, "missing_key"),
    (None, {}, "missing_key"),
    (b'{"icao24": "a", "poll_time": "5"}', {"icao24": "a"}, "corrupt"),
    (b'{"poll_time": 5.5}', {}, "corrupt"),
    (b'{"icao24": "a", "poll_time": 5', {}, "corrupt"),
    (b'{"icao24": "a", "poll_time": 5, "more": {}', {}, "corrupt"),
    (b'{"icao24": "a", "poll_time": 5} {"icao24": "b"}', {}, "corrupt"),
    (b'[{"icao24": "a", "poll_time": 5}]', {}, "corrupt"),
    (b"{'icao24': 'a', 'poll_time': 5}", {}, "corrupt"),
    (b'{"icao24": "\xff", "poll_time": 5}', {}, "corrupt"),
    (make_message_with_keys('"_is_object": true') + b" junk}", {}, "corrupt"),
    (b"null", {}, "corrupt"),
    (b" ", {}, "corrupt"),
]


@pytest.fixture(scope="module")
def topic(spark):
    return make_records_df(spark, *(value for value, _, _ in CASES))


@pytest.fixture(scope="module")
def screened(topic):
    return {row.msg_offset: row for row in validate_messages(topic).collect()}


@pytest.mark.parametrize(
    "offset", range(len(CASES)), ids=lambda offset: repr(CASES[offset][0])
)
def test_decoded_fields_and_quarantine_reason(screened, offset):
    _, fields, reason = CASES[offset]
    row = screened[offset]
    assert repr([row[name] for name in STATE_SCHEMA]) == repr(
        [fields.get(name) for name in STATE_SCHEMA]
    )
    assert row.reason == reason


def test_column_pruning_does_not_change_accepted_messages(topic):
    accepted_offsets = {
        row.msg_offset for row in accepted_messages(topic, "msg_offset").collect()
    }
    assert accepted_offsets == {
        offset for offset, case in enumerate(CASES) if case[2] in (None, "partial")
    }


def test_quarantine_preserves_raw_bytes(topic):
    quarantined = (
        quarantine_rows(validate_messages(topic)).orderBy("msg_offset").collect()
    )
    assert [
        (row.msg_key, row.msg_value, row.kept_in_bronze) for row in quarantined
    ] == [(b"key", value, reason == "partial") for value, _, reason in CASES if reason]


def test_large_message_is_fully_parsed(spark):
    payload = (
        b'{"trace": "'
        + b"x" * 200_000
        + b'", '
        + encode_message(state(squawk="7700"))[1:]
    )
    assert (
        accepted_messages(make_records_df(spark, payload), "squawk").first().squawk
        == "7700"
    )
