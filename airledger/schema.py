"""Schemas for the feed, the topic and the stored tables.

A schema maps column names, in table order, to Spark SQL types. Schemas are never inferred from data.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

# State vector fields, in the order the feed sends them.
STATE_VECTOR_SCHEMA: Schema = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}

STATE_SCHEMA: Schema = {**STATE_VECTOR_SCHEMA, "poll_time": "bigint"}

BRONZE_SCHEMA: Schema = {
    **STATE_SCHEMA,
    "poll_date": "date",
    "ingested_at": "timestamp",
}
BRONZE_REQUIRED_COLUMNS = ("icao24", "poll_time", "poll_date", "ingested_at")

# History deduplicated to one row per aircraft and poll; ``copies`` is the source row count.
COMPACTED_SCHEMA: Schema = {**BRONZE_SCHEMA, "copies": "bigint"}

# Maximum length, in characters, of each string column in the history.
MAX_STRING_LENGTHS = {"icao24": 10, "callsign": 20, "origin_country": 100, "squawk": 4}

RECORD_SCHEMA: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_time": "timestamp",
}

RESPONSE_SCHEMA: Schema = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

# Invalid messages with their raw bytes, and rejected responses with their bodies.
QUARANTINE_SCHEMA: Schema = {
    **RECORD_SCHEMA,
    "reason": "string",
    "kept_in_bronze": "boolean",
    "arrival_date": "date",
}
REJECTED_RESPONSE_SCHEMA: Schema = {
    **RESPONSE_SCHEMA,
    "outcome": "string",
    "fetch_date": "date",
}

BOARD_SCHEMA: Schema = {
    "icao24": "string",
    "callsign": "string",
    "squawk": "string",
    "emergency_type": "string",
    "latitude": "double",
    "longitude": "double",
    "last_seen_at": "timestamp",
    "updated_at": "timestamp",
}
BOARD_REQUIRED_COLUMNS = (
    "icao24",
    "squawk",
    "emergency_type",
    "last_seen_at",
    "updated_at",
)

# Maximum length, in characters, of each string column in the emergency board.
BOARD_MAX_STRING_LENGTHS = {
    "icao24": 10,
    "callsign": 20,
    "squawk": 4,
    "emergency_type": 30,
}

INPUT_TABLE_SCHEMAS: Mapping[str, Schema] = {
    "bronze_states": BRONZE_SCHEMA,
    "state_messages": RECORD_SCHEMA,
    "poll_responses": RESPONSE_SCHEMA,
    "emergency_board": BOARD_SCHEMA,
    "track_requests": {
        "request_id": "bigint",
        "icao24": "string",
        "begin_time": "bigint",
        "end_time": "bigint",
        "requested_at": "timestamp",
    },
    "carrier_prefixes": {"prefix": "string", "carrier": "string"},
    "region_boxes": {
        "priority": "bigint",
        "region": "string",
        "min_lat": "double",
        "max_lat": "double",
        "min_lon": "double",
        "max_lon": "double",
    },
    "region_areas": {
        "area_id": "bigint",
        "area_name": "string",
        "region": "string",
        "outline": "array<struct<longitude:double,latitude:double>>",
    },
    "airfields": {
        "airfield_id": "bigint",
        "airfield_name": "string",
        "latitude": "double",
        "longitude": "double",
        "elevation_m": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string that Spark readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def project_schema(schema: Schema, columns: Iterable[str]) -> Schema:
    """Select the given columns from a schema, preserving table order."""
    requested = set(columns)
    if unknown := requested - set(schema):
        raise KeyError(f"no such columns: {sorted(unknown)}")
    return {name: data_type for name, data_type in schema.items() if name in requested}
