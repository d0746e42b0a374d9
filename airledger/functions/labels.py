"""Flags and labels derived from the fields of a single state vector."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.values import ColumnOrName, to_column, nan_to_null

# Emergency types by transponder (squawk) code.
EMERGENCY_TYPES = {
    "7700": "GENERAL_EMERGENCY",
    "7600": "RADIO_FAILURE",
    "7500": "HIJACK",
}

# Position source names by ``position_source`` code.
POSITION_SOURCES = {0: "ADS-B", 1: "ASTERIX", 2: "MLAT", 3: "FLARM"}

# Thresholds in m/s: maximum vertical rate for level flight and maximum civil aircraft speed.
LEVEL_FLIGHT_RATE = 2.0
LIKELY_MILITARY_SPEED = 290.0

# No aircraft in the feed exceeds this speed (m/s). A higher implied speed indicates a bad position.
MAX_PLAUSIBLE_SPEED = 1_000.0

# How long an emergency stays on the dashboard after it was last seen.
EMERGENCY_ACTIVE_SECONDS = 600

# The default address sent by unconfigured transponders.
PLACEHOLDER_ADDRESS = "ffffff"


def is_unique_address(icao24: ColumnOrName = "icao24") -> Column:
    """Return false for empty and placeholder addresses, which many aircraft share."""
    return ~to_column(icao24).isin("", PLACEHOLDER_ADDRESS)


def is_airborne(on_ground: ColumnOrName = "on_ground") -> Column:
    """Check whether the aircraft reports being airborne. Nulls are preserved."""
    return ~to_column(on_ground)


def is_emergency(squawk: ColumnOrName = "squawk") -> Column:
    """Check whether the squawk exactly matches an emergency code."""
    return to_column(squawk).isin(*EMERGENCY_TYPES)


def emergency_type(squawk: ColumnOrName = "squawk") -> Column:
    """Return the emergency type for a squawk, or null if it is not an emergency code."""
    return _map_code_to_label(squawk, EMERGENCY_TYPES)


def source_name(position_source: ColumnOrName = "position_source") -> Column:
    """Return the position source name, or null for an unknown code."""
    return _map_code_to_label(position_source, POSITION_SOURCES)


def flight_phase(vertical_rate: ColumnOrName = "vertical_rate") -> Column:
    """Classify a rate as ``climbing``, ``descending``, ``cruising`` or ``unknown`` (null/NaN)."""
    rate = nan_to_null(vertical_rate)
    return (
        F.when(rate.isNull(), "unknown")
        .when(rate > LEVEL_FLIGHT_RATE, "climbing")
        .when(rate < -LEVEL_FLIGHT_RATE, "descending")
        .otherwise("cruising")
    )


def is_likely_military(velocity: ColumnOrName = "velocity") -> Column:
    """Check whether the aircraft is faster than civil traffic. False for a null or NaN speed."""
    return F.coalesce(nan_to_null(velocity) > LIKELY_MILITARY_SPEED, F.lit(False))


def _map_code_to_label(code: ColumnOrName, labels: Mapping) -> Column:
    value = to_column(code)
    return F.coalesce(*(F.when(value == key, label) for key, label in labels.items()))
