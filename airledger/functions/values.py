"""Column expressions for cleaning and validating scalar values.

Spark sorts NaN above every number, so a plain ``velocity > 290`` is true for NaN. Measurements
therefore pass through :func:`nan_to_null` or :func:`finite` before they are compared or aggregated.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Shorter callsigns were truncated in transmission and are shared by unrelated aircraft.
MIN_CALLSIGN_LENGTH = 4


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite. Nulls are preserved."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normal_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Normalise a callsign for comparison: trimmed, upper-cased and null if blank."""
    return F.upper(trim_to_null(callsign))


def valid_callsign_or_null(callsign: ColumnOrName = "callsign") -> Column:
    """Return the :func:`normal_callsign`, or null if it is too short to identify a flight."""
    normalised = normal_callsign(callsign)
    return F.when(F.length(normalised) >= MIN_CALLSIGN_LENGTH, normalised)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any of the given columns exceeds its character limit. Never returns null."""
    condition = " OR ".join(
        f"length(`{name}`) > {limit}" for name, limit in max_lengths.items()
    )
    return F.expr(f"({condition or 'false'}) IS TRUE")


def clamp(value: ColumnOrName, low: float, high: float, missing: float = 0.0) -> Column:
    """Replace null and NaN with ``missing``, then clamp the value to ``[low, high]``."""
    filled = F.coalesce(nan_to_null(value), F.lit(missing))
    return F.least(F.greatest(filled, F.lit(low)), F.lit(high))
