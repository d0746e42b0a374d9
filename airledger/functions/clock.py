"""Arithmetic on epoch seconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.values import ColumnOrName, to_column

POLL_INTERVAL = 300
HOUR = 3_600
DAY = 86_400

# The first and last second of the years 1 to 9999.
_MIN_TIMESTAMP_EPOCH = -62_135_596_800
_MAX_TIMESTAMP_EPOCH = 253_402_300_799

# Bigint bounds. A message can have any poll time in this range and is still kept in the history.
BIGINT_MIN = -(2**63)
BIGINT_MAX = 2**63 - 1


def epoch_literal(epoch: int | None) -> Column:
    """Return an epoch as a bigint literal, clamped to the bigint range. None becomes null."""
    return F.lit(epoch and min(max(epoch, BIGINT_MIN), BIGINT_MAX)).cast("bigint")


def add_seconds(epoch: ColumnOrName, seconds: int) -> Column:
    """Add a signed offset to an epoch, saturating at the bigint bounds instead of overflowing."""
    value = to_column(epoch)
    bound = epoch_literal(BIGINT_MAX if seconds > 0 else BIGINT_MIN)
    return F.coalesce(
        F.try_add(value, epoch_literal(seconds)), F.when(value.isNotNull(), bound)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start``, saturating at the bigint bounds instead of overflowing."""
    start, end = to_column(start), to_column(end)
    bound = F.when(end > start, BIGINT_MAX).when(end < start, BIGINT_MIN)
    return F.coalesce(F.try_subtract(end, start), bound)


def time_bucket_index(epoch: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing an epoch. Bucket 0 starts on 1970-01-01."""
    return F.floor(to_column(epoch) / bucket_seconds)


def time_bucket_start(epoch: ColumnOrName, bucket_seconds: int) -> Column:
    """Round an epoch down to a multiple of ``bucket_seconds``, saturating at ``BIGINT_MIN``."""
    value = to_column(epoch)
    start = F.try_subtract(value, F.pmod(value, F.lit(bucket_seconds)))
    return F.coalesce(start, F.when(value.isNotNull(), BIGINT_MIN))


def utc_day(epoch: ColumnOrName = "poll_time") -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_day_to_date(time_bucket_index(_clamp_to_timestamp_range(epoch), DAY))


def epoch_day_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(to_column(epoch_day).try_cast("int"))


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(_clamp_to_timestamp_range(epoch))


def date_to_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def _clamp_to_timestamp_range(epoch: ColumnOrName) -> Column:
    """Clamp epochs to the valid timestamp range so that one bad value cannot fail a whole load."""
    value = to_column(epoch)
    return (
        F.when(value > _MAX_TIMESTAMP_EPOCH, _MAX_TIMESTAMP_EPOCH)
        .when(value < _MIN_TIMESTAMP_EPOCH, _MIN_TIMESTAMP_EPOCH)
        .otherwise(value)
    )
