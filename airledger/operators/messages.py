"""Decode and validate state messages. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import utc_day
from airledger.functions.strict_json import (
    IS_OBJECT_COLUMN,
    CORRUPT_RECORD_COLUMN,
    parse_object,
)
from airledger.functions.values import any_null, any_too_long
from airledger.operators.sightings import SIGHTING_KEY
from airledger.schema import (
    RECORD_SCHEMA,
    STATE_SCHEMA,
    MAX_STRING_LENGTHS,
    Schema,
    project_schema,
)

# The only validation failure that does not exclude a message from the history table.
PARTIAL = "partial"


def decode_messages(records: DataFrame, *fields: str) -> DataFrame:
    """Add parsed state fields (all by default) to topic records. Unparseable values are null."""
    return _parse_messages(
        records, project_schema(STATE_SCHEMA, fields or STATE_SCHEMA)
    ).drop(IS_OBJECT_COLUMN, CORRUPT_RECORD_COLUMN)


def validate_messages(records: DataFrame) -> DataFrame:
    """Add all state fields and a failure ``reason``, which is null for valid messages.

    The raw key and value are kept only for invalid messages, so the result is cheap to cache.
    """
    validated_df = (
        _parse_messages(records, STATE_SCHEMA)
        .withColumn("reason", _failure_reason())
        .drop(IS_OBJECT_COLUMN, CORRUPT_RECORD_COLUMN)
    )
    is_invalid = F.col("reason").isNotNull()
    return validated_df.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")}
    )


def is_accepted() -> Column:
    """Return a predicate for validated messages that are accepted into the history table."""
    return F.col("reason").isNull() | (F.col("reason") == PARTIAL)


def accepted_messages(records: DataFrame, *columns: str) -> DataFrame:
    """Select the given state fields and record columns from messages accepted into the history.

    Only fields that are requested or needed for validation are converted.
    """
    fields = [
        *SIGHTING_KEY,
        *MAX_STRING_LENGTHS,
        *(name for name in columns if name in STATE_SCHEMA),
    ]
    parsed_df = _parse_messages(records, project_schema(STATE_SCHEMA, fields))
    return parsed_df.filter(
        ~any_null(SIGHTING_KEY) & ~any_too_long(MAX_STRING_LENGTHS)
    ).select(*columns)


def quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, projected to ``QUARANTINE_SCHEMA``."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *RECORD_SCHEMA,
        "reason",
        is_accepted().alias("kept_in_bronze"),
        utc_day(F.unix_seconds("msg_time")).alias("arrival_date"),
    )


def with_load_columns(states: DataFrame) -> DataFrame:
    """Add the history table's ``poll_date`` and ``ingested_at`` columns.

    In a streaming query, ``ingested_at`` is the micro-batch timestamp, which is stable on replay.
    """
    return states.withColumns(
        {"poll_date": utc_day(), "ingested_at": F.current_timestamp()}
    )


def _parse_messages(records: DataFrame, schema: Schema) -> DataFrame:
    return records.select("*", parse_object("msg_value", schema))


def _failure_reason() -> Column:
    """Return the first validation failure of a parsed message, or null if it is valid."""
    is_poll_time_corrupt = (
        F.find_in_set(F.lit("poll_time"), F.col(CORRUPT_RECORD_COLUMN)) > 0
    )
    return (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "missing_key")
        .when(F.col(IS_OBJECT_COLUMN).isNull() | is_poll_time_corrupt, "corrupt")
        .when(any_null(SIGHTING_KEY), "missing_key")
        .when(any_too_long(MAX_STRING_LENGTHS), "too_long")
        .when(F.col(CORRUPT_RECORD_COLUMN) != "", PARTIAL)
    )
