"""Deduplicate the at-least-once history into *sightings*: one row per aircraft and poll.

ICAO addresses are heavily skewed because all unconfigured transponders send the same one.
Deduplication therefore uses aggregation rather than a window. Map-side partial aggregation means
that each task shuffles at most one row per key, even for the hottest key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_literal
from airledger.functions.geo import is_positioned
from airledger.functions.labels import is_airborne
from airledger.schema import BRONZE_SCHEMA

SIGHTING_KEY = ("icao24", "poll_time")

_RECENCY_COLUMNS = ("last_contact", "ingested_at", "time_position")

# Deduplication keeps the history row that sorts highest by these columns. Columns after the first
# three are tie-breakers that make the result independent of input order.
HISTORY_PRECEDENCE = (
    *_RECENCY_COLUMNS,
    *(name for name in BRONZE_SCHEMA if name not in (*_RECENCY_COLUMNS, *SIGHTING_KEY)),
)

# The equivalent ordering for deduplicating the messages of one sighting.
MESSAGE_PRECEDENCE = ("last_contact", "msg_time", "msg_partition", "msg_offset")

# Spark uses sort-based aggregation for structs, which is fast when the key's first eight bytes
# resolve comparisons. This prefix almost always does, and also leaves the output in poll order.
_SORT_PREFIX = "shiftleft(poll_time, 32) | (hash(icao24) & 4294967295)"


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Keep the row that sorts highest by ``precedence`` for each key, with nulls sorting lowest.

    If ``count_column`` is set, add a column of that name with the number of input rows per key.
    """
    payload_columns = [name for name in df.columns if name not in (*key, *precedence)]
    # Build the struct before aggregating so each row is copied as one block, not field by field.
    packed_df = df.selectExpr(
        *key, f"struct({', '.join([*precedence, *payload_columns])}) AS row"
    )
    group_keys = [F.expr(_SORT_PREFIX), *key] if tuple(key) == SIGHTING_KEY else key
    aggregated_df = packed_df.groupBy(*group_keys).agg(
        F.max("row").alias("row"), F.count("*").alias("rows")
    )
    return aggregated_df.selectExpr(
        *key, "row.*", *([f"rows AS {count_column}"] if count_column else [])
    )


def sightings(history: DataFrame, *columns: str, compacted: bool = False) -> DataFrame:
    """Return one row per sighting, with its key and the requested columns.

    Columns with lower precedence than all requested ones cannot affect the result and are pruned.
    Set ``compacted`` only if the history is already deduplicated; this is not verified.
    """
    value_columns = [
        name for name in dict.fromkeys(columns) if name not in SIGHTING_KEY
    ]
    if compacted:
        return history.select(*SIGHTING_KEY, *value_columns)
    if not value_columns:
        return history.select(*SIGHTING_KEY).distinct()
    precedence = HISTORY_PRECEDENCE[
        : max(map(HISTORY_PRECEDENCE.index, value_columns)) + 1
    ]
    deduplicated_df = deduplicate_by_key(
        history.select(*SIGHTING_KEY, *precedence), SIGHTING_KEY, precedence
    )
    return deduplicated_df.select(*SIGHTING_KEY, *value_columns)


def positioned_sightings(history: DataFrame, *columns: str) -> DataFrame:
    """Return sightings with a valid position, including coordinates and the requested columns."""
    return sightings(history, "latitude", "longitude", *columns).filter(is_positioned())


def airborne_positions(history: DataFrame, *columns: str) -> DataFrame:
    """Return sightings of airborne aircraft with a valid position."""
    positions = positioned_sightings(history, "on_ground", *columns)
    return positions.filter(is_airborne()).drop("on_ground")


def newest_poll(states: DataFrame) -> int | None:
    """Return the latest ``poll_time``, or None if the input is empty.

    The value is collected eagerly because Parquet filter pushdown needs a literal to skip old files.
    """
    return states.agg(F.max("poll_time")).first()[0]


def filter_by_poll(states: DataFrame, poll_time: int | None) -> DataFrame:
    """Return the rows for ``poll_time``, or an empty DataFrame if there is no such poll."""
    return states.filter(F.col("poll_time") == epoch_literal(poll_time))
