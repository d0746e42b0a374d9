"""Ingestion health metrics: freshness, lag and poll completeness."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    time_bucket_index,
    time_bucket_start,
    seconds_between,
    add_seconds,
)
from airledger.operators.sequences import cumulative_window, with_lag_value
from airledger.registry import query
from airledger.schema import STATE_VECTOR_SCHEMA
from airledger.sources.tables import read_history

LATE_LOAD_SECONDS = 600


def compute_freshness(history: DataFrame) -> DataFrame:
    """Return a single row with the row count and the first and last ingestion timestamps."""
    return history.agg(
        F.count("*").alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def lag_by_hour(history: DataFrame, late_after: int = LATE_LOAD_SECONDS) -> DataFrame:
    """Compute hourly poll-to-ingestion lag in seconds, with exact percentiles from a histogram."""
    lag = seconds_between("poll_time", F.unix_seconds("ingested_at")).alias("lag")
    histogram = history.groupBy(
        time_bucket_start("poll_time", HOUR).alias("hour_start"), lag
    ).count()
    hour_window = Window.partitionBy("hour_start")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(
                cumulative_window(hour_window.orderBy("lag"))
            ),
            "total": F.sum("count").over(hour_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("lag"))
        )

    return cumulative_counts.groupBy("hour_start").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("lag") > late_after, F.col("count")).otherwise(0)).alias(
            "late_rows"
        ),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def health_by_poll(history: DataFrame) -> DataFrame:
    """Count rows, aircraft, duplicates, conflicts, loads and preceding missed polls per poll."""
    row_hash = _content_hash()
    sighting_stats = history.groupBy("poll_time", "icao24").agg(
        F.count("*").alias("copies"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
    )
    poll_stats = sighting_stats.groupBy("poll_time").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("aircraft"),
        F.count_if(F.col("copies") > 1).alias("repeated_aircraft"),
        F.count_if("conflicting").alias("conflicting_aircraft"),
    )
    load_counts = history.groupBy("poll_time").agg(
        F.count_distinct("ingested_at").alias("loads")
    )
    gap = seconds_between("previous_poll", "poll_time")
    num_intervals = time_bucket_index(
        add_seconds(gap, POLL_INTERVAL // 2), POLL_INTERVAL
    )
    poll_gaps = with_lag_value(load_counts, [], "poll_time", "previous_poll").select(
        "poll_time",
        "loads",
        gap.alias("gap_seconds"),
        F.when(gap.isNotNull(), F.greatest(num_intervals - 1, F.lit(0))).alias(
            "missed_polls"
        ),
    )
    return poll_stats.join(poll_gaps, "poll_time")


def _content_hash() -> Column:
    """Return a 64-bit hash of a row's state columns, to avoid shuffling the columns themselves.

    Hashes are only compared between duplicates of the same sighting. ``xxhash64`` skips nulls,
    so each column is preceded by a null flag and the ``sensors`` array is cast to a string.
    """
    values = (
        f"string({name})" if name == "sensors" else name for name in STATE_VECTOR_SCHEMA
    )
    return F.expr(
        f"xxhash64({', '.join(f'isnull({value}), {value}' for value in values)})"
    )


@query
def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table's row count and its first and last ingestion timestamps."""
    return compute_freshness(read_history(spark, data_dir))


@query
def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics on the lag between polling and ingestion."""
    return lag_by_hour(read_history(spark, data_dir))


@query
def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft, duplicates, conflicts, loads and preceding missed polls per poll."""
    return health_by_poll(read_history(spark, data_dir))
