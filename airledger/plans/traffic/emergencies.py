"""Emergency queries over the full history.

Every row with an emergency squawk is included, even if a duplicate of the same sighting conflicts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_literal, add_seconds
from airledger.functions.labels import (
    EMERGENCY_ACTIVE_SECONDS,
    EMERGENCY_TYPES,
    emergency_type,
    is_emergency,
)
from airledger.operators.joins import join_polls_between
from airledger.operators.sequences import (
    RUN_KEY,
    aggregate_daily_runs,
    with_previous,
    with_run_start,
)
from airledger.operators.sightings import SIGHTING_KEY, newest_poll
from airledger.registry import query
from airledger.sources.tables import read_history


def dashboard_by_poll(
    history: DataFrame, max_age: int = EMERGENCY_ACTIVE_SECONDS
) -> DataFrame:
    """For each poll, list the aircraft whose latest emergency is under ``max_age`` seconds old."""
    reports = history.filter(is_emergency()).groupBy(
        "icao24", F.col("poll_time").alias("last_seen")
    )
    reports = reports.agg(F.max("squawk").alias("squawk"))
    polls = history.select("poll_time").distinct()
    report_time = F.col("last_seen")
    return (
        join_polls_between(
            reports, polls, report_time, add_seconds(report_time, max_age - 1), max_age
        )
        .groupBy("poll_time", "icao24")
        .agg(F.max(F.struct("last_seen", "squawk")).alias("shown"))
        .select("poll_time", "icao24", "shown.*")
        .withColumn("emergency_type", emergency_type())
    )


def sessionize_emergencies(history: DataFrame) -> DataFrame:
    """Group each aircraft's emergency sightings into incidents, split on gaps over 15 minutes."""
    flag_cols = {code: f"sent_{code}" for code in sorted(EMERGENCY_TYPES)}
    reports = history.filter(is_emergency()).groupBy(*SIGHTING_KEY)
    reports = reports.agg(
        *(F.max(F.col("squawk") == code).alias(flag_cols[code]) for code in flag_cols)
    )
    daily_runs = aggregate_daily_runs(
        with_run_start(with_previous(reports), F.isnull("previous")),
        F.count("*").alias("polls"),
        *(F.max(flag).alias(flag) for flag in flag_cols.values()),
    )
    squawk_codes = (F.when(F.max(flag), code) for code, flag in flag_cols.items())
    active_cutoff = add_seconds(
        epoch_literal(newest_poll(history)), -EMERGENCY_ACTIVE_SECONDS
    )
    return (
        daily_runs.groupBy(*RUN_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("polls").alias("polls"),
            F.concat_ws(",", *squawk_codes).alias("squawks"),
        )
        .withColumn("ongoing", F.col("last_seen") > active_cutoff)
        .select("icao24", "first_seen", "last_seen", "polls", "squawks", "ongoing")
    )


@query
def history_active_emergencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the active emergencies that the dashboard would have shown at each poll."""
    return dashboard_by_poll(read_history(spark, data_dir))


@query
def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emergency incidents with start and end times. A missed poll does not split an incident."""
    return sessionize_emergencies(read_history(spark, data_dir))
