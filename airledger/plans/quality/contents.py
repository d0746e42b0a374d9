"""Data quality checks on stored values: table constraints and column profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import utc_day
from airledger.functions.labels import POSITION_SOURCES, emergency_type
from airledger.functions.values import any_null, any_too_long, finite
from airledger.operators.sightings import SIGHTING_KEY
from airledger.registry import query
from airledger.schema import (
    BOARD_REQUIRED_COLUMNS,
    BOARD_MAX_STRING_LENGTHS,
    BRONZE_REQUIRED_COLUMNS,
    STATE_SCHEMA,
    MAX_STRING_LENGTHS,
)
from airledger.sources.tables import read_history, read_table

MEASUREMENT_COLUMNS = tuple(
    name for name, data_type in STATE_SCHEMA.items() if data_type == "double"
)


def count_violations(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str],
    violation_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count violations in a single scan, returning one row per rule plus ``repeated_key``."""
    counts_by_key = df.groupBy(*key_cols).agg(
        F.count("*").alias("checked_rows"),
        (F.count("*") - 1).alias("repeated_key"),
        *(
            F.count_if(condition).alias(rule)
            for rule, condition in violation_conditions.items()
        ),
    )
    rule_names = ["repeated_key", *violation_conditions]
    totals = counts_by_key.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ["checked_rows", *rule_names]
        )
    )
    return totals.unpivot("checked_rows", rule_names, "rule_name", "bad_rows").select(
        F.lit(table_name).alias("table_name"), "rule_name", "checked_rows", "bad_rows"
    )


def check_history(history: DataFrame) -> DataFrame:
    """Count the rows that violate each constraint of the history table."""
    violation_conditions = {
        "required": any_null(BRONZE_REQUIRED_COLUMNS),
        "too_long": any_too_long(MAX_STRING_LENGTHS),
        "bad_squawk": ~F.col("squawk").rlike(r"\A[0-7]{4}\z"),
        "bad_source": ~F.col("position_source").isin(*POSITION_SOURCES),
    }
    return count_violations(
        history, "bronze_states", SIGHTING_KEY, violation_conditions
    )


def check_board(board: DataFrame) -> DataFrame:
    """Count the rows that violate each constraint of the emergency board."""
    violation_conditions = {
        "required": any_null(BOARD_REQUIRED_COLUMNS),
        "too_long": any_too_long(BOARD_MAX_STRING_LENGTHS),
        "bad_type": F.coalesce(
            F.col("emergency_type") != emergency_type(), F.lit(True)
        ),
    }
    return count_violations(board, "emergency_board", ["icao24"], violation_conditions)


def profile_by_day(
    history: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compute null and non-finite counts, min, max and mean per column and UTC day in one scan."""

    def profile_column(col_name: str) -> Column:
        finite_value = finite(col_name)
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(col_name)).alias("null_count"),
            (F.count(col_name) - F.count(finite_value)).alias("non_finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
        )

    profiles = F.array(*map(profile_column, columns)).alias("profiles")
    daily_profiles = history.groupBy(utc_day().alias("utc_day")).agg(profiles)
    return daily_profiles.select("utc_day", F.inline_outer("profiles"))


@query
def table_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint on the history table and the emergency board."""
    board = read_table(spark, data_dir, "emergency_board")
    return check_history(read_history(spark, data_dir)).union(check_board(board))


@query
def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measurement columns by day to detect missing values and drift in the feed."""
    return profile_by_day(read_history(spark, data_dir))
