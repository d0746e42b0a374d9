"""Approximate distinct aircraft counts per period, using one HyperLogLog sketch per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import utc_day
from airledger.registry import query
from airledger.schema import Schema
from airledger.sources.folders import new_scratch_path
from airledger.sources.stores import DailyOverwriteTable
from airledger.sources.tables import read_history

# 2**14 registers use at most 16 KiB per day and give a standard error of 0.8%.
_REGISTER_BITS = 14

DAILY_SUMMARY_SCHEMA: Schema = {
    "row_count": "bigint",
    "aircraft_sketch": "binary",
    "utc_day": "date",
}


def write_daily_summaries(history: DataFrame, path: str) -> DataFrame:
    """Overwrite the summary for each UTC day in ``history`` and return all stored summaries."""
    # Hash first: the sketch ignores empty strings, but an empty address must be counted too.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), _REGISTER_BITS)
    daily_summaries = history.groupBy(utc_day().alias("utc_day")).agg(
        F.count("*").alias("row_count"), sketch.alias("aircraft_sketch")
    )
    table = DailyOverwriteTable(
        history.sparkSession, path, DAILY_SUMMARY_SCHEMA, "utc_day"
    )
    table.replace_days(daily_summaries)
    return table.read()


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up row counts and distinct aircraft estimates by day, month and overall (0 if empty)."""

    def build_period(grain: str, name: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), name.alias("period_name"))

    day = F.col("utc_day").cast("string")
    month = F.substring_index(day, "-", 2)
    periods = F.array(
        build_period("day", day),
        build_period("month", month),
        build_period("all", F.lit("all")),
    )
    default_total = summaries.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS grain", "'all' AS period_name", "0L AS row_count"
    )
    return (
        summaries.select("*", F.inline(periods))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("grain", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("aircraft_sketch")).alias(
                "aircraft_estimate"
            ),
        )
    )


@query
def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per day, per month and overall from stored daily sketches."""
    path = new_scratch_path(spark, "daily-sketches")
    return estimate_distinct_by_period(
        write_daily_summaries(read_history(spark, data_dir), path)
    )
