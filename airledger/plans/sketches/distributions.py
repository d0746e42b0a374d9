"""Approximate percentiles and frequent values, computed in a single scan with bounded memory.

The grouping keys have low cardinality, so sketches are merged in two stages: per-task sketches are
first merged into a fixed number of buckets, which are then merged into the final result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import flight_phase, is_airborne
from airledger.functions.values import is_finite, normal_callsign
from airledger.operators.carriers import PREFIX_LENGTH
from airledger.registry import query
from airledger.sources.tables import read_history

PERCENTILE_LEVELS = (5, 25, 50, 75, 95, 99)

_NUM_MERGE_BUCKETS = 256

# KLL sketch size that keeps the rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_000


def estimate_quantiles(
    history: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Estimate percentiles of finite speeds and altitudes for airborne rows, per flight phase."""
    group_cols = ["phase", "measure_name"]
    unpivoted = (
        history.filter(is_airborne())
        .withColumns({"phase": flight_phase(), "merger": _merge_bucket()})
        .unpivot(
            ["phase", "merger"], ["velocity", "baro_altitude"], "measure_name", "value"
        )
        .filter(is_finite("value"))
    )
    partial_sketches = unpivoted.groupBy(*group_cols, "merger").agg(
        F.expr(f"kll_sketch_agg_double(value, {_QUANTILE_SKETCH_SIZE})").alias("sketch")
    )
    merged_sketches = partial_sketches.groupBy(*group_cols).agg(
        F.expr(f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})").alias("sketch")
    )
    estimates = (
        F.struct(
            F.lit(level).alias("percent_level"),
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(level / 100)).alias(
                "estimate"
            ),
        )
        for level in levels
    )
    return merged_sketches.select(*group_cols, F.inline(F.array(*estimates)))


def estimate_frequent_values(history: DataFrame, support: float = 0.01) -> DataFrame:
    """Find addresses, squawks, countries and callsign prefixes in at least ``support`` of the rows.

    The sketch error is below ``support / 8`` and the reporting threshold is ``0.75 * support``, so
    every value that reaches ``support`` is returned and none below ``support / 2`` is.
    """
    value_cols = ["icao24", "squawk", "origin_country", "callsign_prefix"]
    prefix = F.substring(normal_callsign(), 1, PREFIX_LENGTH)
    unpivoted = (
        history.withColumns({"callsign_prefix": prefix, "merger": _merge_bucket()})
        .unpivot("merger", value_cols, "field_name", "value")
        .filter(F.col("value") != "")
    )
    max_items_tracked = int(30 / support)
    k = int(2 / support)
    partial_sketches = unpivoted.groupBy("field_name", "merger").agg(
        F.count("*").alias("total_rows"),
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("field_name").agg(
        F.sum("total_rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))
    return (
        merged_sketches.select(
            "field_name", "total_rows", top_k.alias("field_value", "rows_estimate")
        )
        .filter(F.col("rows_estimate") >= 0.75 * support * F.col("total_rows"))
        .select("field_name", "field_value", "total_rows", "rows_estimate")
    )


def _merge_bucket() -> Column:
    """Assign each row to a first-stage merge bucket based on its Spark partition ID."""
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_MERGE_BUCKETS))


@query
def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and altitude percentiles per flight phase."""
    return estimate_quantiles(read_history(spark, data_dir))


@query
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent addresses, callsign prefixes, squawks and countries."""
    return estimate_frequent_values(read_history(spark, data_dir))
