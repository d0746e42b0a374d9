"""History marts: each live mart backfilled for every poll and partitioned by UTC day."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import DAY, date_to_epoch, utc_day
from airledger.operators.sightings import sightings
from airledger.plans.marts import live, measures
from airledger.registry import query
from airledger.sources.folders import new_scratch_path
from airledger.sources.stores import DailyOverwriteTable
from airledger.sources.tables import read_history, read_table


@dataclass(frozen=True)
class HistoryMart:
    """A history mart, defined by its input columns (``reads``) and a transform over sightings."""

    name: str
    reads: tuple[str, ...]
    compute: Callable[[DataFrame], DataFrame]

    def backfill(
        self, history: DataFrame, marts_path: str, days: Collection[date] = ()
    ) -> DataFrame:
        """Recompute and overwrite only the given UTC days (default all) and return the stored mart.

        Rows are filtered on ``poll_time`` because the stored ``poll_date`` may not be the UTC day.
        """
        if days:
            start_time = date_to_epoch(min(days))
            end_time = date_to_epoch(max(days)) + DAY - 1
            history = history.filter(
                F.col("poll_time").between(start_time, end_time) & utc_day().isin(*days)
            )
        mart_rows, table = self._rows_and_table(history, marts_path)
        table.replace_days(mart_rows, days)
        return table.read()

    def read(self, history: DataFrame, marts_path: str) -> DataFrame:
        """Read the stored mart. ``history`` only determines the schema and is not scanned."""
        return self._rows_and_table(history, marts_path)[1].read()

    def _rows_and_table(
        self, history: DataFrame, marts_path: str
    ) -> tuple[DataFrame, DailyOverwriteTable]:
        mart_rows = self.compute(sightings(history, *self.reads)).withColumn(
            "utc_day", utc_day()
        )
        path = f"{marts_path}/{self.name}"
        return mart_rows, DailyOverwriteTable(
            history.sparkSession, path, dict(mart_rows.dtypes), "utc_day"
        )


def history_of(mart: live.LiveMart) -> HistoryMart:
    """Build the history mart for a live mart. The summary and phase marts get extra columns."""
    compute_overrides = {
        "summary": measures.count_by_ground_state,
        "flight_phases": _compute_phase_shares,
    }
    return HistoryMart(
        f"{mart.name}_history",
        mart.reads,
        compute_overrides.get(mart.name, mart.compute),
    )


def _compute_phase_shares(snapshots: DataFrame) -> DataFrame:
    total_airborne = F.sum("flight_count").over(Window.partitionBy("poll_time"))
    phase_counts = measures.count_by_phase(snapshots)
    return phase_counts.withColumn(
        "flight_share", F.col("flight_count") / total_airborne
    )


def _backfill_mart(
    mart: live.LiveMart, spark: SparkSession, data_dir: str
) -> DataFrame:
    backfilled = history_of(mart).backfill(
        read_history(spark, data_dir), new_scratch_path(spark, "marts")
    )
    return backfilled.drop("utc_day")


@query
def history_flights_in_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per poll by ground state: airborne, on the ground or unknown."""
    return _backfill_mart(live.summary_mart(), spark, data_dir)


@query
def history_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of flights in each phase per poll."""
    return _backfill_mart(live.phase_mart(), spark, data_dir)


@query
def history_fleet_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per poll and carrier."""
    mart = live.carrier_mart(read_table(spark, data_dir, "carrier_prefixes"))
    return _backfill_mart(mart, spark, data_dir)


@query
def history_flights_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per poll and census region."""
    mart = live.region_mart(read_table(spark, data_dir, "region_boxes"))
    return _backfill_mart(mart, spark, data_dir)


@query
def history_fastest_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest aircraft per poll."""
    return _backfill_mart(live.speed_mart(), spark, data_dir)
