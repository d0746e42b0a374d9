"""Per-aircraft time series operations that avoid loading a full history into one task.

The input has one row per aircraft and poll. Windows are partitioned by aircraft and UTC day, so
partition size is bounded by the number of polls per day, regardless of table size or key skew.
State is carried across day boundaries by a small number of extra rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.clock import DAY, time_bucket_index, add_seconds

# Maximum gap between sightings that count as consecutive; allows for one missed poll.
MAX_STEP_SECONDS = 900

# Maximum coverage gap within a single flight, in seconds.
MAX_FLIGHT_GAP = 1_800

# Identifies a run in the output of ``aggregate_daily_runs``. Grouping by it needs no extra shuffle.
RUN_KEY = ("icao24", "home_day", "run_start")


def aircraft_day_window() -> WindowSpec:
    """Return a window partitioned by aircraft and ``day_no``, ordered by ``poll_time``."""
    return Window.partitionBy("icao24", "day_no").orderBy("poll_time")


def with_previous(
    df: DataFrame, *columns: str, max_gap: int = MAX_STEP_SECONDS, depth: int = 1
) -> DataFrame:
    """Add ``day_no`` and a ``previous`` struct of lagged ``poll_time`` and ``columns`` per aircraft.

    ``previous`` is null if that row is more than ``max_gap`` seconds earlier. A greater ``depth``
    adds ``previous_2`` and so on, each limited to the same ``max_gap`` from the current row.
    Rows shortly before midnight are also replicated into the next day's window partition.
    """
    poll_time = F.col("poll_time")
    poll_day = time_bucket_index(poll_time, DAY)
    window_days = F.explode(
        F.sequence(poll_day, time_bucket_index(add_seconds(poll_time, max_gap), DAY))
    )
    lag_columns = {}
    for offset in range(1, depth + 1):
        lagged_row = F.lag(F.struct("poll_time", *columns), offset).over(
            aircraft_day_window()
        )
        lag_columns["previous" if offset == 1 else f"previous_{offset}"] = lagged_row
    lags_within_gap = {
        name: F.when(poll_time - F.col(name).poll_time <= max_gap, F.col(name))
        for name in lag_columns
    }
    lagged_df = df.withColumn("day_no", window_days).withColumns(lag_columns)
    return lagged_df.filter(F.col("day_no") == poll_day).withColumns(lags_within_gap)


def pair_consecutive_rows(
    df: DataFrame, *columns: str, max_gap: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Return rows that have a ``previous`` row, with the elapsed ``seconds`` between the two."""
    lagged_df = with_previous(df, *columns, max_gap=max_gap).filter(
        F.col("previous").isNotNull()
    )
    return lagged_df.withColumn(
        "seconds", F.col("poll_time") - F.col("previous.poll_time")
    )


def with_run_start(lagged_df: DataFrame, is_run_start: Column) -> DataFrame:
    """Sessionize the output of :func:`with_previous` into runs for :func:`aggregate_daily_runs`.

    A new run begins at each row where ``is_run_start`` is true. ``run_start`` is the poll time of
    the run's first row, or null if the run began on an earlier day.
    """
    run_start = F.max(F.when(is_run_start, F.col("poll_time")))
    return lagged_df.withColumn(
        "run_start", run_start.over(cumulative_window(aircraft_day_window()))
    )


def aggregate_daily_runs(
    runs: DataFrame,
    *aggregates: Column,
    max_gap: int = MAX_STEP_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each run into daily segments. Runs must not contain a gap above ``max_gap``.

    ``by`` lists additional grouping columns. Each segment has ``first_seen``, ``last_seen`` and the
    ``RUN_KEY`` columns for grouping into whole runs. Only segments of runs that may cross midnight
    share a window partition with other days, and they are already aggregated at that point.
    """
    segments = runs.groupBy("icao24", "day_no", "run_start", *by).agg(
        F.min("poll_time").alias("first_seen"),
        F.max("poll_time").alias("last_seen"),
        *aggregates,
    )
    end_time = F.col("last_seen")
    if by:
        end_time = F.max(end_time).over(
            Window.partitionBy("icao24", "day_no", "run_start")
        )
    ends_same_day = time_bucket_index(add_seconds(end_time, max_gap), DAY) == F.col(
        "day_no"
    )
    is_complete = F.col("run_start").isNotNull() & ends_same_day
    cross_day_window = Window.partitionBy("icao24", "home_day").orderBy("first_seen")
    keyed_segments = segments.withColumn(
        "home_day", F.when(is_complete, F.col("day_no"))
    )
    return keyed_segments.withColumn(
        "run_start", F.max("run_start").over(cumulative_window(cross_day_window))
    )


def with_lag_value(
    df: DataFrame, key: Sequence[str], input_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the previous ``input_column`` value per key, with no gap limit.

    Only each day's first and last rows share a window partition with other days.
    """
    day_window = Window.partitionBy(*key, "_day").orderBy("poll_time")
    previous_time = F.lag("poll_time").over(day_window)
    next_time = F.lead("poll_time").over(day_window)
    intraday_df = df.withColumn(
        "_day", time_bucket_index("poll_time", DAY)
    ).withColumns(
        {
            "_before": F.lag(F.struct(input_column)).over(day_window),
            "_inner_day": F.when(
                previous_time.isNotNull() & next_time.isNotNull(), F.col("_day")
            ),
        }
    )
    cross_day_window = Window.partitionBy(*key, "_inner_day").orderBy("poll_time")
    lagged_row = F.coalesce(
        "_before", F.lag(F.struct(input_column)).over(cross_day_window)
    )
    return intraday_df.withColumn(output_column, lagged_row[input_column]).drop(
        "_day", "_inner_day", "_before"
    )


def forward_fill(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with the aircraft's last non-null value, with no gap limit.

    Only each day's last row and rows still null after the intraday fill are windowed across days.
    """
    last_non_null = F.last(column, ignorenulls=True)
    intraday_df = df.withColumn("day_no", time_bucket_index("poll_time", DAY))
    intraday_df = intraday_df.withColumn(
        column, last_non_null.over(cumulative_window(aircraft_day_window()))
    )
    is_intraday_only = (
        F.col(column).isNotNull()
        & F.lead("poll_time").over(aircraft_day_window()).isNotNull()
    )
    intraday_df = intraday_df.withColumn(
        "day_no", F.when(is_intraday_only, F.col("day_no"))
    )
    return intraday_df.withColumn(
        column, last_non_null.over(cumulative_window(aircraft_day_window()))
    ).drop("day_no")


def number_polls(history: DataFrame) -> DataFrame:
    """Return each distinct ``poll_time`` with its zero-based sequence number, ``poll_no``."""
    daily_polls = history.groupBy(
        time_bucket_index("poll_time", DAY).alias("day_no")
    ).agg(F.sort_array(F.collect_set("poll_time")).alias("polls"))
    num_polls = F.size("polls")
    daily_polls = daily_polls.withColumn(
        "earlier",
        F.sum(num_polls).over(cumulative_window(Window.orderBy("day_no"))) - num_polls,
    )
    polls = daily_polls.select(
        "earlier", F.posexplode("polls").alias("place", "poll_time")
    )
    return polls.select(
        "poll_time", (F.col("earlier") + F.col("place")).alias("poll_no")
    )


def count_returning_aircraft(history: DataFrame) -> DataFrame:
    """Count ``aircraft`` by ``poll_time`` and previous sighting time, ``seen_before``.

    ``seen_before`` is null for first sightings. The result supports distinct aircraft counts over
    any range of polls, while its size depends on the number of polls rather than aircraft.
    """
    daily_polls = history.groupBy(
        "icao24", time_bucket_index("poll_time", DAY).alias("day_no")
    ).agg(F.sort_array(F.collect_set("poll_time")).alias("polls"))
    cross_day_window = Window.partitionBy("icao24").orderBy("day_no")
    daily_polls = daily_polls.withColumn(
        "carried", F.lag(F.array_max("polls")).over(cross_day_window)
    )
    previous_polls = F.slice(
        F.concat(F.array("carried"), F.col("polls")), 1, F.size("polls")
    )
    pairs = daily_polls.select(
        F.inline(F.arrays_zip("polls", previous_polls)).alias(
            "poll_time", "seen_before"
        )
    )
    return pairs.groupBy("poll_time", "seen_before").agg(F.count("*").alias("aircraft"))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
