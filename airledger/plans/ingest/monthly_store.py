"""A history archive with declared monthly partitions and a default partition for other dates."""

import logging
import uuid
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.operators.constraints import check_same_counts
from airledger.registry import query
from airledger.schema import BRONZE_SCHEMA, to_ddl
from airledger.sources.folders import Folder, materialize, new_scratch_path
from airledger.sources.partitions import Month, creation_statements, rollover_statements
from airledger.sources.tables import read_history

log = logging.getLogger(__name__)

DECLARED_MONTHS = tuple(date(2026, month, 1) for month in range(6, 12))
DEFAULT_PARTITION = "states_default"

_PARTITIONED_SCHEMA = {
    **BRONZE_SCHEMA,
    "partition_name": "string",
    "generation": "string",
}


class MonthlyPartitionStore:
    """Bronze rows, partitioned by stored ``poll_date`` into ``partition_name=<name>/generation=<id>``.

    Partition metadata is stored in ``_declared``; ``months`` is only used to initialise a new store.
    Each declaration creates a generation containing the added months and a new default partition, so
    a rollover never modifies published files and commits with a single rename. Each declaration also
    includes the SQL that creates the same partitions in the database table ``table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        months: Iterable[date] = DECLARED_MONTHS,
        table: str = "bronze.states",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.table = table
        if not self._generations():
            self._declare(self._new_generation(), set(map(Month.of, months)))

    def months(self) -> dict[Month, str]:
        """Map each declared month to the generation that added it."""
        return {
            Month(*map(int, suffix.split("_"))): generation
            for generation in self._generations()
            for suffix in self._declaration(generation).values_of("month")
        }

    def statements_path(self) -> str:
        """The folder with the current ``create_table.sql`` and the last ``roll_over.sql``."""
        return self._declaration(self._generations()[-1]).path

    def append(self, history: DataFrame) -> int:
        """Append the rows and return the number written to the default partition."""
        default_row_count = self._file(history, self._partitions())
        if default_row_count:
            log.warning(
                "%d rows lie outside the declared months, in %s",
                default_row_count,
                DEFAULT_PARTITION,
            )
        return default_row_count

    def roll_over(self) -> DataFrame:
        """Move rows from the default partition into newly declared monthly partitions.

        Also declares the month after the latest month with data. Returns each partition's date
        range, whether it was ``added``, and its row counts before and after.
        """
        counts = (
            self._read(self._partitions())
            .groupBy("partition_name", "poll_date")
            .count()
        )
        counts_before = materialize(counts, "partition-counts")
        month_starts = counts_before.agg(
            F.collect_set(F.trunc("poll_date", "month"))
        ).first()[0]
        data_months = sorted(map(Month.of, month_starts))
        new_months = {
            *data_months,
            *(month.following for month in data_months[-1:]),
        } - self.months().keys()
        if new_months:
            generation = self._new_generation()
            new_partitions = {
                _partition_name(month): generation for month in new_months
            }
            self._file(
                self._read({DEFAULT_PARTITION: self._partitions()[DEFAULT_PARTITION]}),
                new_partitions,
            )
            default_counts = counts_before.filter(
                F.col("partition_name") == DEFAULT_PARTITION
            )
            check_same_counts(default_counts, self._read(new_partitions), "poll_date")
            self._declare(generation, new_months)
            log.info(
                "%d months added; see %s for a database",
                len(new_months),
                self.statements_path(),
            )
        return self._report(counts_before, new_months)

    def read_dates(self, start: date, end: date) -> DataFrame:
        """Read rows dated ``start`` to ``end`` inclusive, pruning partitions outside that range."""
        month_indices = range(
            start.year * 12 + start.month - 1, end.year * 12 + end.month
        )
        names = {
            _partition_name(Month(index // 12, index % 12 + 1))
            for index in month_indices
        }
        partitions = self._partitions()
        names_to_read = {
            name if name in partitions else DEFAULT_PARTITION for name in names
        }
        df = self._read({name: partitions[name] for name in names_to_read})
        return df.filter(F.col("poll_date").between(start, end)).select(*BRONZE_SCHEMA)

    def contents(self) -> DataFrame:
        """Return one summary row per partition, including the default and empty partitions."""
        partitions = self._partitions()
        poll_counts = (
            self._read(partitions)
            .groupBy("partition_name", "poll_time", "poll_date")
            .count()
        )
        names = F.explode(F.lit(list(partitions))).alias("partition_name")
        zero_counts = self.spark.range(1, numPartitions=1).select(
            names, F.lit(0).alias("count")
        )
        return (
            poll_counts.unionByName(zero_counts, allowMissingColumns=True)
            .groupBy("partition_name")
            .agg(
                F.sum("count").alias("row_count"),
                F.count_distinct("poll_time").alias("polls"),
                F.min("poll_date").alias("first_date"),
                F.max("poll_date").alias("last_date"),
            )
        )

    def _report(
        self, counts_before: DataFrame, new_months: Collection[Month]
    ) -> DataFrame:
        name = F.col("partition_name")
        year, month = (
            F.split_part(name, F.lit("_"), F.lit(n)).try_cast("int") for n in (2, 3)
        )
        from_date = F.make_date(year, month, F.lit(1))
        totals_before = counts_before.groupBy(name).agg(
            F.sum("count").alias("rows_before")
        )
        return (
            self.contents()
            .join(totals_before, "partition_name", "left")
            .select(
                name,
                from_date.alias("from_date"),
                F.add_months(from_date, 1).alias("to_date"),
                name.isin(*map(_partition_name, new_months)).alias("added"),
                F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                F.col("row_count").alias("rows_after"),
            )
        )

    def _file(self, history: DataFrame, partitions: dict[str, str]) -> int:
        """Write rows to ``partitions`` and return the number routed to the default partition."""
        monthly_name = F.format_string(
            "states_%04d_%02d", F.year("poll_date"), F.month("poll_date")
        )
        name = (
            F.when(monthly_name.isin(*partitions), monthly_name)
            .otherwise(DEFAULT_PARTITION)
            .alias("partition_name")
        )
        routed = history.select(*BRONZE_SCHEMA, name).withColumn(
            "generation", _lookup_generation(partitions)
        )
        observation = Observation()
        default_row_count = F.count_if(F.col("partition_name") == DEFAULT_PARTITION)
        writer = routed.observe(observation, default_row_count.alias("strays")).write
        writer.parquet(self.folder.path, "append", ["partition_name", "generation"])
        return observation.get["strays"]

    def _read(self, partitions: dict[str, str]) -> DataFrame:
        df = self.spark.read.schema(to_ddl(_PARTITIONED_SCHEMA)).parquet(
            self.folder.path
        )
        return df.filter(F.col("generation") == _lookup_generation(partitions))

    def _partitions(self) -> dict[str, str]:
        """Map each partition name to its generation."""
        months = {
            _partition_name(month): generation
            for month, generation in self.months().items()
        }
        return {**months, DEFAULT_PARTITION: self._generations()[-1]}

    def _generations(self) -> list[str]:
        return (self.folder / "_declared").values_of("generation")

    def _declaration(self, generation: str) -> Folder:
        return self.folder / "_declared" / f"generation={generation}"

    def _new_generation(self) -> str:
        """Return a new generation id. Its random suffix isolates retries from a failed rollover's files."""
        return f"{len(self._generations()):06d}-{uuid.uuid4().hex}"

    def _declare(self, generation: str, new_months: Collection[Month]) -> None:
        scripts = {
            "create_table.sql": creation_statements(
                self.table, [*self.months(), *new_months]
            ),
            "roll_over.sql": rollover_statements(
                self.table, new_months if self._generations() else ()
            ),
        }
        with self.folder.staging() as staging_dir:
            for month in new_months:
                (staging_dir / f"month={month.suffix}").create()
            for filename, statements in scripts.items():
                lines = (
                    f"{statement};\n" for statement in ("BEGIN", *statements, "COMMIT")
                )
                staging_dir.write_text(filename, "".join(lines))
            staging_dir.move_to(self._declaration(generation))


def _partition_name(month: Month) -> str:
    return f"states_{month.suffix}"


def _lookup_generation(partitions: dict[str, str]) -> Column:
    generation_map = F.create_map(
        *(F.lit(item) for pair in partitions.items() for item in pair)
    )
    return generation_map.cast("map<string,string>")[F.col("partition_name")]


def _build_archive_store(spark: SparkSession, data_dir: str) -> MonthlyPartitionStore:
    store = MonthlyPartitionStore(spark, new_scratch_path(spark, "monthly"))
    store.append(read_history(spark, data_dir))
    return store


@query
def bronze_monthly_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history by month and summarise each partition."""
    return _build_archive_store(spark, data_dir).contents()


@query
def bronze_month_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history, declare missing months and the next month, and drain the default partition."""
    return _build_archive_store(spark, data_dir).roll_over()
