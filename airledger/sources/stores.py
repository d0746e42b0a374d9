"""Parquet table types that the jobs write to.

Every write is staged in a hidden folder and committed by a rename, so readers never see a partial
write and a failed job leaves the table unchanged. Committed files are never modified or deleted.
Each table has one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import ConfigurationError
from airledger.schema import Schema, to_ddl
from airledger.sources.folders import Folder


class _ParquetTable:
    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = schema

    def _scan(self, subfolders: Iterable[str], extra_columns: Schema) -> DataFrame:
        """Read the given subfolders, appending ``extra_columns`` to the table schema."""
        schema = {**self.layout, **extra_columns}
        paths = [(self.folder / name).path for name in subfolders]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def _commit(
        self, df: DataFrame, subfolder: str, check: Callable[[], None] | None = None
    ) -> None:
        with self.folder.staging() as staged:
            df.write.parquet(staged.path)
            if check:
                check()
            staged.move_to(self.folder / subfolder)


class SnapshotTable(_ParquetTable):
    """A table that is fully replaced on each write, stored as ``as_of=<epoch>/version=<n>``.

    Reads use the latest version of the highest ``as_of``, so stale data cannot replace newer data.
    """

    def as_of(self) -> int | None:
        """Return the timestamp of the current snapshot, or None if none has been published."""
        current = self._current()
        return current[0] if current else None

    def publish(
        self, df: DataFrame, as_of: int = 0, check: Callable[[], None] | None = None
    ) -> bool:
        """Replace the snapshot unless it is newer than ``as_of``. Return whether it was replaced.

        ``check`` runs after the rows are staged and may raise to abort the commit.
        """
        current = self._current()
        if current and as_of < current[0]:
            return False
        version = current[1] + 1 if current else 1
        self._commit(df.select(*self.layout), f"as_of={as_of}/version={version}", check)
        return True

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is unaffected by versions published later."""
        current = self._current()
        subfolders = ["as_of={}/version={}".format(*current)] if current else []
        return self._scan(subfolders, {}).select(*self.layout)

    def _current(self) -> tuple[int, int] | None:
        for as_of in sorted(map(int, self.folder.values_of("as_of")), reverse=True):
            if versions := (self.folder / f"as_of={as_of}").values_of("version"):
                return as_of, max(map(int, versions))
        return None


class _DatePartitionedTable(_ParquetTable):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        date_column: str = "poll_date",
    ) -> None:
        super().__init__(spark, path, schema)
        self.date_column = date_column

    def _day_folders(self, folder: Folder) -> list[str]:
        return [
            f"{self.date_column}={day}" for day in folder.values_of(self.date_column)
        ]


class AppendTable(_DatePartitionedTable):
    """An append-only table, stored as ``<date column>=<day>/load=<load id>``.

    Appending again with the same load ID writes only the partitions that are still missing,
    so replaying a micro-batch is idempotent.
    """

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the rows under the given load ID."""
        if self.folder.is_file():
            raise ConfigurationError(
                f"{self.folder.path} is a single file and cannot be appended to"
            )
        with self.folder.staging() as staging_dir:
            staged = staging_dir / "rows"
            df.select(*self.layout).write.partitionBy(self.date_column).parquet(
                staged.path
            )
            partitions = self._day_folders(staged)
            missing = [
                name
                for name in partitions
                if not (self.folder / name / f"load={load_id}").exists()
            ]
            self._publish(staged, missing, load_id)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_with_loads().drop("load")

    def loads(self) -> set[str]:
        """Return the IDs of all loads that have added rows."""
        partitions = self._day_folders(self.folder)
        return {
            load_id
            for name in partitions
            for load_id in (self.folder / name).values_of("load")
        }

    def read_with_loads(self) -> DataFrame:
        """Like :meth:`read`, but include each row's load ID in the ``load`` column."""
        partitions = self._day_folders(self.folder)
        return self._scan(partitions, {"load": "string"}).select(*self.layout, "load")

    def _publish(self, staged: Folder, days: Sequence[str], load_id: str) -> None:
        for day in days:
            (staged / day).move_to(self.folder / day / f"load={load_id}")


class DailyOverwriteTable(_DatePartitionedTable):
    """A table that is overwritten per date partition, stored as ``<date column>=<day>/run=<n>``."""

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the date partitions in ``df``, and empty any of ``days`` absent from it."""
        with self.folder.staging() as staged:
            rebalanced_df = df.select(*self.layout).hint("rebalance", self.date_column)
            rebalanced_df.write.partitionBy(self.date_column).parquet(staged.path)
            for day in days:
                (staged / f"{self.date_column}={day}").create()
            for name in self._day_folders(staged):
                (staged / name).move_to(
                    self.folder / name / f"run={self._last_run(name) + 1}"
                )

    def read(self) -> DataFrame:
        """Read the latest run of each date partition."""
        latest_runs = {
            name: self._last_run(name) for name in self._day_folders(self.folder)
        }
        subfolders = [f"{name}/run={run}" for name, run in latest_runs.items() if run]
        return self._scan(subfolders, {}).select(*self.layout)

    def _last_run(self, partition: str) -> int:
        return max(map(int, (self.folder / partition).values_of("run")), default=0)


class UpsertTable(_ParquetTable):
    """A keyed merge-on-read table that a stream updates by writing only changed rows.

    Each load is a numbered revision, and reads take the latest revision of each key. Filters on
    key columns are pushed down to the scan. Every ``compact_every``-th revision is compacted into
    a full snapshot, so a read never opens more than that many revisions.
    """

    compact_every = 64

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        load_id: str,
        existing_df: DataFrame | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Upsert the rows of ``df``. This is a no-op if ``load_id`` was the last load applied.

        ``existing_df`` holds the stored rows that were recomputed. Those missing from ``df`` are
        deleted, and unchanged ones are not rewritten. ``check`` runs after the rows are staged
        and may raise to abort the commit.
        """
        if load_id == self.last_load():
            return
        changes_df = df.select(*self.layout, F.lit(True).alias("present"))
        if existing_df is not None:
            changes_df = self._differences(changes_df, existing_df)
        if len(revisions := self._revisions()) < self.compact_every:
            self._commit(
                changes_df, f"revision={self._next_revision('changes', load_id)}", check
            )
        else:
            revision_df = changes_df.withColumn(
                "revision", F.lit(self._next_revision("changes", load_id))
            )
            self.replace(
                self._last_per_key(self._log(revisions).unionByName(revision_df)),
                load_id,
                check,
            )

    def replace(
        self, df: DataFrame, load_id: str, check: Callable[[], None] | None = None
    ) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        snapshot_df = df.select(*self.layout, F.lit(True).alias("present"))
        self._commit(
            snapshot_df, f"revision={self._next_revision('whole', load_id)}", check
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        revisions = self._revisions()
        if all(name.split("_")[1] == "whole" for name in revisions):
            return self._log(revisions).select(*self.layout)
        return self._last_per_key(self._log(revisions))

    def last_load(self) -> str | None:
        """Return the ID of the last load applied, or None if there is none."""
        revisions = self._revisions()
        return revisions[-1].split("_", 2)[2] if revisions else None

    def _next_revision(self, revision_type: str, load_id: str) -> str:
        numbers = (int(name.partition("_")[0]) for name in self._revisions())
        return f"{max(numbers, default=0) + 1:012d}_{revision_type}_{load_id}"

    def _differences(self, new_df: DataFrame, old_df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in self.layout if name not in self.key))
        is_new = F.col("present")
        paired_df = (
            new_df.union(old_df.select(*self.layout, F.lit(False)))
            .groupBy(*self.key)
            .agg(
                F.max(F.when(is_new, value_struct)).alias("new"),
                F.max(F.when(~is_new, value_struct)).alias("old"),
            )
        )
        changed_df = paired_df.filter(~F.col("new").eqNullSafe(F.col("old")))
        return changed_df.select(
            *self.key, "new.*", F.col("new").isNotNull().alias("present")
        )

    def _revisions(self) -> list[str]:
        """Return the active revisions: the latest full snapshot and all later ones."""
        revisions = self.folder.values_of("revision")
        snapshot_indices = [
            i for i, name in enumerate(revisions) if name.split("_")[1] == "whole"
        ]
        return revisions[max(snapshot_indices, default=0) :]

    def _log(self, revisions: Sequence[str]) -> DataFrame:
        subfolders = [f"revision={revision}" for revision in revisions]
        return self._scan(subfolders, {"present": "boolean", "revision": "string"})

    def _last_per_key(self, changelog_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.layout if name not in self.key]
        latest = F.max(F.struct("revision", "present", *value_columns)).alias("last")
        current_df = changelog_df.groupBy(*self.key).agg(latest).filter("last.present")
        return current_df.select(*self.key, "last.*").select(*self.layout)
