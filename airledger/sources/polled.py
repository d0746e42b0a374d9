"""An append-only table with a poll-time index for partition pruning."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_literal
from airledger.schema import to_ddl
from airledger.sources.folders import Folder
from airledger.sources.stores import AppendTable


class PollRange(NamedTuple):
    """The minimum and maximum poll time that one load wrote to one date partition."""

    first: int
    last: int
    day: str
    load: str

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


class PollIndexedTable(AppendTable):
    """A table that indexes each new partition's :class:`PollRange` as an entry name in ``_spans``.

    Partitions are pruned by ``poll_time`` alone, so a row is found regardless of its date or how
    late it arrived. A table created by another writer has no index and is read as plain Parquet,
    where footer statistics still let a scan skip rows from other polls.
    """

    def spans(self) -> list[PollRange] | None:
        """Return the indexed poll ranges, or None if the table has no index."""
        if self.folder.is_file() or not self._notes.exists():
            return None
        parts = (name.split("_", 3) for name in self._notes.values_of("span"))
        return [
            PollRange(int(first), int(last), day, load)
            for first, last, day, load in parts
        ]

    def is_published(self, poll_range: PollRange) -> bool:
        """Return whether the partition exists. A failed load can leave an orphaned index entry."""
        return (self.folder / self._subfolder(poll_range)).exists()

    def newest_poll(self) -> int | None:
        """Return the maximum ``poll_time``, or None if the table is empty."""
        if (poll_ranges := self.spans()) is None:
            return self._newest_poll_without_notes()
        newest_first = sorted(poll_ranges, key=lambda r: -r.last)
        return next((r.last for r in newest_first if self.is_published(r)), None)

    def read_spans(self, poll_ranges: Iterable[PollRange]) -> DataFrame:
        """Read all rows from the published partitions of the given poll ranges."""
        partition_dirs = {
            self._subfolder(r) for r in poll_ranges if self.is_published(r)
        }
        return self._scan(sorted(partition_dirs), {"load": "string"}).select(
            *self.layout
        )

    def read_around(self, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Read rows in the inclusive poll-time ranges. Rows between ranges may also be returned."""
        starts = sorted(start for start, _ in ranges)
        running_max_ends = list(accumulate((end for _, end in sorted(ranges)), max))

        def overlaps_any_range(poll_range: PollRange) -> bool:
            idx = bisect_right(starts, poll_range.last)
            return idx > 0 and running_max_ends[idx - 1] >= poll_range.first

        if (poll_ranges := self.spans()) is None:
            df = self.spark.read.schema(to_ddl(self.layout)).parquet(self.folder.path)
        else:
            df = self.read_spans(filter(overlaps_any_range, poll_ranges))
        bounds = map(
            epoch_literal,
            (min(starts, default=None), max(running_max_ends, default=None)),
        )
        return df.filter(F.col("poll_time").between(*bounds)).select(*self.layout)

    def read_up_to(self, end_time: int | None, lookback_seconds: int = 0) -> DataFrame:
        """Read polls at ``end_time`` or up to ``lookback_seconds`` earlier; None yields no rows."""
        return self.read_around(
            [] if end_time is None else [(end_time - lookback_seconds, end_time)]
        )

    @property
    def _notes(self) -> Folder:
        return self.folder / "_spans"

    def _newest_poll_without_notes(self) -> int | None:
        """Find the maximum ``poll_time`` of an unindexed table.

        The last file or directory gives a lower bound, which lets the full scan skip most data
        using Parquet footer statistics.
        """

        def get_max_poll_time(
            folder: Folder, lower_bound: int | None = None
        ) -> int | None:
            polls = self.spark.read.schema("poll_time bigint").parquet(folder.path)
            if lower_bound is not None:
                polls = polls.filter(F.col("poll_time") >= lower_bound)
            return polls.agg(F.max("poll_time")).first()[0]

        entries = [] if self.folder.is_file() else self.folder.entries()
        return get_max_poll_time(
            self.folder,
            get_max_poll_time(self.folder / entries[-1]) if entries else None,
        )

    def _subfolder(self, poll_range: PollRange) -> str:
        return f"{self.date_column}={poll_range.day}/load={poll_range.load}"

    def _publish(
        self, staging_dir: Folder, partitions: Sequence[str], load_name: str
    ) -> None:
        """Write index entries before publishing, so no partition is ever missing from the index."""
        if partitions and (self._notes.exists() or not self.folder.entries()):
            reader = self.spark.read.schema(
                f"poll_time bigint, {self.date_column} string"
            )
            by_day = reader.parquet(staging_dir.path).groupBy(self.date_column)
            for day, first, last in by_day.agg(
                F.min("poll_time"), F.max("poll_time")
            ).collect():
                if f"{self.date_column}={day}" in partitions:
                    (
                        self._notes
                        / f"span={PollRange(first, last, day, load_name).name}"
                    ).create()
        super()._publish(staging_dir, partitions, load_name)
