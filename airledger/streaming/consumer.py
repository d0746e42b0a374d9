"""Shared consumer logic for starting, stopping and resuming streaming queries."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.errors import DataQualityError
from airledger.session import temporary_settings
from airledger.sources.topics import StartPosition, Topic

DEFAULT_TRIGGER_INTERVAL = "5 minutes"

_STREAM_SETTINGS = {
    # Outputs change only when new rows arrive, so state eviction can wait for the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # A batch is cached for only a few writes, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_CHECK_INTERVAL_SECONDS = 5

# Only an error can stop a query at an exact batch boundary. await_stream suppresses this one.
_BATCH_LIMIT_MESSAGE = "the stream has stored as many batches as it was asked to"

# Starting a query temporarily changes the session config, so starts are serialized across threads.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """A stream's checkpoint location, start position (used without a checkpoint) and trigger.

    Without a ``trigger_interval`` the stream processes the available data and stops. If ``batches``
    is set, it stops after writing that many micro-batches in total, counted across restarts.
    """

    progress_path: str
    start: StartPosition = "latest"
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL
    batches: int | None = None


@dataclass(frozen=True)
class BatchInfo:
    """Identifies the micro-batch being written."""

    stream_id: str
    number: int

    @property
    def load(self) -> str:
        """A load ID that is stable across replays but differs for a query with a new checkpoint."""
        return f"stream-{self.stream_id}-{self.number}"


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchInfo], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    The checkpoint is committed after the call, so the same batch may be delivered twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if settings.batches is not None and batch_id >= settings.batches:
            raise RuntimeError(_BATCH_LIMIT_MESSAGE)
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchInfo(stream_id, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode)
    if settings.trigger_interval:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _start_lock, temporary_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=settings.progress_path
        )


def await_stream(query: StreamingQuery) -> None:
    """Wait for a query to terminate. Stop it and raise if its watermark drops any rows."""
    terminated = False
    while not terminated:
        try:
            terminated = query.awaitTermination(_CHECK_INTERVAL_SECONDS)
        except StreamingQueryException as exc:
            if _BATCH_LIMIT_MESSAGE not in str(exc):
                raise
            terminated = True
        for progress in query.recentProgress:
            if num_dropped := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                query.stop()
                raise DataQualityError(
                    f"batch {progress.batchId} lost {num_dropped} rows, which reached the topic long after"
                    " their msg_time; rebuild the consumer's tables from the start of the topic"
                )


class Consumer(ABC):
    """A streaming job that reads the topic independently, using its own checkpoint."""

    output_mode = "append"
    has_watermark = False

    @abstractmethod
    def transform(self, records: DataFrame) -> DataFrame:
        """Build the streaming plan over the topic's records."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: BatchInfo) -> None:
        """Write one micro-batch of the plan's output. Implementations must be idempotent."""

    def start(self, topic: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start consuming in the background. Use :func:`await_stream` to monitor the query."""
        records = topic.read_stream(
            settings.start, settings.progress_path, self.has_watermark
        )
        return start_stream(
            self.transform(records), self.store, settings, self.output_mode
        )

    def catch_up(
        self,
        topic: Topic,
        checkpoint_path: str,
        start: StartPosition = "earliest",
        max_batches: int | None = None,
    ) -> None:
        """Consume the available records and stop, or stop once ``max_batches`` are written."""
        await_stream(
            self.start(topic, StreamSettings(checkpoint_path, start, None, max_batches))
        )
