"""Access to the tables in a data directory. Each is a file or folder named ``<name>.parquet``.

The consumers write the history to the same path that the batch jobs read, so one directory serves
the whole pipeline.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from airledger.schema import (
    BRONZE_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    QUARANTINE_SCHEMA,
    REJECTED_RESPONSE_SCHEMA,
    Schema,
    to_ddl,
)
from airledger.sources.folders import Folder
from airledger.sources.polled import PollIndexedTable
from airledger.sources.stores import AppendTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def marts_path(data_dir: str) -> str:
    """Return the path of the marts directory."""
    return f"{str(data_dir).rstrip('/')}/marts"


def history_table(
    spark: SparkSession, data_dir: str, schema: Schema = BRONZE_SCHEMA
) -> PollIndexedTable:
    """Return the bronze history table, partitioned by ``poll_date``, to append or read by poll."""
    return PollIndexedTable(spark, table_path(data_dir, "bronze_states"), schema)


def quarantine_table(spark: SparkSession, data_dir: str) -> AppendTable:
    """Return the table of invalid messages, partitioned by arrival date."""
    return AppendTable(
        spark, table_path(data_dir, "quarantine"), QUARANTINE_SCHEMA, "arrival_date"
    )


def rejected_responses_table(spark: SparkSession, data_dir: str) -> AppendTable:
    """Return the table of failed and unparseable responses, partitioned by fetch date."""
    return AppendTable(
        spark, table_path(data_dir, "set_aside"), REJECTED_RESPONSE_SCHEMA, "fetch_date"
    )


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in the data directory."""
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_TABLE_SCHEMAS[name]
    df = spark.read.schema(to_ddl(schema)).parquet(table_path(data_dir, name))
    # Partition discovery adds undeclared partition columns and moves declared ones to the end.
    return df if df.columns == list(schema) else df.select(*schema)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze history: all ingested state vectors, including duplicates."""
    return read_table(spark, data_dir, "bronze_states")


def read_recent_history(
    spark: SparkSession,
    data_dir: str,
    lookback_seconds: int = 0,
    end: int | None = None,
) -> tuple[int | None, DataFrame]:
    """Return ``end`` (default: latest poll time) and the rows in the lookback window up to it."""
    history = history_table(spark, data_dir)
    end = history.newest_poll() if end is None else end
    return end, history.read_up_to(end, lookback_seconds)


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a growing Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(to_ddl(schema))
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    source = Folder(spark, path)
    if not source.is_file():
        return reader.parquet(path)
    # The file source rejects a single-file path, so use a glob that matches only that file.
    return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", path))
