"""Intermediate tables on shared storage that let a job recover from executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airledger.session import temporary_settings
from airledger.sources.folders import Folder, new_scratch_path

Store = Callable[[DataFrame], DataFrame]

# Disable dictionary encoding for high-cardinality columns.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

# Keep Arrow batches small, since a Python worker holds several copies of the current batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}
_MAX_BUCKETS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user should size to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_and_reload(
    rows: DataFrame, path: str, narrow: bool = False, **options: str
) -> DataFrame:
    """Write Parquet to a new directory, in small row groups for parallel reads, and reload it.

    Set ``narrow`` if the plan sends only small rows to Python. Spark can then skip checking the
    Arrow batch size after every row, which costs as much as sending a small row.
    """
    with temporary_settings(
        rows.sparkSession, _WRITE_CONF | (_UNLIMITED_BATCH_BYTES_CONF if narrow else {})
    ):
        rows.write.options(**_FILE_OPTIONS, **options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, label: str, narrow: bool = False) -> DataFrame:
    """Write rows that the caller's result depends on to a scratch table and reload them."""
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, label), narrow)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materialises DataFrames as temporary tables, deleted on exit."""
    with Folder(spark, new_scratch_path(spark, label)).staging() as staging_dir:
        yield lambda rows: write_and_reload(rows, (staging_dir / uuid.uuid4().hex).path)


def materialise_bucketed(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``materialise``, but bucket by ``key`` so grouping or joining on it avoids a shuffle."""
    spark = rows.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(min(get_shuffle_partitions(spark), _MAX_BUCKETS), key)
    writer = writer.options(**_FILE_OPTIONS, **NO_DICTIONARY_OPTIONS)
    with temporary_settings(spark, _WRITE_CONF):
        writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, label))
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog entry. The files and resolved plan stay valid after the drop.
        spark.sql(f"DROP TABLE {table_name}")
