"""Flat token files: contiguous token ids with a separator after each document and no index.

Counting tokens per document does not require a sequential read. Each block is scanned for
separators independently. A prefix scan over one summary row per block then gives the number of
documents before each block and the start offset of its first document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, to_arrays, to_lists
from airledger.llm.scratch import get_shuffle_partitions, materialise

_SCANNED_BLOCK_SCHEMA = "file string, length bigint, offset bigint, n_ends bigint, last_end bigint, ends array<bigint>"


def get_token_dtype(max_id: int) -> np.dtype:
    """Return the little-endian unsigned dtype (16 or 32 bits) for ids up to ``max_id``."""
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def cast_token_ids(ids: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast token ids to ``dtype``, raising ValueError if any is null or out of range."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= np.iinfo(dtype).max:
        raise ValueError(f"an id is null or does not fit into {dtype}")
    return ids.astype(dtype)


def write_token_files(
    encoded: DataFrame, path: str, separator: int, dtype: np.dtype
) -> None:
    """Write each partition's ``ids``, in order, to one file in the new directory ``path``.

    A null ``ids`` array produces an empty document. Spark's text writer copies bytes unchanged, so
    using the separator as its line ending reuses its commit protocol and file system support.
    """

    @F.arrow_udf("binary")
    def serialise_ids(ids: pa.Array) -> pa.Array:
        documents = (cast_token_ids(row, dtype).tobytes() for row in to_arrays(ids))
        return pa.array(documents, pa.binary())

    line_sep = cast_token_ids(np.array([separator]), dtype).tobytes().decode("latin-1")
    writer = encoded.select(serialise_ids("ids").cast("string")).write
    writer.option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep=line_sep
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: np.dtype,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return ``file``, ``ordinal`` and ``n_tokens`` for each document in the files at ``path``.

    ``start`` is the document's token offset in the file. Separators count towards ``start`` but not
    ``n_tokens``, and consecutive separators delimit an empty document. Tokens after the last
    separator form a document with ``terminated`` set to false. Empty files produce no rows, and a
    file truncated mid-id raises an error. Blocks are read by byte range from any file system that
    PyArrow supports.
    """
    dtype = np.dtype(dtype)
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    offsets = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(block_tokens * dtype.itemsize)
    )
    blocks = files.select(
        F.col("_metadata.file_path").alias("file"),
        "length",
        F.explode(offsets).alias("offset"),
    )
    scan = partial(
        _find_separators, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    blocks = blocks.repartition(get_shuffle_partitions(spark), "file", "offset")
    scanned_blocks = materialise(
        blocks.mapInArrow(scan, _SCANNED_BLOCK_SCHEMA), "separators"
    )

    file_window = Window.partitionBy("file").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_stats = scanned_blocks.select(
        "file",
        "offset",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    joined_blocks = scanned_blocks.join(prefix_stats, ["file", "offset"])
    previous_ends = F.slice(F.concat(F.array("end_before"), "ends"), 1, F.size("ends"))
    bounds = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    documents = joined_blocks.select(
        "file", "length", "documents_before", F.posexplode(bounds)
    )
    start = F.col("col.previous") + 1
    end = F.col("col.end")
    return documents.select(
        "file",
        (F.col("documents_before") + F.col("pos")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end * dtype.itemsize < F.col("length")).alias("terminated"),
    )


def _find_separators(
    batches: Batches, separator: int, dtype: np.dtype, block_tokens: int
) -> Batches:
    """Yield each block's document ends as token offsets in the file, skipping blocks with none."""
    for batch in batches:
        for row_idx, (file, length, offset) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            if length % dtype.itemsize:
                raise ValueError(f"{file} does not hold a whole number of {dtype} ids")
            file_system, path = pyarrow.fs.FileSystem.from_uri(file)
            with file_system.open_input_file(path) as source:
                num_bytes = min(block_tokens * dtype.itemsize, length - offset)
                ids = np.frombuffer(source.read_at(num_bytes, offset), dtype)
            ends = np.flatnonzero(ids == separator)
            if offset + num_bytes == length and ids[-1] != separator:
                ends = np.append(ends, len(ids))
            if len(ends):
                ends += offset // dtype.itemsize
                block = batch[row_idx : row_idx + 1].to_pydict()
                summary = {"n_ends": [len(ends)], "last_end": ends[-1:]}
                yield pa.record_batch(
                    {**block, **summary, "ends": to_lists([ends], np.int64)}
                )
