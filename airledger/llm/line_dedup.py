"""Line-level deduplication of boilerplate shared by many documents (menus, banners, footers).

Duplicates are detected without shuffling any text. Line hashes are range-partitioned and sorted by
hash, document and position, so a line's occurrences are contiguous and in order, and a very common
line is spread across many tasks. A single streaming pass flags duplicates in each run of equal
hashes. The result is one compressed bitmap per document.
"""

import itertools
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from xxhash import xxh3_128_digest

from airledger.llm.batches import Batches, to_arrays
from airledger.llm.documents import (
    select_id_and_text,
    document_join_condition,
    text_hash,
)
from airledger.llm.scratch import Store, materialise, working_tables

_LINE_KEY = ("doc_id", "text_hash", "position")
_OCCURRENCE_SCHEMA = "line_hash binary, doc_id bigint, text_hash bigint, position int"

# Raw deflate with the smallest window: a header would be larger than most bitmaps.
_DEFLATE_WINDOW = -9


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and a ``keep`` bitmap of retained lines per document.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared
    after stripping ASCII whitespace and lowercasing A to Z. A line that appears in at least
    ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first occurrence in
    the document with the smallest id is kept. Blank lines are always kept.

    Rows with the same ``doc_id``, including null, count as one document towards the threshold. The
    result has one row per distinct ``doc_id`` and ``text_hash``. Use ``decode_bitmap`` to read
    ``keep``.
    """
    texts = select_id_and_text(docs)
    texts = texts.withColumn("text_hash", text_hash(texts))
    sort_keys = ("line_hash", *_LINE_KEY)
    occurrences = texts.mapInArrow(_hash_lines, _OCCURRENCE_SCHEMA)
    occurrences = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    flag_lines = partial(
        _flag_duplicate_lines, min_documents=min_documents, keep_first=keep_first
    )

    with working_tables(docs.sparkSession, "lines") as store:
        flagged = store(
            occurrences.mapInArrow(flag_lines, f"{_OCCURRENCE_SCHEMA}, is_cut boolean")
        )
        cross_batch_duplicates = _find_cross_batch_duplicates(
            flagged.filter("is_cut"), min_documents, keep_first, store
        )
        duplicates = (
            flagged.filter("NOT is_cut")
            .select(*_LINE_KEY)
            .union(cross_batch_duplicates)
        )
        line_counts = texts.select(
            "doc_id", "text_hash", F.size(F.split("text", "\n")).alias("n_lines")
        )
        per_document = (
            line_counts.unionByName(duplicates, allowMissingColumns=True)
            .groupBy("doc_id", "text_hash")
            .agg(
                F.max("n_lines").alias("n_lines"),
                F.collect_set("position").alias("dropped"),
            )
        )
        bitmaps = per_document.select(
            "doc_id",
            "text_hash",
            F.col("n_lines").cast("bigint"),
            F.size("dropped").cast("bigint").alias("n_dropped"),
            _encode_bitmaps("n_lines", "dropped").alias("keep"),
        )
        return materialise(bitmaps, "bitmaps")


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a compressed bitmap into a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(bitmap, _DEFLATE_WINDOW), np.uint8)
    return np.unpackbits(packed, count=n_lines).astype(bool)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a ``document`` struct, with ``n_lines``, ``n_dropped`` and ``kept``.

    ``kept`` holds the retained lines joined by line feeds, or null if the text is null.
    """
    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    filter_lines = _kept_lines.asNondeterministic()
    filtered_text = filter_lines(
        F.when(bitmaps["n_dropped"] > 0, docs["text"]), bitmaps["keep"]
    )
    return docs.join(bitmaps, document_join_condition(docs, bitmaps)).select(
        F.struct(docs["*"]).alias("document"),
        bitmaps["n_lines"],
        bitmaps["n_dropped"],
        F.coalesce(filtered_text, docs["text"]).alias("kept"),
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``, preserving all columns.

    Documents left with only whitespace are dropped. Documents that were already blank are kept.
    """
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first)
    )
    should_keep = (F.col("n_dropped") == 0) | F.col("kept").rlike(r"\S")
    cleaned = F.col("document").withField("text", F.col("kept"))
    return (
        deduplicated.filter(should_keep)
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def _hash_lines(batches: Batches) -> Batches:
    for batch in batches:
        hashes, row_indices, positions = [], [], []
        for row_index, text in enumerate(batch["text"].cast(pa.binary())):
            for position, line in enumerate(text.as_py().lower().split(b"\n")):
                if key := line.strip():
                    hashes.append(xxh3_128_digest(key))
                    row_indices.append(row_index)
                    positions.append(position)
        occurrences = batch.select(["doc_id", "text_hash"]).take(
            pa.array(row_indices, pa.int32())
        )
        occurrences = occurrences.add_column(
            0, "line_hash", pa.array(hashes, pa.binary())
        )
        yield occurrences.append_column("position", pa.array(positions, pa.int32()))


def _flag_duplicate_lines(
    batches: Batches, min_documents: int, keep_first: bool
) -> Batches:
    """Filter sorted occurrences to those to drop and those whose run may span a batch boundary."""
    for batch in batches:
        is_new_line = _change_mask(batch["line_hash"])
        is_new_doc = is_new_line | _change_mask(batch["doc_id"])
        is_new_key = (
            is_new_doc
            | _change_mask(batch["text_hash"])
            | _change_mask(batch["position"])
        )
        run_ids = np.cumsum(is_new_line) - 1
        key_ids = np.cumsum(is_new_key)

        drop_mask = np.bincount(run_ids[is_new_doc])[run_ids] >= min_documents
        if keep_first:
            drop_mask &= key_ids != key_ids[is_new_line][run_ids]
        is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
        yield batch.append_column("is_cut", pa.array(is_boundary)).filter(
            drop_mask | is_boundary
        )


def _change_mask(column: pa.Array) -> np.ndarray:
    """Return a boolean mask that is true where a value differs from the previous one."""
    codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0


def _find_cross_batch_duplicates(
    occurrences: DataFrame, min_documents: int, keep_first: bool, store: Store
) -> DataFrame:
    """Find the line keys to drop in runs that touch a batch boundary, using partial aggregation."""
    line_key = F.struct(*_LINE_KEY)
    runs = occurrences.groupBy("line_hash").agg(
        F.count_distinct(F.struct("doc_id")).alias("documents"),
        F.min(line_key).alias("first"),
    )
    duplicates = occurrences.join(
        store(runs.filter(F.col("documents") >= min_documents)), "line_hash"
    )
    return (
        duplicates.filter(line_key != F.col("first")) if keep_first else duplicates
    ).select(*_LINE_KEY)


@F.arrow_udf(BinaryType())
def _encode_bitmaps(n_lines: pa.Array, drop_positions: pa.Array) -> pa.Array:
    def encode(size: int, positions: np.ndarray) -> bytes:
        keep_mask = np.ones(size, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask), wbits=_DEFLATE_WINDOW)

    return pa.array(
        map(encode, n_lines.to_pylist(), to_arrays(drop_positions)), pa.binary()
    )


@F.arrow_udf(StringType())
def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_lines(text: pa.BinaryScalar, bitmap: pa.BinaryScalar) -> bytes | None:
        if not text.is_valid:
            return None
        lines = text.as_py().split(b"\n")
        return b"\n".join(
            itertools.compress(lines, decode_bitmap(bitmap.as_py(), len(lines)))
        )

    return pa.array(
        map(filter_lines, texts.cast(pa.binary()), bitmaps), pa.binary()
    ).view(pa.string())
