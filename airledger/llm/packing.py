"""Pack documents into fixed-length training sequences without unnecessary splitting.

Implements best-fit-decreasing packing (Ding et al., 2024). Only documents longer than a sequence
are split. Segments are placed longest first, each into the fullest sequence that still has room,
found in logarithmic time with a segment tree over the free capacities. Each task packs its own
partition in pools of a few thousand sequences, so no tokens are shuffled.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from airledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    rebatch,
    returning_memory,
    task_unique_ids,
    to_arrays,
    decode_int_list_column,
)
from airledger.llm.scratch import NO_DICTIONARY_OPTIONS, write_and_reload
from airledger.llm.token_files import cast_token_ids

_MATRIX_SCHEMA = pa.schema(
    {
        "matrix_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.list_(pa.int32())),
        "doc_ids": pa.list_(pa.list_(pa.int64())),
        "doc_offsets": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class SequenceFormat:
    """Matrix format: ``rows`` sequences of ``length`` ids, padded with ``end_of_document``."""

    end_of_document: int
    dtype: np.dtype
    length: int = 2_048
    rows: int = 16


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


def pack(
    encoded: DataFrame, seq_format: SequenceFormat, pool_tokens: int = 8_000_000
) -> DataFrame:
    """Pack tokenised documents (``doc_id``, ``ids``) into matrices, one per output row.

    ``input_ids`` and ``position_ids`` hold ``.npy`` bytes; load them with ``read_matrix``.
    Positions restart at 0 in each segment and in the padding. For each sequence, ``cu_seqlens``
    holds the cumulative segment lengths, from 0 to the start of the padding. ``doc_ids`` and
    ``doc_offsets`` give each segment's source document and its token offset in that document.

    Every input row, including duplicates, is packed in full and followed by one end-of-document
    token. Null or empty ``ids`` produce only that token. A pool's last matrix may have fewer
    sequences. ``ids`` is either an array or the binary output of ``bpe.encode`` with ``as_bytes``.
    """
    documents = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    if is_binary := documents.schema["ids"].dataType == BinaryType():
        documents = documents.withColumn("ids", F.coalesce("ids", F.lit(b"")))

    @returning_memory
    def pack_partition(batches: Batches) -> Batches:
        matrix_ids = task_unique_ids()
        if is_binary:
            batches = decode_int_list_column(batches, "ids")
        for pool in rebatch(batches, "ids", pool_tokens):
            segments = list(_split_into_segments(pool, seq_format))
            bins = best_fit_decreasing(
                [len(segment.ids) for segment in segments], seq_format.length
            )
            sequences = [[segments[index] for index in bin_items] for bin_items in bins]
            for start in range(0, len(sequences), seq_format.rows):
                matrix = _build_matrix_row(
                    sequences[start : start + seq_format.rows], seq_format
                )
                matrix["matrix_id"] = next(matrix_ids)
                yield pa.RecordBatch.from_pylist([matrix], _MATRIX_SCHEMA)

    return documents.mapInArrow(pack_partition, from_arrow_schema(_MATRIX_SCHEMA))


def write_packed(
    encoded: DataFrame, path: str, seq_format: SequenceFormat
) -> DataFrame:
    """Write the output of ``pack`` as Parquet to the new directory ``path`` and read it back."""
    return write_and_reload(pack(encoded, seq_format), path, **NO_DICTIONARY_OPTIONS)


def read_matrix(npy_bytes: bytes) -> np.ndarray:
    """Load an ``input_ids`` or ``position_ids`` value as an array of shape (sequences, length)."""
    return np.load(io.BytesIO(npy_bytes))


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. Sizes must be 1 to ``capacity``."""
    bins, open_bins = [], _CapacityTree(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        free_capacity, bin_items = open_bins.take_tightest(sizes[index]) or (
            capacity,
            [],
        )
        if not bin_items:
            bins.append(bin_items)
        bin_items.append(index)
        if free_capacity > sizes[index]:
            open_bins.put(free_capacity - sizes[index], bin_items)
    return bins


class _CapacityTree:
    """Segment tree of bins keyed by free capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[list[int]]] = {}

    def put(self, free_capacity: int, bin_items: list[int]) -> None:
        self._bins.setdefault(free_capacity, []).append(bin_items)
        self._set_leaf(free_capacity, free_capacity)

    def take_tightest(self, size: int) -> tuple[int, list[int]] | None:
        """Pop the best-fit bin and return its free capacity and items, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_capacity = node - self._leaves
        if len(self._bins[free_capacity]) == 1:
            self._set_leaf(free_capacity, 0)
        return free_capacity, self._bins[free_capacity].pop()

    def _set_leaf(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _split_into_segments(
    pool: pa.RecordBatch, seq_format: SequenceFormat
) -> Iterator[_Segment]:
    for doc_id, ids in zip(pool["doc_id"].to_pylist(), to_arrays(pool["ids"])):
        ids = cast_token_ids(
            np.append(ids, seq_format.end_of_document), seq_format.dtype
        )
        for offset in range(0, len(ids), seq_format.length):
            yield _Segment(doc_id, offset, ids[offset : offset + seq_format.length])


def _build_matrix_row(
    sequences: Sequence[Sequence[_Segment]], seq_format: SequenceFormat
) -> dict:
    shape = len(sequences), seq_format.length
    positions = np.arange(
        seq_format.length, dtype="<u2" if seq_format.length <= 2**16 else "<u4"
    )
    input_ids = np.full(shape, seq_format.end_of_document, seq_format.dtype)
    position_ids = np.empty(shape, positions.dtype)
    cu_seqlens = [
        lengths_to_offsets([len(segment.ids) for segment in row]).tolist()
        for row in sequences
    ]
    for row, (segments, offsets) in enumerate(zip(sequences, cu_seqlens)):
        input_ids[row, : offsets[-1]] = np.concatenate(
            [segment.ids for segment in segments]
        )
        for start, end in zip(offsets, [*offsets[1:], seq_format.length]):
            position_ids[row, start:end] = positions[: end - start]
    return {
        "n_tokens": sum(offsets[-1] for offsets in cu_seqlens),
        "input_ids": _to_npy_bytes(input_ids),
        "position_ids": _to_npy_bytes(position_ids),
        "cu_seqlens": cu_seqlens,
        "doc_ids": [[segment.doc_id for segment in row] for row in sequences],
        "doc_offsets": [[segment.offset for segment in row] for row in sequences],
    }


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()
