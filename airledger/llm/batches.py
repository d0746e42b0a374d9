"""Executor-side Arrow helpers for limiting batch size and converting list columns to/from NumPy."""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

Batches = Iterator[pa.RecordBatch]


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Batches:
    """Rebatch to about ``target_size`` list elements per batch, overshooting by at most one row."""
    buffer, remaining = [], target_size
    for batch in batches:
        row_sizes = list_lengths(batch[column]) + 1
        while batch.num_rows:
            num_rows = int(np.searchsorted(np.cumsum(row_sizes), remaining)) + 1
            buffer.append(batch[:num_rows])
            remaining -= int(row_sizes[:num_rows].sum())
            batch = batch[num_rows:]
            row_sizes = row_sizes[num_rows:]
            if remaining <= 0:
                remaining = target_size
                yield _flush_buffer(buffer)
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer to avoid keeping two copies in memory."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def release_unused_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators back to the OS."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def returning_memory(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a task to release unused memory on completion, as its worker may stay alive idle."""

    @functools.wraps(task)
    def wrapper(*args, **kwargs) -> Batches:
        yield from task(*args, **kwargs)
        release_unused_memory()

    return wrapper


def task_unique_ids() -> Iterator[int]:
    """Return an iterator of IDs that are unique across the tasks of a stage."""
    return itertools.count(TaskContext.get().partitionId() << 32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a numeric list column to one NumPy array per row. Nulls become empty arrays."""
    values = pc.list_flatten(column).to_numpy()
    return [
        values[a:b]
        for a, b in itertools.pairwise(lengths_to_offsets(list_lengths(column)))
    ]


def to_lists(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert per-row NumPy arrays to an Arrow list column."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def to_bytes(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Encode per-row arrays as a binary column, which Spark copies in bulk, not per element."""
    return pa.array(map(np.ndarray.tobytes, arrays), pa.binary())


def binary_to_int_lists(column: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Decode a binary column of packed 32-bit integers into a list column."""
    return to_lists(
        [np.frombuffer(value.as_buffer(), np.int32) for value in column], np.int32
    )


def decode_int_list_column(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Replace a binary column in each batch with the result of ``binary_to_int_lists``."""
    for batch in batches:
        yield batch.drop_columns(column).append_column(
            column, binary_to_int_lists(batch[column])
        )
