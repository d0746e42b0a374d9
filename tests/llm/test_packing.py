"""Tests for sequence packing, using a linear-search best-fit reference and exact round trips."""

from array import array
from collections import Counter
from itertools import pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.packing import (
    SequenceFormat,
    best_fit_decreasing,
    pack,
    read_matrix,
    write_packed,
)
from airledger.llm.token_files import get_token_dtype

EOS_TOKEN_ID = 70_000
SEQUENCE_FORMAT = SequenceFormat(
    EOS_TOKEN_ID, get_token_dtype(EOS_TOKEN_ID), length=32, rows=4
)


def unpack_segments(matrices, seq_format):
    """Yield (doc_id, offset, token IDs) for each segment, validating position IDs and padding."""
    for matrix in matrices:
        ids, positions = read_matrix(matrix.input_ids), read_matrix(matrix.position_ids)
        assert (
            ids.shape == positions.shape == (len(matrix.cu_seqlens), seq_format.length)
        )
        assert ids.dtype == seq_format.dtype and len(ids) <= seq_format.rows
        for row, bounds in enumerate(matrix.cu_seqlens):
            assert (ids[row, bounds[-1] :] == seq_format.end_of_document).all()
            for start, end in pairwise([*bounds, seq_format.length]):
                assert positions[row, start:end].tolist() == list(range(end - start))
            segments = (
                tuple(ids[row, start:end].tolist()) for start, end in pairwise(bounds)
            )
            yield from zip(
                matrix.doc_ids[row], matrix.doc_offsets[row], segments, strict=True
            )


@settings(deadline=None, database=None)
@given(st.integers(1, 70), st.data())
def test_best_fit_decreasing_matches_linear_search(capacity, data):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in loads if load + size <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(
        sum(sizes[index] for index in bin_items) for bin_items in bins
    ) == sorted(loads)
    assert sorted(index for bin_items in bins for index in bin_items) == list(
        range(len(sizes))
    )


def test_round_trip_preserves_tokens_and_splits_only_oversized_documents(spark):
    rng = Random(1)
    lengths = [0, 30, 31, 32, 63, 64, 5_000, *(rng.randrange(50) for _ in range(200))]
    rows = [
        (n, rng.choices(range(EOS_TOKEN_ID + 1), k=size), "own")
        for n, size in enumerate(lengths)
    ]
    rows += [rows[3], (None, [1, 2], None), (3, None, None)]
    encoded = spark.createDataFrame(
        rows, "doc_id bigint, ids array<int>, matrix_id string"
    )
    matrices = pack(encoded, SEQUENCE_FORMAT, pool_tokens=700).collect()

    expected = Counter()
    for doc_id, ids, _ in rows:
        ids_with_eos = (*(ids or ()), EOS_TOKEN_ID)
        expected.update(
            (doc_id, n, ids_with_eos[n : n + 32])
            for n in range(0, len(ids_with_eos), 32)
        )
    assert Counter(unpack_segments(matrices, SEQUENCE_FORMAT)) == expected
    assert len({matrix.matrix_id for matrix in matrices}) == len(matrices)


def test_binary_and_array_ids_produce_identical_matrices(spark):
    rng = Random(2)
    rows = [
        (n, rng.choices(range(EOS_TOKEN_ID), k=rng.randrange(90))) for n in range(100)
    ]
    rows += [rows[3], (None, [1, 2]), (3, []), (3, None)]
    binary_rows = [
        (n, None if ids is None else array("i", ids).tobytes()) for n, ids in rows
    ]
    from_arrays = pack(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"),
        SEQUENCE_FORMAT,
        700,
    )
    from_binary = pack(
        spark.createDataFrame(binary_rows, "doc_id bigint, ids binary"),
        SEQUENCE_FORMAT,
        700,
    )
    assert from_binary.collect() == from_arrays.collect()


def test_written_sequences_have_minimal_padding(spark, tmp_path):
    encoded = spark.range(2_000, numPartitions=2).selectExpr(
        "id AS doc_id", "sequence(0, int(id * 7 % 45)) AS ids"
    )
    matrices = write_packed(encoded, f"{tmp_path}/packed", SEQUENCE_FORMAT).collect()
    num_tokens = sum(
        len(ids) for _, _, ids in unpack_segments(matrices, SEQUENCE_FORMAT)
    )
    assert num_tokens == sum(matrix.n_tokens for matrix in matrices)
    assert num_tokens >= 0.99 * sum(
        read_matrix(matrix.input_ids).size for matrix in matrices
    )
