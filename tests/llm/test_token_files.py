"""Tests for block-wise token counting against a sequential scan of each file."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from airledger.llm.token_files import (
    cast_token_ids,
    count_tokens,
    get_token_dtype,
    write_token_files,
)
from tests.comparison import assert_rows_equal

COLUMNS = (
    "substring_index(file, '/', -1)",
    "ordinal",
    "start",
    "n_tokens",
    "terminated",
)


def brute_force(name, ids):
    ordinal = start = 0
    for offset, token in enumerate(ids):
        if token == 0:
            yield name, ordinal, start, offset - start, True
            ordinal, start = ordinal + 1, offset + 1
    if start < len(ids):
        yield name, ordinal, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), ("<u2", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    # If reads were misaligned by one byte, adjacent IDs 1 and 256 would decode as the separator 0.
    ids_by_file = {
        "mixed": Random(1).choices([0, 1, 256, 65_535], weights=[1, 3, 3, 3], k=300),
        "long": [5] * 200 + [0, 0, 5],
        "open": [5] * 14,
        "separators": [0] * 15,
        "empty": [],
    }
    (token_dir := tmp_path / "with space").mkdir()
    for name, ids in ids_by_file.items():
        np.array(ids, dtype).tofile(token_dir / name)
    counts = count_tokens(spark, str(token_dir), 0, dtype, block_tokens).selectExpr(
        *COLUMNS
    )
    assert_rows_equal(
        counts, [row for entry in ids_by_file.items() for row in brute_force(*entry)]
    )


@pytest.mark.parametrize("separator", [50_256, 100_257])
def test_written_files_contain_only_token_ids_and_separators(
    spark, tmp_path, separator
):
    rows = [([10, 0xFFFE, 13],), (None,), ([],), ([0],), ([0],)]
    dtype = get_token_dtype(separator)
    encoded = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    write_token_files(encoded, f"{tmp_path}/ids", separator, dtype)
    (part_file,) = tmp_path.glob("ids/part-*")
    expected = [token for (ids,) in rows for token in [*(ids or []), separator]]
    assert np.fromfile(part_file, dtype).tolist() == expected
    counts = count_tokens(spark, f"{tmp_path}/ids", separator, dtype)
    assert_rows_equal(counts.select("ordinal", "n_tokens"), enumerate([3, 0, 0, 1, 1]))


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="whole number"):
        count_tokens(spark, str(tmp_path), 0, "<u2")


@pytest.mark.parametrize("value", [-1, 65_536, np.nan])
def test_rejects_lossy_token_id_cast(value):
    with pytest.raises(ValueError):
        cast_token_ids(np.array([1, value]), get_token_dtype(100))
