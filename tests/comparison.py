"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a canonical order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared approximately; NaN equals NaN."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_sort_key(row: Sequence) -> tuple[str, list[str]]:
        floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
        return (
            str([0.0 if isinstance(value, float) else str(value) for value in row]),
            floats,
        )

    return sorted(map(tuple, rows), key=floats_last_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
