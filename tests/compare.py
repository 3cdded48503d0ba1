"""Compare the rows and schemas of Spark results against DuckDB or other Spark results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert the result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(result: DataFrame | pa.Table, *, ordered: bool = False) -> list[tuple]:
    """Collect rows as tuples, sorting them with nulls first unless ``ordered`` is set."""
    rows = list(
        zip(
            *(column.to_pylist() for column in _to_normalized_arrow(result).columns),
            strict=True,
        )
    )
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    result: DataFrame | pa.Table, expected: Sequence[tuple], *, ordered: bool = False
) -> None:
    """Assert that the rows match ``expected``, including duplicates, within float tolerance."""
    actual_rows = collect_rows(result, ordered=ordered)
    expected_rows = list(expected) if ordered else sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        )
        assert (
            is_match
        ), f"got {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_results_equal(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    *,
    ordered: bool = False,
) -> None:
    """Assert that both results have the same schema and rows."""
    left = _to_normalized_arrow(result)
    right = _to_normalized_arrow(expected)
    assert left.schema == right.schema, f"got\n{left.schema}\nexpected\n{right.schema}"
    assert_rows(left, collect_rows(right, ordered=True), ordered=ordered)
