"""Helpers for order-independent result comparison and running SQL over Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, registering each ``<name>.parquet`` in ``source_dir`` as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(source_dir).glob("*.parquet"):
            files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            scan = f"read_parquet('{files}', hive_partitioning = false)"
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM {scan}")
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def assert_same_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual_rows = to_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        is_equal = row == other or (
            len(row) == len(other) and all(map(_values_equal, row, other))
        )
        assert (
            is_equal
        ), f"found {row} where {other} was expected ({len(actual_rows)} and {len(expected_rows)} rows)"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert (
        not extra and not missing
    ), f"extra rows {extra[:3]}, missing rows {missing[:3]}"


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (result, expected)
    ]
    actual_schema, expected_schema = (
        [(f.name, f.type.id) for f in t.schema] for t in tables
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {tables[0].schema} are not {tables[1].schema}"
    assert_same_rows(tables[0], to_sorted_rows(tables[1]))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 6) + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
