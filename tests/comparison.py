"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
import tempfile
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": tempfile.mkdtemp()}
    )
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _to_nested_tuples(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _has_float(value) -> bool:
    return (
        any(map(_has_float, value))
        if isinstance(value, tuple)
        else isinstance(value, float)
    )


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return a == b or len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that uses floats only as tie-breakers, since they may differ by rounding."""
    exact_values = [value for value in row if not _has_float(value)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = map(
        _to_nested_tuples,
        result.to_pylist() if isinstance(result, pa.Table) else result,
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} instead of {str(expected_row)[:600]}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the columns and rows that DuckDB returns for ``sql`` on the same tables."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
