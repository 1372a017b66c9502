"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.definitions import load_sql_definition
from hazeline.schemas import TABLE_SCHEMAS


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [value for (value,) in collect_rows(df.select(column).orderBy(column))]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every table loaded.

    The tables are copied in because Parquet statistics hide NaN values from filters.
    """
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(
    connection: duckdb.DuckDBPyConnection, sql: str, *dependencies: str
) -> pa.Table:
    """Register the SQL definitions named in `dependencies` as views, then run the query."""
    for name in dependencies:
        connection.execute(
            f"CREATE OR REPLACE VIEW {name} AS {load_sql_definition(name)}"
        )
    return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value


def _sort_key(row: tuple, float_mask: list[bool]) -> tuple:
    exact = [repr(value) for value, is_float in zip(row, float_mask) if not is_float]
    rounded = [
        "" if value is None else f"{value + 0.0:.6e}"
        for value, is_float in zip(row, float_mask)
        if is_float
    ]
    return (*exact, *rounded)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in (table if isinstance(table, list) else table.to_pylist())
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual_rows, expected_rows = collect_rows(actual), collect_rows(expected)
    float_mask = [
        any(isinstance(value, float) for value in column)
        for column in zip(*actual_rows, *expected_rows)
    ]
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: _sort_key(row, float_mask))
        for rows in (actual_rows, expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {actual_rows[len(expected_rows):][:3]}, missing: {expected_rows[len(actual_rows):][:3]}"


def assert_matches_definition(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that the result has the same columns and rows as the named SQL definition."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(connection, load_sql_definition(name))
    assert table.column_names == expected.column_names
    assert_same_rows(table, expected)
