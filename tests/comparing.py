"""Assertion helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(sql, data_dir)
    columns = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    expected_rows = expected.fetchall()
    assert expected_rows, "the comparison would prove nothing without rows"
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(_flatten_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def _flatten_row(row) -> tuple:
    return tuple(
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
