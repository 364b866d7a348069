"""Helpers for comparing Spark results with the equivalent DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from vouchline.crosscheck import crosscheck_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def in_order(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows deterministically, rounding floats in the sort key so that floating-point error is ignored."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same column names, data types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_matches_crosscheck(
    result_df: DataFrame, name: str, data_dir: str | Path
) -> None:
    assert_matches_sql(result_df, crosscheck_sql(name), data_dir)
