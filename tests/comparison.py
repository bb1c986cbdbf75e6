"""Helpers for comparing Spark results with the SQL definitions and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hourwise.sources.dataset import TABLES

# These columns are non-deterministic (wall-clock or random) or free-form, so a SQL definition may omit them.
IGNORED_COLUMNS = {
    "updated_at",
    "run_id",
    "started_at",
    "finished_at",
    "duration_seconds",
    "line",
}

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> "duckdb.DuckDBPyConnection":
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
        )
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema (column names, order and types) and rows match the SQL result; return the row count."""
    conn = connect(data_dir)
    conn.execute(f"CREATE TABLE expected AS {sql}")
    column_info = conn.execute("DESCRIBE expected").fetchall()
    expected_dtypes = {
        name: SPARK_TYPES.get(sql_type, sql_type.lower())
        for name, sql_type, *_ in column_info
    }
    actual_df = result_df.drop(*IGNORED_COLUMNS.difference(expected_dtypes))
    assert actual_df.dtypes == list(expected_dtypes.items())
    expected = conn.execute("FROM expected").fetchall()
    assert_same_rows(actual_df.collect(), expected)
    return len(expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, so that rounding error rarely affects the row order."""
    non_numeric = [str(value) for value in row if not isinstance(value, (int, float))]
    numeric = [round(value, 5) for value in row if isinstance(value, (int, float))]
    return non_numeric, [value is None for value in row], numeric
