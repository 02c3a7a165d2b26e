"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}')")
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Lists stay lists, structs become tuples, and timestamps naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalise_value(row) for row in table.to_pylist()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(collect_rows(df), key=_sort_key)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> int:
    """Assert that columns and rows match ``sql``, within float tolerance; return the row count."""
    with connect(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    assert df.columns == expected_table.column_names
    actual = collect_rows(df)
    expected = collect_rows(expected_table)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final adaptive plan once ``df`` is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalise_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    """Return a key that sorts nulls first and ignores floats, which may differ by rounding error."""
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None or isinstance(value, float) else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-14)
    return type(actual) is type(expected) and actual == expected
