"""Assertion helpers that compare Spark results with DuckDB queries or explicit expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tolerance: float = 0.0
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_rows_equal(result, expected.fetchall(), tolerance)


def assert_rows_equal(
    result: DataFrame, expected: list[tuple], tolerance: float = 0.0
) -> None:
    """Assert that rows match in any order, counting duplicates. NaN equals NaN; doubles may differ by ``tolerance``."""
    actual_rows, expected_rows = (
        sorted((_normalize_value(tuple(row)) for row in rows), key=_row_sort_key)
        for rows in (result.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _to_spark_type(kind) -> str:
    if kind.id not in ("list", "map", "struct"):
        return _SPARK_TYPE_NAMES.get(str(kind).lower(), str(kind).lower())
    parts = (
        f"{name}:" * (kind.id == "struct") + _to_spark_type(child_type)
        for name, child_type in kind.children
    )
    return f"{'array' if kind.id == 'list' else kind.id}<{','.join(parts)}>"


def _normalize_value(value: object) -> object:
    """Recursively convert Spark and DuckDB structs and maps to dicts sorted by key."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _normalize_value(value[key]) for key in sorted(value)}
    return (
        type(value)(map(_normalize_value, value))
        if type(value) in (list, tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key that compares doubles last, so rounding cannot reorder rows that differ in other columns."""
    exact_values = [
        "double" if isinstance(value, float) else repr(value) for value in row
    ]
    doubles = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, doubles


def _values_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
