"""Compare results ignoring row order, with a tolerance for floating-point summation order."""

import math
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from aislecast.sources.tables import TABLE_SCHEMAS, table_path

_SPARK_TYPES = {
    "BIGINT": {"bigint"},
    "BOOLEAN": {"boolean"},
    "DATE": {"date"},
    "DOUBLE": {"double"},
    "INTEGER": {"int"},
    "INTEGER[]": {"array<int>"},
    "TIMESTAMP": {"timestamp", "timestamp_ntz"},
    "VARCHAR": {"string"},
}


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timezone-aware timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(_normalize_value(value) for value in row) for row in zip(*columns)]


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(sql)


def fetch_records(data_dir: str, sql: str) -> list[dict]:
    """Return the rows of a DuckDB query as dicts."""
    result = run_sql(data_dir, sql)
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.columns
    for (name, dtype), sql_type in zip(actual.dtypes, expected.types):
        assert (
            dtype in _SPARK_TYPES[str(sql_type)]
        ), f"{name} is {dtype}, expected {sql_type}"
    assert_rows_equal(actual, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
