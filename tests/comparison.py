"""Helpers for comparing a DataFrame with a DuckDB reference query over the same dataset."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderlake.sources.dataset import INPUT_TABLES

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in the dataset registered as a view."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_schema = list(zip(expected.columns, expected_types))
        assert actual_df.dtypes == expected_schema, (actual_df.dtypes, expected_schema)
        try:
            assert_same_rows(actual_df, expected.fetchall())
        except AssertionError as error:
            error.add_note(f"on the dataset {data_dir}")
            raise


def assert_same_rows(
    actual_df: DataFrame, expected: list[tuple], tolerance: float = 1e-12
) -> None:
    """Assert that the rows match in any order. The relative tolerance applies only to floating-point values."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (2,) if isinstance(value, float) else (0,) if value is None else (1, value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]
