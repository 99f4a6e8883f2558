"""Helpers for comparing Spark results with DuckDB SQL run on the same data directory."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_products",
    "raw_customers",
    "landing_files",
    "taxi_trips",
)

# Allow for floating-point error in ratios. A one-cent difference far exceeds this for every amount in the tests.
_RELATIVE_TOLERANCE = 1e-12


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, f"{value:.9e}" if isinstance(value, float) else str(value))
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=_RELATIVE_TOLERANCE)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, str(field.type)) for field in actual.schema] == [
        (field.name, str(field.type)) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame matches the result of running `sql` in DuckDB on the data directory."""
    assert_same_table(result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())
