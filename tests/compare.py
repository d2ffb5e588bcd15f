"""Helpers for comparing results, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.queries import sql
from nightledger.queries.data_folder import TABLES, get_table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(get_table_path(data_dir, table))
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return connect(data_dir).sql(sql.build_statement(name)).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, in a sort order that is robust to floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    inexact_cols = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }

    def sort_key(row: tuple) -> list:
        exact = [value for i, value in enumerate(row) if i not in inexact_cols]
        rounded = [
            round(row[i], 4) if isinstance(row[i], float) else row[i]
            for i in sorted(inexact_cols)
        ]
        return [(value is not None, value) for value in exact + rounded]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is\n{mismatches[0][0]}, not\n{mismatches[0][1]}"
    assert len(actual) == len(expected)
