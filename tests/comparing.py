"""Helpers for comparing Spark results against expected rows and DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from landfall.schemas import RAW_TABLE_SCHEMAS
from landfall.statements import load_statement


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    conn = duckdb.connect()
    for name in RAW_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return conn


def run_reference_statement(name: str, data_dir: str | Path) -> pd.DataFrame:
    """Run a named SQL statement in DuckDB to produce the input for a brute-force check."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(load_statement(name)).df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_rows(df, expected.fetchall())


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value + 1e-12, 6) if type(value) is float else value)
    )


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected, strict=True)
        return all(_values_equal(left, right, tolerance) for left, right in pairs)
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
