"""Assertion helpers for comparing results against DuckDB or expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order. Floats, even tiny p-values, must agree to nine digits."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=sort_key) for rows in (actual, expected))
    ):
        for name in expected_row:
            abs_tol = 0.0 if name.endswith("p_value") else 1e-12
            assert _is_close(
                actual_row[name], expected_row[name], abs_tol
            ), f"{name}: {actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows([row.asDict() for row in result.collect()], expected.to_pylist())
