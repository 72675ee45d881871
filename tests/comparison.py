"""Helpers for comparing a job's result with its reference SQL definition."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shopstrata.sources.tables import INPUT_LAYOUTS
from shopstrata.sql_definitions import build_query

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql_definition(name: str, data_dir: str | Path):
    """Run the named SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_LAYOUTS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(build_query(name))


def _non_float_sort_key(row: tuple) -> list:
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list, expected: list, in_order: bool = False) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not in_order:
        actual, expected = sorted(actual, key=_non_float_sort_key), sorted(
            expected, key=_non_float_sort_key
        )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} should be {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_matches_definition(
    result: DataFrame, name: str, data_dir: str | Path, in_order: bool = False
) -> None:
    expected = run_sql_definition(name, data_dir)
    types = (str(column_type).lower() for column_type in expected.types)
    expected_dtypes = [
        (column, SPARK_TYPE_NAMES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, types)
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} should be {expected_dtypes}"
    assert_same_rows(result.collect(), expected.fetchall(), in_order)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
