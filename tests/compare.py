"""Helpers for comparing a job's result with its reference SQL or independently computed rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so they must not be used to skip rows or predicates.
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        schema = conn.execute(f"DESCRIBE {sql}").fetchall()
        rows = conn.execute(sql).fetchall()
    return [(name, _spark_type(duckdb_type)) for name, duckdb_type, *_ in schema], rows


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _TYPE_NAMES.get(duckdb_type, duckdb_type.lower())


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{round(value, 7):.7g}"))
    return (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the expected rows, including duplicates, in any order."""
    actual, expected = sorted(rows_of(df), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ; found, expected: {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(df, expected_rows)
