"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fadeaway.jobs.catalog import build_duckdb_query
from fadeaway.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance / 1000, abs_tol=tolerance)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{round(value, 6) + 0:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = TOLERANCE,
):
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def run_reference_sql(
    job_name: str, data_dir: str | Path
) -> tuple[list[str], list[tuple]]:
    """Run a job's reference SQL against ``data_dir`` in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = conn.sql(build_duckdb_query(job_name))
        return list(result.columns), result.fetchall()


def run_reference_sql_as_pandas(job_name: str, data_dir: str | Path) -> pd.DataFrame:
    columns, rows = run_reference_sql(job_name, data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(actual_df: DataFrame, job_name: str, data_dir: str | Path):
    columns, rows = run_reference_sql(job_name, data_dir)
    assert sorted(actual_df.columns) == sorted(columns)
    assert_same_rows(actual_df.select(*columns), rows)
