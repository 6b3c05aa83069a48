"""Helpers for comparing query results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return ordered(zip(*columns))


def ordered(rows: Iterable[Sequence]) -> list[tuple]:
    normalized = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, with a tolerance for floats."""
    actual = collect_sorted_rows(df)
    expected = ordered(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output via the JVM; capturing stdout is not thread-safe."""
    utils = df.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
