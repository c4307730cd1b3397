"""Helpers for comparing Spark results against DuckDB."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).arrow().read_all()


def plain(value: object) -> object:
    """Normalize a value for comparison: make UTC timestamps naive and convert nested values to tuples."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(plain(entry) for entry in value.values())
    if isinstance(value, list):
        return tuple(plain(entry) for entry in value)
    return value


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, sorted by their non-float columns so that rounding errors do not affect the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = [plain(row) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def rows_approx_equal(left: tuple, right: tuple) -> bool:
    """Return whether two rows are equal within floating-point tolerance."""
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert rows_approx_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_formatted_plan(df: DataFrame) -> str:
    """Return the physical plan with per-operator details, such as pushed-down filters."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan. ``df`` must not have been executed yet."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
