"""Compare Spark results with expected rows and with DuckDB."""

import io
import math
from contextlib import redirect_stdout
from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from spokewatch.catalog import all_queries

QUERIES = all_queries()

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir", "empty_dir"], indirect=True
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def sql_checks():
    """Return the available DuckDB reference SQL, keyed by query name."""
    sql_by_query = {}
    for package in (
        "plans",
        "streaming",
        "reports",
        "dashboard",
        "quality",
        "geo",
        "linking",
    ):
        statements = vars(import_module(f"spokewatch.{package}.sql_checks"))
        sql_by_query |= {
            name: statements[name.upper()]
            for name in QUERIES
            if name.upper() in statements
        }
    return sql_by_query


def connect(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def rows(df):
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def final_plan(df):
    """Execute ``df`` and return its final physical plan, without AQE's initial plan sections."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    plan_lines, skip_depth = [], None
    for line in stdout.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if skip_depth is not None and depth <= skip_depth:
            skip_depth = None
        if skip_depth is None and "== Initial Plan ==" in line:
            skip_depth = depth
        if skip_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual, expected = (
        sorted(
            map(tuple, data.collect() if hasattr(data, "collect") else data),
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, statement, data_dir):
    """Assert that the schema and rows match DuckDB's result for ``statement`` on ``data_dir``."""
    result = connect(data_dir).execute(statement)
    expected_dtypes = [
        (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, result.fetchall())


def _row_sort_key(row):
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
