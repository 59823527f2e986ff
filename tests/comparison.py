"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from roadpace.plans.inputs import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(
    result: DataFrame | duckdb.DuckDBPyRelation | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as nested tuples, normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow().to_pylist()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()
    return [_normalize_value(row) for row in result]


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return (1, tuple(map(_sort_key, floats_last)))
    if isinstance(value, int | float):
        return (2, value)
    return (0, "") if value is None else (3, str(value))


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual: Any, expected: Any, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right, tolerance
        ), f"{left} != {right} ({len(actual_rows)}, {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_rows_between(
    df: DataFrame, required_rows: list[tuple], allowed_rows: list[tuple]
) -> None:
    """Assert that ``df`` contains all of ``required_rows`` and nothing beyond ``allowed_rows``."""

    def to_multiset(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert required_rows
    assert (
        to_multiset(required_rows)
        <= to_multiset(collect_rows(df))
        <= to_multiset(allowed_rows)
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return collect_rows(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    plan = get_physical_plan(df)
    for node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert node not in plan, plan


def get_plan_scans(df: DataFrame) -> list[str]:
    """Return the names of the plan's leaf nodes, excluding those upstream of a cache."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [leaves.apply(index).nodeName().strip() for index in range(leaves.size())]
