"""Helpers for comparing results as multisets of rows and running the DuckDB reference SQL."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from firmograph.queries import statements
from firmograph.sources.tables import SCHEMAS


def parametrize_queries(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test over predefined queries, passing each output as the ``result`` fixture."""
    return pytest.mark.parametrize("result", queries, indirect=True)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect rows as dicts, normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist(maps_as_pydicts="strict")
    return [_normalize_value(dict(row)) for row in result]


def collect_by_key(
    result: DataFrame | Iterable[Mapping], key: str = "ent_id"
) -> dict[object, dict]:
    """Collect rows into a dict indexed by ``key``, which must be unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sort_key(value: object) -> str:
    if isinstance(value, dict):
        return str([(name, _sort_key(value[name])) for name in sorted(value)])
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[name], right[name]) for name in left
        )
    return left == right


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


class SqlTables:
    """A DuckDB database loaded from a folder of tables. Each statement's result is cached."""

    def __init__(self, folder: object, **overrides: str):
        """Load the tables. ``overrides`` replaces a table with a query over it as ``original``."""
        self.connection = duckdb.connect()
        self._computed = set()
        for name in SCHEMAS:
            path = Path(f"{folder}/{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            source = f"SELECT * FROM read_parquet('{files}')"
            query = overrides.get(name, "SELECT * FROM original")
            self.connection.execute(
                f"CREATE TABLE {name} AS WITH original AS ({source}) {query}"
            )

    def add_rows(self, name: str, rows: pa.Table) -> None:
        """Insert rows, matching columns by position. Call before any statement is computed."""
        self.connection.register("added_rows", rows)
        self.connection.execute(f"INSERT INTO {name} SELECT * FROM added_rows")

    def table(self, name: str) -> pa.Table:
        for step in (*statements.resolve_dependencies(name), name):
            if step not in self._computed:
                self.connection.execute(
                    f"CREATE TABLE {step} AS {statements.own_sql(step)}"
                )
                self._computed.add(step)
        return self.connection.sql(f"SELECT * FROM {name}").to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return collect_rows(self.table(name))
