"""Helpers for running the SQL definitions in DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from clickloom.definitions import expand_sql

SOURCE_TABLES = (
    "raw_events",
    "intraday_events",
    "export_lines",
    "user_snapshots",
    "eu_countries",
)


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query_arrow(source_dir: str | Path, sql: str) -> pa.Table:
    """Query a source directory and return an Arrow table. The SQL may reference definitions as `{name}`."""
    with connect(source_dir) as connection:
        return connection.sql(expand_sql(sql)).to_arrow_table()


def query_definition(source_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL definition against a source directory and return its rows."""
    return query_arrow(source_dir, f"select * from {{{name}}}")


def query_tuples(source_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query like `query_arrow`, but return tuples of native Python values."""
    with connect(source_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-floating-point columns so that rounding differences do not affect the order."""
    sort_key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = [
        tuple(map(_strip_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_key_indices])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in the row {actual_row}"
