"""Comparing results with what DuckDB or plain Python computes."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def connect(tables: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view of every table in the folder."""
    connection = duckdb.connect()
    for path in Path(tables).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(tables: str, sql: str) -> pa.Table:
    with connect(tables) as connection:
        return connection.sql(sql).to_arrow_table()


def read_table_rows(tables: str, name: str) -> list[dict]:
    return collect_rows(pq.read_table(f"{tables}/{name}.parquet"))


def fetch_sql_rows(tables: str, sql: str) -> list[dict]:
    return collect_rows(run_sql(tables, sql))


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Rows as dictionaries, with every timestamp in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_to_utc(row) for row in table.to_pylist()]


def assert_matches_sql(result: DataFrame, tables: str, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(tables, sql)
    assert expected.num_rows > 0, "the tables give this query nothing to do"
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Equal as multisets, with doubles equal to about nine digits."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_to_utc(value):
    if isinstance(value, dict):
        return {name: _normalize_to_utc(member) for name, member in value.items()}
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    return repr([v for v in values if not isinstance(v, float)]), [
        v for v in values if isinstance(v, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[name], wanted[name]) for name in got
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
