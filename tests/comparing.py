"""Table comparison helpers that ignore row and column order and allow a float tolerance."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wellpulse.queries.sql import load_statements

SQL_STATEMENTS = load_statements()
TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_cols = [f'"{f.name}"' for f in actual.schema if pa.types.is_floating(f.type)]
    exact_cols = [
        f'"{name}"' for name in actual.column_names if f'"{name}"' not in float_cols
    ]
    order_by = ", ".join([*exact_cols, *float_cols])
    match_conditions = [
        f"a.{name} IS NOT DISTINCT FROM e.{name}" for name in exact_cols
    ] + [
        f"""(a.{name} IS NOT DISTINCT FROM e.{name} OR coalesce(isfinite(e.{name})
            AND abs(a.{name} - e.{name}) <= {TOLERANCE} * (1 + abs(e.{name})), false))"""
        for name in float_cols
    ]
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        connection.register("actual", actual)
        connection.register("expected", expected.select(actual.column_names))
        differences = connection.sql(f"""SELECT a::TEXT, e::TEXT
            FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS nth FROM actual) a
            FULL JOIN (SELECT *, row_number() OVER (ORDER BY {order_by}) AS nth FROM expected) e
                ON a.nth = e.nth
            WHERE a.nth IS NULL OR e.nth IS NULL OR NOT ({" AND ".join(match_conditions)})
            ORDER BY coalesce(a.nth, e.nth) LIMIT 2""").fetchall()
    if differences:
        diff_text = "".join(
            f"\n  got      {a!s:.600}\n  expected {e!s:.600}" for a, e in differences
        )
        pytest.fail(
            f"{actual.num_rows} rows where {expected.num_rows} are expected:{diff_text}"
        )


def assert_matches_sql(
    query_name: str, actual: DataFrame | pa.Table, data_dir: str
) -> None:
    """Assert that the reference SQL result for ``query_name`` is non-empty and matches ``actual``."""
    expected = run_sql(data_dir, SQL_STATEMENTS[query_name])
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
