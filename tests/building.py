"""Test helpers for creating small DataFrames and Parquet files and collecting results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellpulse.sources.store import Store

# A Monday and the first of a month, so nearby timestamps cross day, week and month boundaries.
MIDNIGHT = datetime(2026, 6, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or mappings. Missing keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuples or mappings. Missing keys become null."""
    return spark.createDataFrame(table(schema, rows), StructType.fromDDL(schema))


def write(path: Path, arrow_table: pa.Table) -> None:
    """Write an Arrow table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, path)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (or all) as sorted tuples, with timestamps as seconds since ``MIDNIGHT``."""

    def normalize_value(value):
        return (
            (value - MIDNIGHT).total_seconds() if isinstance(value, datetime) else value
        )

    records = df.select(*columns or "*").toArrow().to_pylist()
    return sort_rows(tuple(map(normalize_value, row.values())) for row in records)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_rows_per_file(folder: Path) -> dict[str, int]:
    """Return the row count of each non-empty part file under ``folder``, keyed by path."""
    files = [
        file for file in Path(folder).rglob("part-*") if "_checkpoint" not in file.parts
    ]
    row_counts = {
        str(file): (
            pq.read_metadata(file).num_rows
            if file.suffix == ".parquet"
            else file.read_bytes().count(b"\n")
        )
        for file in files
    }
    return {path: count for path, count in row_counts.items() if count}


@contextmanager
def adding_nothing(folder: Path) -> Iterator[None]:
    """Assert that the block leaves the per-file row counts under ``folder`` unchanged."""
    counts_before = count_rows_per_file(folder)
    yield
    assert count_rows_per_file(folder) == counts_before


@contextmanager
def stopping_before(table_name: str, folder: Path) -> Iterator[None]:
    """Inject a failure before ``table_name`` is written under ``folder``; the block must raise it."""
    original_write = Store.write

    def write_or_fail(store, target_table, *args, **kwargs):
        if target_table.name == table_name and store.path.startswith(str(folder)):
            raise OSError("made-up stop")
        original_write(store, target_table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="made-up stop"
    ):
        monkeypatch.setattr(Store, "write", write_or_fail)
        yield
