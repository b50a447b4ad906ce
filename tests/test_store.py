"""Tests that tables are plain append-only directories and that merges write only changed rows."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.building import (
    adding_nothing,
    at,
    create_dataframe,
    stopping_before,
    count_rows_per_file,
    to_sorted_tuples,
)
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.spans import Span, to_micros
from wellpulse.sources import merges
from wellpulse.sources.inputs import InputTable
from wellpulse.sources.store import (
    DayPartitioner,
    HashPartitioner,
    HourPartitioner,
    Store,
    Table,
)

EVENTS = Table("events", "id int, ts timestamp", ["id"], DayPartitioner("ts"))
TOTALS = Table(
    "totals",
    "key string, n double, batch_id bigint",
    ["key"],
    HashPartitioner("key", 4),
    revisable=True,
)
DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture
def events(spark):
    return lambda *times: create_dataframe(
        spark, EVENTS.schema, [(t, at(t)) for t in times]
    )


@pytest.fixture
def totals(spark):
    return lambda *rows: create_dataframe(spark, "key string, n double", rows)


def test_append_new_writes_deduplicated_parquet_partitioned_by_day(
    spark, tmp_path, store, events
):
    for batch in [(1, 1), (1, DAY), (3, DAY, 1)]:
        merges.append_new(store, EVENTS, events(*batch))
    result_df = spark.read.parquet(str(tmp_path / "events")).selectExpr(
        "id", "string(day)"
    )
    assert to_sorted_tuples(result_df) == [
        (1, "2026-06-01"),
        (3, "2026-06-01"),
        (DAY, "2026-06-02"),
    ]


def test_rows_are_marked_processed_only_after_success(tmp_path, store, events):
    with stopping_before("events", tmp_path), merges.taking_in(
        store, EVENTS, events(1)
    ):
        pass
    for expected in ([(1,), (2,)], []):
        with merges.taking_in(store, EVENTS, events(1, 2, 2)) as new_df:
            assert to_sorted_tuples(new_df, "id") == expected


def test_staged_files_from_aborted_write_are_not_committed(tmp_path, store, events):
    store.append(EVENTS, events(1))
    staging_dir = (
        tmp_path / "events/_temporary/0/task_202606010000_0001_m_000000/day=2026-06-01"
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(
        *count_rows_per_file(tmp_path), staging_dir / "part-00000-left-over.parquet"
    )
    store.append(EVENTS, events(2))
    assert to_sorted_tuples(store.read(EVENTS), "id") == [(1,), (2,)]


def test_write_revisions_retracts_only_updated_or_deleted_rows(tmp_path, store, totals):
    merges.write_revisions(
        store, TOTALS, totals(("same", 0.3), (None, 1.0), ("gone", 2.0))
    )
    initial_files = count_rows_per_file(tmp_path)
    merges.write_revisions(store, TOTALS, totals(("same", 0.1 + 0.2), (None, None)))
    with adding_nothing(tmp_path):
        merges.write_revisions(store, TOTALS, totals(("same", 0.3), (None, None)))
    merges.write_revisions(
        store, TOTALS, totals(("same", 0.3), (None, None), ("gone", 5.0))
    )
    assert to_sorted_tuples(store.read(TOTALS), "key", "n") == [
        (None, None),
        ("gone", 5),
        ("same", 0.3),
    ]
    assert to_sorted_tuples(
        store.history(TOTALS), "key", "revision", "retracted", "n"
    ) == [
        *((None, None, None, 1), (None, 1, True, 1), (None, 2, None, None)),
        *(("gone", None, None, 2), ("gone", 1, True, 2), ("gone", 2, None, 5)),
        ("same", None, None, 0.3),
    ]
    assert initial_files.items() < count_rows_per_file(tmp_path).items()


def test_upsert_totals_is_idempotent_and_updates_only_batch_keys(store, totals):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    merges.upsert_totals(
        store, TOTALS, totals(*((str(n), 1.0) for n in range(20))), sum_by_key, 0
    )
    for _ in range(2):
        merges.upsert_totals(store, TOTALS, totals(("7", 2.0)), sum_by_key, 1)
    assert to_sorted_tuples(store.read(TOTALS).filter("n != 1"), "key", "n") == [
        ("7", 3)
    ]
    assert store.history(TOTALS).count() == 22


def test_backlog_reprocesses_only_keys_with_late_data(spark):
    df = create_dataframe(
        spark,
        "key string, ts timestamp",
        [(k, at(t)) for k in "ab" for t in (0, 30, 60)],
    )
    late_df = create_dataframe(spark, df.schema.toDDL(), [("a", at(30)), ("b", at(60))])
    backlog = Backlog.after(to_micros(at(60)), late_df, "ts", F.col("key"))
    assert to_sorted_tuples(backlog.covered(df, "ts")) == [
        ("a", 30),
        ("a", 60),
        ("b", 60),
    ]
    assert to_sorted_tuples(backlog.preceding(df, "ts", 30)) == [("a", 0), ("b", 30)]


def test_read_time_range_prunes_hourly_partitions(store, events):
    hourly_table = Table("hourly", EVENTS.schema, ["id"], HourPartitioner("ts"))
    store.append(hourly_table, events(-1, 0, 3_599, 3_600))
    result_df = merges.read_time_range(
        store, hourly_table, Span(to_micros(at(1)), to_micros(at(3_599)))
    )
    assert to_sorted_tuples(result_df, "id") == [(3_599,)]
    assert [file.split("/")[-2] for file in result_df.inputFiles()] == [
        "hour=2026-06-01T00"
    ]


def test_store_output_is_readable_as_input_table(spark, tmp_path, store, events):
    store.append(EVENTS, events(1, DAY, 2 * DAY))
    source = InputTable(EVENTS.name, EVENTS.schema)
    latest_micros = to_micros(at(2 * DAY))
    assert source.read(spark, str(tmp_path)).count() == 3
    assert source.latest_time(spark, str(tmp_path)) == latest_micros
    assert (
        len(source.during(spark, str(tmp_path), Span(latest_micros)).inputFiles()) == 1
    )
