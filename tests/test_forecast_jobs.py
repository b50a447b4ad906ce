"""Tests for forecast API responses and their exported files."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.building import (
    adding_nothing,
    at,
    create_dataframe,
    stopping_before,
    to_sorted_tuples,
)
from wellpulse.jobs import forecasts
from wellpulse.plans.forecasts import validate_requests
from wellpulse.sources.inputs import API_REQUESTS, FORECAST_RUNS
from wellpulse.sources.store import Store

# Both API keys are dummy values for testing.
KEY = "made-up-key"
WRONG_KEY = "made-up-wrong-key"
SPECIAL_CHARS_WELL_ID = 'pozo "Ñ" \\ 井\n'


@pytest.fixture
def calls(spark):
    defaults = {
        "ts": at(0),
        "resource": "forecast",
        "id_well": "WELL-001",
        "date_start": "2026-03-30",
        "date_end": "2026-04-02",
        "api_key": KEY,
    }
    overrides = [
        {},
        {"date_end": "2026-03-30", "id_well": SPECIAL_CHARS_WELL_ID},
        {"date_end": "2026-03-29"},
        {"date_start": "2026/03/30"},
        {"date_start": "2026/03/30", "api_key": WRONG_KEY},
        {"resource": "wells", "date_query": "2026-03-30"},
        {"resource": "wells", "date_query": "2026-03-30", "api_key": None},
    ]
    rows = [
        defaults | {"request_id": n} | override for n, override in enumerate(overrides)
    ]
    return create_dataframe(spark, API_REQUESTS.schema, rows)


def read_json_lines(store, table):
    files = Path(store.folder(table)).glob("*.json")
    lines = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len({line["request_id"] for line in lines}) == len(lines)
    return {line.pop("request_id"): line for line in lines}


def test_rerun_processes_only_new_requests(spark, tmp_path, calls):
    store = Store(spark, tmp_path)
    forecasts.process_forecast_requests(
        store, calls.filter("request_id IN (0, 2)"), KEY
    )
    with stopping_before(forecasts.CALLS.name, tmp_path):
        forecasts.process_forecast_requests(store, calls, KEY)
    forecasts.process_forecast_requests(store, calls, KEY)
    with adding_nothing(tmp_path):
        forecasts.process_forecast_requests(store, calls, KEY)
    assert to_sorted_tuples(
        store.read(forecasts.FORECASTS), "request_id", "date", "prod"
    ) == [
        (0, date(2026, 3, 30), 100.0),
        (0, date(2026, 3, 31), 102.5),
        (0, date(2026, 4, 1), 105.0),
        (0, date(2026, 4, 2), 107.5),
        (1, date(2026, 3, 30), 100.0),
    ]
    rejected = to_sorted_tuples(
        store.read(forecasts.QUARANTINE), "request_id", "status"
    )
    assert rejected == [(2, 400), (3, 422), (4, 403)]
    stored = [
        to_sorted_tuples(spark.read.parquet(str(table_dir)))
        for table_dir in tmp_path.iterdir()
    ]
    assert "made-up" not in repr(stored)


def test_api_key_is_not_exposed_in_query_plans(spark, sample_dir, capsys):
    validate_requests(API_REQUESTS.read(spark, sample_dir), KEY, "forecast").explain(
        extended=True
    )
    assert KEY not in capsys.readouterr().out


def test_export_writes_json_lines_without_duplicates_on_rerun(spark, tmp_path, calls):
    for batch_df in (
        calls.filter("request_id = 1"),
        calls.filter("request_id IN (1, 2)"),
    ):
        store = Store(spark, tmp_path)
        forecasts.export_responses(store, batch_df, KEY)
    assert read_json_lines(store, forecasts.RESPONSES) == {
        1: {
            "id_well": SPECIAL_CHARS_WELL_ID,
            "data": [{"date": "2026-03-30", "prod": 100.0}],
        }
    }
    assert read_json_lines(store, forecasts.REJECTIONS) == {
        2: {"id_well": "WELL-001", "status": 400, "reason": "inverted_range"}
    }


def test_export_replaces_previous_export(spark, tmp_path, calls):
    store = Store(spark, tmp_path)
    forecasts.export_responses(store, calls, KEY)
    forecasts.export_responses(store, calls.filter("request_id IN (1, 4)"), WRONG_KEY)
    responses = to_sorted_tuples(
        forecasts.read_exported_responses(store), "request_id", "status", "data"
    )
    assert responses == [(1, 403, None), (4, 422, None)]


def test_serves_latest_forecast_run_as_of_request_date(spark, tmp_path, calls):
    def make_run(run_id, issued_on, *points):
        daily_points = [
            {"date": date(2026, 3, day), "prod": prod} for day, prod in points
        ]
        return run_id, "WELL-001", issued_on, f"m{run_id}", "set", None, daily_points

    run_rows = [
        make_run(9, date(2026, 5, 31), (30, 9.0)),
        make_run(1, date(2026, 6, 1), (30, 1.0)),
        make_run(
            2, date(2026, 6, 1), (29, 2.0), (30, float("nan")), (31, 2.0), (31, 0.5)
        ),
        make_run(3, date(2026, 6, 2), (30, 3.0)),
    ]
    store = Store(spark, tmp_path)
    runs_df = create_dataframe(spark, FORECAST_RUNS.schema, run_rows)
    with stopping_before(forecasts.REJECTIONS.name, tmp_path):
        forecasts.serve_issued_forecasts(store, calls, runs_df, KEY)
    forecasts.serve_issued_forecasts(store, calls, runs_df, KEY)
    expected_point = {"date": "2026-03-31", "prod": 2.5}
    assert read_json_lines(store, forecasts.SERVED_RESPONSES) == {
        0: {"id_well": "WELL-001", "data": [expected_point], "missing_days": 3},
        1: {"id_well": SPECIAL_CHARS_WELL_ID, "data": [], "missing_days": 1},
    }
    lineage = to_sorted_tuples(
        store.history(forecasts.SERVED_RUNS), "request_id", "run_id", "model_version"
    )
    assert lineage == [(0, 2, "m2"), (1, None, None)]


def test_listings_require_api_key_and_return_default_wells(spark, tmp_path, calls):
    store = Store(spark, tmp_path)
    forecasts.export_listings(store, calls, KEY)
    wells = [{"id_well": f"WELL-00{n}"} for n in (1, 2, 3)]
    assert read_json_lines(store, forecasts.LISTINGS) == {
        5: {"status": 200, "query_date": "2026-03-30", "listing": wells},
        6: {"status": 403},
    }


@pytest.mark.parametrize("wells", [(), ("WELL-001", "")])
def test_export_rejects_invalid_well_listing(spark, tmp_path, calls, wells):
    with pytest.raises(PySparkException, match="at least one well"):
        forecasts.export_listings(Store(spark, tmp_path), calls, KEY, wells)
