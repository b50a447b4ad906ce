"""Check physical plans for the properties that keep queries fast on large tables."""

import re

import pytest

from wellpulse.config.alerting import load_rules
from wellpulse.jobs.samples import merge_samples
from wellpulse.operators import rows as row_operators
from wellpulse.operators.spans import time_span
from wellpulse.plans.rules import all_matches, pack_rule_chunks
from wellpulse.queries import catalog
from wellpulse.sources.inputs import METRIC_SAMPLES
from wellpulse.sources.store import Store

QUERIES = catalog()
EXPENSIVE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    """Return a function that gets a query's executed plan, where a reused shuffle appears once."""

    def explain(name: str) -> str:
        df = QUERIES[name](spark, sample_dir)
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ["counter_rate", "instant_lookback"])
def test_range_operator_shuffles_once_without_sorting(final_plan, name):
    plan = final_plan(name)
    assert plan.count("Exchange ") == 1
    assert not re.search(r"\b(Sort|Window|\w+Join) ", plan)
    assert not re.search(
        r"Filter .*lambda|samples#\d+\.\w+\[", plan
    ), "arrays are built only once"


@pytest.mark.parametrize("name", ["counter_rate", "instant_lookback"])
def test_full_table_is_repartitioned_without_labels_before_aggregation(
    final_plan, name
):
    post_shuffle_plan, pre_shuffle_plan = final_plan(name).split("Exchange ")
    assert "Aggregate" not in pre_shuffle_plan
    assert "null AS labels" in pre_shuffle_plan
    assert post_shuffle_plan.count("partial_first(") == 1


def test_merge_samples_uses_one_shuffle_and_one_sort(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(row_operators, "MAX_HELD_PER_TASK", 1_000)
    monkeypatch.setattr(Store, "write", lambda store, table, rows, by: rows.explain())
    merge_samples(Store(spark, tmp_path), METRIC_SAMPLES.read(spark, odd_dir))
    plan = capsys.readouterr().out
    assert re.findall(r"- (Exchange|Sort|\w+Aggregate)\b", plan) == ["Sort", "Exchange"]
    assert "SinglePartition" not in plan


def test_scans_prune_unused_columns(final_plan):
    assert "points" not in final_plan("audit_coverage")
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", final_plan("forecasts_generated")
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "request_id",
        "ts",
        "scope_type",
        "url",
        "status_code",
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("alert_service_down_nodata", "metric_samples"),
        ("alert_host_memory", "metric_samples"),
        ("alert_low_uptime", "metric_samples"),
        ("process_restarts", "metric_samples"),
        ("counter_running", "request_log"),
        ("scrape_grid_samples", "request_log"),
        ("api_usage_by_caller", "request_log"),
        ("bucket_quantile_error", "request_log"),
        ("approx_daily_cardinality", "request_log"),
        ("daily_kpi_report", "request_log"),
        ("latency_by_host_memory", "request_log"),
        ("counter_delta", "scrapes"),
        ("forecast_mape", "well_production"),
    ],
)
def test_large_table_is_scanned_once_without_expensive_operators(
    final_plan, name, table
):
    plan = final_plan(name)
    assert len(re.findall(rf"FileScan .*/{table}\.parquet", plan)) == 1
    assert not [operator for operator in EXPENSIVE_OPERATORS if operator in plan]
