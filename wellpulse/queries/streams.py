"""Queries that run a stream over the available files and return its output table.

Given the ``output_dir`` of an earlier call, a query resumes there and reads only the new files.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wellpulse.config.alerting import Rule, load_routes, load_rules
from wellpulse.jobs.alerts import STATE_CHANGES, read_notifications
from wellpulse.jobs.forecasts import summarize_responses
from wellpulse.jobs.production import PRODUCTION
from wellpulse.plans.rules import ALERT_KEY
from wellpulse.queries.forecasts import SAMPLE_KEY
from wellpulse.session import scratch_path
from wellpulse.sources.inputs import (
    ALERT_FEED,
    API_REQUESTS,
    METRIC_SAMPLES,
    REQUEST_LOG,
    SCRAPES,
    WELL_PRODUCTION,
    WELLS,
)
from wellpulse.sources.store import Store, Table
from wellpulse.streaming import alerts, planning, requests, rollups, samples


def stream_forecast_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_key: str = SAMPLE_KEY,
) -> DataFrame:
    """Return each streamed forecast request's status and the count and sum of its daily values."""
    api_requests = API_REQUESTS.stream(spark, data_dir)
    return summarize_responses(
        planning.answer(api_requests, api_key, _resolve_output_dir(spark, output_dir))
    )


def stream_production_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed readings and corrections into the daily production table and return it."""
    readings = WELL_PRODUCTION.stream(spark, data_dir)
    store = planning.track_production(
        readings,
        lambda: WELLS.read(spark, data_dir),
        data_dir,
        _resolve_output_dir(spark, output_dir),
    )
    return store.read(PRODUCTION)


def stream_request_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the request log stream and return the deduplicated records."""
    store = requests.ingest_request_log(
        REQUEST_LOG.stream(spark, data_dir), _resolve_output_dir(spark, output_dir)
    )
    return store.read(requests.REQUEST_RECORDS).drop(
        "process_start", "started_at", "caller_id"
    )


def stream_request_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count requests and errors per minute, method, endpoint and status."""
    return _run_rollup(spark, data_dir, output_dir, rollups.COUNTERS).drop("window_end")


def stream_latency_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cumulative latency histograms per five-minute window, method and endpoint."""
    return rollups.format_histograms(
        _run_rollup(spark, data_dir, output_dir, rollups.HISTOGRAMS)
    )


def stream_sliding_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute request rate and server-error ratio per endpoint over sliding five-minute windows."""
    return rollups.compute_traffic_rates(
        _run_rollup(spark, data_dir, output_dir, rollups.TRAFFIC)
    )


def stream_late_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count records arriving on time and too late for the live counters, per hour and instance."""
    request_log = REQUEST_LOG.stream(spark, data_dir)
    return _read_totals(
        requests.capture_late_records(
            request_log, _resolve_output_dir(spark, output_dir)
        ),
        requests.LATENESS,
    )


def stream_error_rate_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the server-error alert directly on the request stream and return its states."""
    request_log = REQUEST_LOG.stream(spark, data_dir)
    rule = load_rules()["alert_error_rate"]
    store = requests.monitor_error_rate(
        request_log, rule, _resolve_output_dir(spark, output_dir)
    )
    return store.read(requests.ERROR_ALERT_STATES)


def stream_counter_increase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly increases of the streamed request counters per instance and endpoint."""
    stream = METRIC_SAMPLES.stream(spark, data_dir)
    return _read_totals(
        samples.track_counter_increases(stream, _resolve_output_dir(spark, output_dir)),
        samples.HOURLY_INCREASES,
    )


def stream_target_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each scrape target's current health and consecutive failure count."""
    store = samples.track_target_health(
        SCRAPES.stream(spark, data_dir), _resolve_output_dir(spark, output_dir)
    )
    return _read_totals(store, samples.TARGET_HEALTH)


def stream_alert_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all scrape-failure alert state changes, including for targets that stop reporting."""
    rule = load_rules()["alert_scrape_failed"]
    changes = _run_rule_evaluation(spark, data_dir, output_dir, [rule])
    return changes.select("job", "instance", "eval_ts", "state", "active_since")


def stream_rule_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate all rules on the sample stream and return one row per transition to firing."""
    return (
        _run_rule_evaluation(spark, data_dir, output_dir, load_rules().values())
        .filter("state = 'firing'")
        .selectExpr(*ALERT_KEY, "active_since", "eval_ts AS firing_since", "value")
    )


def stream_notification_timers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the notifications that become due as the alert stream advances."""
    feed = ALERT_FEED.stream(spark, data_dir)
    return read_notifications(
        alerts.record_notifications(
            feed, load_routes(), _resolve_output_dir(spark, output_dir)
        )
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "stream")


def _read_totals(store: Store, table: Table) -> DataFrame:
    return store.read(table).drop("batch_id")


def _run_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None, rollup: rollups.Rollup
) -> DataFrame:
    request_log = REQUEST_LOG.stream(spark, data_dir)
    return _read_totals(
        requests.maintain_rollup(
            request_log, rollup, _resolve_output_dir(spark, output_dir)
        ),
        rollup.table,
    )


def _run_rule_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None, rules: Collection[Rule]
) -> DataFrame:
    stream = METRIC_SAMPLES.stream(spark, data_dir)
    return alerts.monitor_alert_rules(
        stream, rules, _resolve_output_dir(spark, output_dir)
    ).read(STATE_CHANGES)
