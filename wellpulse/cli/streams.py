"""Streaming job commands. Each processes new files since its last run, or runs indefinitely."""

from pyspark.sql import SparkSession

from wellpulse.config.alerting import load_routes, load_rules
from wellpulse.sources import inputs
from wellpulse.streaming import alerts, planning, requests, samples
from wellpulse.streaming.rollups import ROLLUPS


def stream_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    api_key: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Process forecast requests as they arrive."""
    requests_df = inputs.API_REQUESTS.stream(spark, input_dir, max_files)
    planning.answer(requests_df, api_key, output_dir, every_s)


def stream_production(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Update the production table as readings and corrections arrive."""
    readings_df = inputs.WELL_PRODUCTION.stream(spark, input_dir, max_files)
    planning.track_production(
        readings_df,
        lambda: inputs.WELLS.read(spark, input_dir),
        input_dir,
        output_dir,
        every_s,
    )


def stream_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Ingest the request log, deduplicating redelivered records."""
    requests.ingest_request_log(
        inputs.REQUEST_LOG.stream(spark, input_dir, max_files), output_dir, every_s
    )


def stream_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rollup: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Incrementally update request counters, latency histograms or sliding-window rates."""
    log_df = inputs.REQUEST_LOG.stream(spark, input_dir, max_files)
    requests.maintain_rollup(log_df, ROLLUPS[rollup], output_dir, every_s)


def stream_late_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Capture and report records that arrive too late for the streaming counters."""
    log_df = inputs.REQUEST_LOG.stream(spark, input_dir, max_files)
    requests.capture_late_records(log_df, output_dir, every_s)


def stream_error_rate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: str | None = None,
    rule: str = "alert_error_rate",
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Evaluate the server error rate alert directly on the request log."""
    log_df = inputs.REQUEST_LOG.stream(spark, input_dir, max_files)
    requests.monitor_error_rate(log_df, load_rules(rules)[rule], output_dir, every_s)


def stream_increases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Compute hourly increases from cumulative request counters."""
    samples_df = inputs.METRIC_SAMPLES.stream(spark, input_dir, max_files)
    samples.track_counter_increases(samples_df, output_dir, every_s)


def stream_targets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Track each scrape target's health and consecutive failures."""
    samples.track_target_health(
        inputs.SCRAPES.stream(spark, input_dir, max_files), output_dir, every_s
    )


def stream_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: str | None = None,
    routes: str | None = None,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Evaluate alert rules on incoming samples and log state transitions and notifications."""
    samples_df = inputs.METRIC_SAMPLES.stream(spark, input_dir, max_files)
    alerts.monitor_alert_rules(
        samples_df, load_rules(rules).values(), output_dir, every_s, load_routes(routes)
    )


def stream_notifications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    routes: str | None = None,
    every_s: int | None = None,
    max_files: int | None = None,
):
    """Record the notifications that become due as alerts arrive."""
    alerts_df = inputs.ALERT_FEED.stream(spark, input_dir, max_files)
    alerts.record_notifications(alerts_df, load_routes(routes), output_dir, every_s)


COMMANDS = (
    stream_forecasts,
    stream_production,
    stream_requests,
    stream_rollup,
    stream_late_requests,
    stream_error_rate,
    stream_increases,
    stream_targets,
    stream_alerts,
    stream_notifications,
)
