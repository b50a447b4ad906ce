"""Batch job commands. Each is safe to rerun, including after an interruption."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wellpulse.config.alerting import load_routes, load_rules
from wellpulse.config.custom import (
    load_custom_panels,
    load_custom_routes,
    load_custom_rules,
)
from wellpulse.functions.clock import HOUR_S
from wellpulse.jobs import (
    alerts,
    custom,
    dashboard,
    forecasts,
    models,
    monitoring,
    production,
    requests,
    samples,
    scenarios,
)
from wellpulse.operators.series import apply_aliases
from wellpulse.operators.spans import Span, time_span, to_micros
from wellpulse.plans.custom import union_sample_feeds
from wellpulse.sources import inputs
from wellpulse.sources.store import Store


def forecast(spark: SparkSession, input_dir: str, output_dir: str, api_key: str):
    """Write daily forecasts for API requests and quarantine rejected requests."""
    store = Store(spark, output_dir)
    forecasts.process_forecast_requests(
        store, inputs.API_REQUESTS.read(spark, input_dir), api_key
    )


def export_responses(
    spark: SparkSession, input_dir: str, output_dir: str, api_key: str
):
    """Export the response to each forecast request as JSON Lines."""
    store = Store(spark, output_dir)
    forecasts.export_responses(
        store, inputs.API_REQUESTS.read(spark, input_dir), api_key
    )


def serve_forecasts(spark: SparkSession, input_dir: str, output_dir: str, api_key: str):
    """Export responses with lineage, using the model run in effect on each request date."""
    requests_df, runs_df = (
        table.read(spark, input_dir)
        for table in (inputs.API_REQUESTS, inputs.FORECAST_RUNS)
    )
    forecasts.serve_issued_forecasts(
        Store(spark, output_dir), requests_df, runs_df, api_key
    )


def export_listings(spark: SparkSession, input_dir: str, output_dir: str, api_key: str):
    """Export the response to each well listing request as JSON Lines."""
    store = Store(spark, output_dir)
    forecasts.export_listings(
        store, inputs.API_REQUESTS.read(spark, input_dir), api_key
    )


def normalize_requests(
    spark: SparkSession, input_dir: str, output_dir: str, day: date | None = None
):
    """Write the HTTP requests from the raw log, partitioned by day."""
    store = Store(spark, output_dir)
    requests.store_requests(store, inputs.REQUEST_LOG.read(spark, input_dir), day)


def request_metrics(spark: SparkSession, input_dir: str, output_dir: str):
    """Write the request counter, error counter and latency histogram for each process."""
    store = Store(spark, output_dir)
    requests.store_metrics(store, inputs.REQUEST_LOG.read(spark, input_dir))


def export_metrics(spark: SparkSession, input_dir: str, output_dir: str):
    """Export each API instance's metrics as a document in the text exposition format."""
    store = Store(spark, output_dir)
    requests.export_metrics(store, inputs.REQUEST_LOG.read(spark, input_dir))


def ingest_scrapes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    monitor: str = samples.MONITOR,
    environment: str = samples.ENVIRONMENT,
    retention_days: int = samples.RETENTION_DAYS,
):
    """Parse scraped text into samples, quarantine bad lines, and update the sample store."""
    scrapes_df = inputs.SCRAPES.read(spark, input_dir)
    targets_df = inputs.SCRAPE_TARGETS.read(spark, input_dir)
    store = Store(spark, output_dir)
    samples.ingest_scrapes(store, scrapes_df, targets_df, monitor, environment)
    samples.merge_scraped(store, time_span(scrapes_df), retention_days)
    _print_findings("Expired", samples.list_expired_partitions(store, retention_days))


def merge_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    retention_days: int = samples.RETENTION_DAYS,
):
    """Merge exported samples into the sample store and list expired daily partitions."""
    store = Store(spark, output_dir)
    samples.merge_samples(
        store, inputs.METRIC_SAMPLES.read(spark, input_dir), retention_days
    )
    _print_findings("Expired", samples.list_expired_partitions(store, retention_days))


def refresh_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    end: datetime | None = None,
    range_s: int = HOUR_S,
    alias: list[tuple[str, str]] | None = None,
):
    """Refresh all dashboard panels up to the given end time or the latest sample."""

    def read_samples(span: Span) -> DataFrame:
        return apply_aliases(
            inputs.METRIC_SAMPLES.during(spark, input_dir, span), dict(alias or [])
        )

    end_micros = (
        to_micros(end) if end else inputs.METRIC_SAMPLES.latest_time(spark, input_dir)
    )
    dashboard.refresh(
        Store(spark, output_dir),
        read_samples,
        dashboard.get_display_span(end_micros, range_s),
    )


def custom_panels(
    spark: SparkSession, input_dir: str, output_dir: str, panels: str | None = None
):
    """Write the time series for custom panels, using any metric and grouping labels."""
    panel_configs = load_custom_panels(panels)
    exported_df, scrapes_df, targets_df = inputs.read_monitoring_inputs(
        spark, input_dir
    )
    store = Store(spark, output_dir)
    samples_df = union_sample_feeds(exported_df, scrapes_df, targets_df)
    _print_findings(
        "Selects no series",
        custom.refresh_panels(store, samples_df, targets_df, panel_configs),
    )


def custom_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: str | None = None,
    routes: str | None = None,
    end: datetime | None = None,
):
    """Evaluate custom alert rules up to the given end time or the latest sample."""
    eval_args = (
        load_custom_rules(rules),
        load_custom_routes(routes),
        end and to_micros(end),
    )
    exported_df, scrapes_df, targets_df = inputs.read_monitoring_inputs(
        spark, input_dir
    )
    store = Store(spark, output_dir)
    samples_df = union_sample_feeds(exported_df, scrapes_df, targets_df)
    _print_findings(
        "Selects no series",
        custom.evaluate_rules(store, samples_df, targets_df, *eval_args),
    )


def check_stack(spark: SparkSession, input_dir: str, output_dir: str) -> int:
    """Report failed health checks, and exit with 1 unless the latest snapshot passes."""
    store = Store(spark, output_dir)
    dashboard.check_stack_health(store, inputs.HEALTH_SNAPSHOTS.read(spark, input_dir))
    is_healthy = dashboard.is_stack_healthy(store)
    print(
        f"The latest snapshot {'passed' if is_healthy else 'did not pass'} its checks."
    )
    return 0 if is_healthy else 1


def evaluate_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: str | None = None,
    routes: str | None = None,
    end: datetime | None = None,
    alias: list[tuple[str, str]] | None = None,
):
    """Evaluate alert rules on new and late-arriving samples; update alerts and notifications.

    If an end time is given, rules are evaluated up to it even if all targets stopped reporting.
    """
    samples_df = apply_aliases(
        inputs.METRIC_SAMPLES.read(spark, input_dir), dict(alias or [])
    )
    eval_args = load_rules(rules).values(), load_routes(routes), end and to_micros(end)
    alerts.evaluate_rules(Store(spark, output_dir), samples_df, *eval_args)


def dispatch_notifications(
    spark: SparkSession, input_dir: str, output_dir: str, routes: str | None = None
):
    """Route and group incoming alerts, and record the notifications that are due."""
    store = Store(spark, output_dir)
    alerts.dispatch(
        store, inputs.ALERT_FEED.read(spark, input_dir), load_routes(routes)
    )


def replay_monitoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: str | None = None,
    routes: str | None = None,
):
    """Run the monitoring pipeline incrementally, from raw requests to notifications."""
    store = Store(spark, output_dir)
    log_df = inputs.REQUEST_LOG.read(spark, input_dir)
    monitoring.replay(store, log_df, load_rules(rules).values(), load_routes(routes))


def ingest_production(spark: SparkSession, input_dir: str, output_dir: str):
    """Validate and store production readings and their wells, applying corrections."""
    store = Store(spark, output_dir)
    production.ingest(
        store, *inputs.read_production_inputs(spark, input_dir), source=input_dir
    )


def publish_forecasts(spark: SparkSession, input_dir: str, output_dir: str):
    """Publish each well's latest forecast run as daily rows."""
    store = Store(spark, output_dir)
    production.publish(store, inputs.FORECAST_RUNS.read(spark, input_dir))


def audit_forecasts(spark: SparkSession, input_dir: str, output_dir: str):
    """Record changes to each run's production history and the wells that need a new forecast."""
    runs_df = inputs.FORECAST_RUNS.read(spark, input_dir)
    store = Store(spark, output_dir)
    production.audit_inputs(
        store, runs_df, *inputs.read_production_inputs(spark, input_dir)
    )


def merge_scenarios(spark: SparkSession, input_dir: str, output_dir: str):
    """Apply scenario edits to the current assumptions and to their audit trail."""
    edits_df = inputs.SCENARIO_EDITS.read(spark, input_dir)
    store = Store(spark, output_dir)
    scenarios.merge_edits(store, edits_df)
    scenarios.merge_history(store, edits_df)


def backtest(spark: SparkSession, input_dir: str, output_dir: str, cutoff: date):
    """Train the production model up to a cutoff date and show the model and baseline errors."""
    store = Store(spark, output_dir)
    models.backtest(store, *inputs.read_production_inputs(spark, input_dir), cutoff)
    store.read(models.SCORES).show(truncate=False)


def estimate_bands(spark: SparkSession, input_dir: str, output_dir: str, cutoff: date):
    """Write low, central and high production estimates for the 30 days after a cutoff date."""
    store = Store(spark, output_dir)
    models.estimate_bands(
        store, *inputs.read_production_inputs(spark, input_dir), cutoff
    )


def issue_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    days: int = models.FORECAST_DAYS,
):
    """Train on all production history, and register a new forecast run for every well."""
    runs_df = inputs.FORECAST_RUNS.read(spark, input_dir)
    store = Store(spark, output_dir)
    models.issue_forecasts(
        store, *inputs.read_production_inputs(spark, input_dir), runs_df, days
    )


def _print_findings(prefix: str, names: list[str]) -> None:
    for name in names:
        print(f"{prefix}: {name}")


COMMANDS = (
    forecast,
    export_responses,
    serve_forecasts,
    export_listings,
    normalize_requests,
    request_metrics,
    export_metrics,
    ingest_scrapes,
    merge_samples,
    refresh_dashboard,
    custom_panels,
    custom_rules,
    check_stack,
    evaluate_alerts,
    dispatch_notifications,
    replay_monitoring,
    ingest_production,
    publish_forecasts,
    audit_forecasts,
    merge_scenarios,
    backtest,
    estimate_bands,
    issue_forecasts,
)
