"""Queries for alert rules and the notifications they trigger.

Each rule query returns one row per evaluation step at which the condition is true, with
``active_since`` and ``state`` (pending or firing).
"""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.config.alerting import load_routes, load_rules
from wellpulse.jobs import alerts as jobs
from wellpulse.jobs.monitoring import replay
from wellpulse.operators.rows import deduplicate_by_key
from wellpulse.operators.spans import time_span
from wellpulse.plans import notifications
from wellpulse.plans.rules import rule_states
from wellpulse.sources.inputs import ALERT_FEED, METRIC_SAMPLES, REQUEST_LOG
from wellpulse.sources.store import create_scratch_store


def alert_service_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an API instance is down for one minute."""
    return _load_rule_states(spark, data_dir, "alert_service_down")


def alert_service_down_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an API instance is down, or no instance reports data, for one minute."""
    return _load_rule_states(spark, data_dir, "alert_service_down_nodata")


def alert_low_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an API instance's 24-hour uptime is below 99.5% for five minutes."""
    return _load_rule_states(spark, data_dir, "alert_low_uptime")


def alert_forecast_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when the forecast route's p99 latency exceeds five seconds for two minutes."""
    return _load_rule_states(spark, data_dir, "alert_forecast_latency")


def alert_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when server errors exceed 1% of requests for two minutes."""
    return _load_rule_states(spark, data_dir, "alert_error_rate")


def alert_host_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a host's CPU usage exceeds 80% for five minutes."""
    return _load_rule_states(spark, data_dir, "alert_host_cpu")


def alert_host_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a host's memory usage exceeds 85% for five minutes."""
    return _load_rule_states(spark, data_dir, "alert_host_memory")


def alert_scrape_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when scrapes of a target in any job fail for two minutes."""
    return _load_rule_states(spark, data_dir, "alert_scrape_failed")


def alert_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all rules and return the stored pending and firing alerts with their labels."""
    store = create_scratch_store(spark, "alerts")
    jobs.evaluate_rules(
        store, METRIC_SAMPLES.read(spark, data_dir), load_rules().values()
    )
    return store.read(jobs.ALERTS).drop("alertname", "summary", "description")


def rule_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all rules on the samples, route the alerts and return the stored notifications."""
    samples = METRIC_SAMPLES.read(spark, data_dir)
    store = create_scratch_store(spark, "alerts")
    jobs.evaluate_rules(store, samples, load_rules().values(), load_routes())
    return jobs.read_notifications(store)


def alert_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each incoming alert's summary using its labels and value."""
    return notifications.render_summaries(ALERT_FEED.read(spark, data_dir))


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming alert's route with its inherited receiver and timing settings."""
    routed = notifications.route_alerts(ALERT_FEED.read(spark, data_dir), load_routes())
    return deduplicate_by_key(
        routed, "alert_id", "route", *notifications.ROUTE_SETTINGS
    )


def notification_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title and text for each group of alerts active at a five-minute boundary."""
    feed = ALERT_FEED.read(spark, data_dir)
    alerts = notifications.group_alerts(
        feed, load_routes(), time_span(feed, "starts_at").last
    )
    return notifications.build_payloads(alerts.distinct())


def notification_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch incoming alerts and return the stored notifications with their time and reason."""
    store = create_scratch_store(spark, "notifications")
    jobs.dispatch(store, ALERT_FEED.read(spark, data_dir), load_routes())
    return jobs.read_notifications(store)


def monitoring_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw requests through counters, samples and rules and return the notification lines."""
    store = create_scratch_store(spark, "monitoring")
    replay(
        store, REQUEST_LOG.read(spark, data_dir), load_rules().values(), load_routes()
    )
    return jobs.read_notification_lines(store)


def _load_rule_states(spark: SparkSession, data_dir: str, rule_id: str) -> DataFrame:
    return rule_states(METRIC_SAMPLES.read(spark, data_dir), load_rules()[rule_id])
