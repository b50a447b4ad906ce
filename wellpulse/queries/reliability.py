"""Queries for service level objectives (SLOs), outages and incident impact."""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.plans import reliability
from wellpulse.plans.requests import extract_requests
from wellpulse.sources.inputs import (
    ALERT_FEED,
    METRIC_SAMPLES,
    REQUEST_LOG,
    SCRAPE_TARGETS,
)


def daily_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily forecast latency, server errors and uptime, with any missed SLOs."""
    requests = extract_requests(REQUEST_LOG.read(spark, data_dir))
    return reliability.daily_kpis(requests, METRIC_SAMPLES.read(spark, data_dir))


def availability_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily API availability per environment, inside and outside operating hours."""
    samples = METRIC_SAMPLES.read(spark, data_dir)
    return reliability.availability(samples, SCRAPE_TARGETS.read(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's outages with their start, duration and recovery."""
    return reliability.detect_outages(METRIC_SAMPLES.read(spark, data_dir))


def latency_by_host_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request latency grouped by host memory usage at request time."""
    return reliability.latency_by_memory(
        extract_requests(REQUEST_LOG.read(spark, data_dir)),
        METRIC_SAMPLES.read(spark, data_dir),
        SCRAPE_TARGETS.read(spark, data_dir),
    )


def alert_request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and clients on each alert's instance while the alert was active."""
    requests = extract_requests(REQUEST_LOG.read(spark, data_dir))
    return reliability.alert_impact(ALERT_FEED.read(spark, data_dir), requests)


def alert_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert noise per rule: alert count, flaps, active time and peak concurrent alerts."""
    return reliability.alert_noise(ALERT_FEED.read(spark, data_dir))
