"""Queries on the raw request log: traffic statistics and derived instrumentation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpulse.jobs import requests as jobs
from wellpulse.plans import instrumentation, requests
from wellpulse.sources.inputs import API_CALLERS, REQUEST_LOG
from wellpulse.sources.store import create_scratch_store


def request_log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return normalized HTTP requests with their endpoint, status label and latency."""
    store = create_scratch_store(spark, "requests")
    jobs.store_requests(store, REQUEST_LOG.read(spark, data_dir))
    return store.read(jobs.REQUESTS)


def request_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the request counter, error counter and latency histogram per process."""
    store = create_scratch_store(spark, "metrics")
    jobs.store_metrics(store, REQUEST_LOG.read(spark, data_dir))
    return store.read(jobs.METRICS)


def metrics_exposition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each API instance's metrics in exposition format and return the sample lines."""
    store = create_scratch_store(spark, "exposition")
    jobs.export_metrics(store, REQUEST_LOG.read(spark, data_dir))
    lines = store.read(jobs.EXPOSITION_LINES)
    return lines.filter(~F.col("line").startswith("#")).select("instance", "line")


def endpoint_templating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw URL and path cardinality and the most requested path per endpoint label."""
    return requests.endpoint_cardinality(_load_requests(spark, data_dir))


def counter_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request counter after each request, starting over at 1 on a process restart."""
    return instrumentation.counter_history(_load_requests(spark, data_dir))


def scrape_grid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate scraping the request counters every 15 seconds and return the samples."""
    return instrumentation.scraped_counters(_load_requests(spark, data_dir))


def forecasts_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed forecast requests per hour, with running totals."""
    return requests.forecasts_per_hour(_load_requests(spark, data_dir))


def api_usage_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integration KPI: daily forecast and well requests per external system."""
    return requests.external_usage(
        _load_requests(spark, data_dir), API_CALLERS.read(spark, data_dir)
    )


def bucket_quantile_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact latency percentiles with histogram estimates to assess bucket accuracy."""
    return instrumentation.bucket_accuracy(_load_requests(spark, data_dir))


def approx_daily_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of raw URLs, paths and callers if they were used as labels."""
    return requests.raw_label_cardinality(REQUEST_LOG.read(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per endpoint from the raw requests."""
    return instrumentation.approx_percentiles(_load_requests(spark, data_dir))


def heavy_requested_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells that appear in at least one percent of forecast requests."""
    return requests.find_heavy_hitter_wells(_load_requests(spark, data_dir))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.extract_requests(REQUEST_LOG.read(spark, data_dir))
