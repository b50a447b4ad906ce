"""Queries on scrapes and on the sample store."""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.jobs import samples as jobs
from wellpulse.operators.chunks import pack_chunks
from wellpulse.operators.ranges import WINDOW_S, latest_value, rate
from wellpulse.operators.series import SERIES, label_not_equals, label_matches, selector
from wellpulse.plans import inventory, scrapes
from wellpulse.plans.instrumentation import API_JOB, REQUESTS_TOTAL
from wellpulse.plans.requests import DEBUG_ROUTE
from wellpulse.plans.signals import SERVER_ERROR_CODES
from wellpulse.sources.inputs import METRIC_SAMPLES, SCRAPE_TARGETS, SCRAPES
from wellpulse.sources.store import create_scratch_store


def scrape_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scrapes and return the stored samples, including ``up`` and the target labels."""
    targets = SCRAPE_TARGETS.read(spark, data_dir)
    store = create_scratch_store(spark, "scraped")
    jobs.ingest_scrapes(store, SCRAPES.read(spark, data_dir), targets)
    return store.read(jobs.SCRAPED_SAMPLES).drop("monitor", "environment")


def scraped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scrape bodies into fully labeled samples for use in panels and rules."""
    targets = SCRAPE_TARGETS.read(spark, data_dir)
    parsed = scrapes.parse_samples(SCRAPES.read(spark, data_dir).distinct(), targets)
    return scrapes.to_series(parsed)


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business route's request total per scrape and its delta from the previous one."""
    return scrapes.request_total_changes(SCRAPES.read(spark, data_dir))


def up_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's ``up`` every 15 seconds, treating failed and missed scrapes as down."""
    return scrapes.up_per_slot(SCRAPES.read(spark, data_dir))


def sample_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored samples per day, job and metric after deduplication and retention."""
    store = create_scratch_store(spark, "samples")
    jobs.merge_samples(store, METRIC_SAMPLES.read(spark, data_dir))
    return inventory.summarize_samples(jobs.read_retained_samples(store))


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each label of a metric has fewer than 100 distinct values."""
    return inventory.label_cardinality(METRIC_SAMPLES.read(spark, data_dir))


def series_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the samples of the API's server-error counters, excluding the debug route."""
    is_selected = (
        selector(REQUESTS_TOTAL, job=API_JOB, device="")
        & label_matches("status_code", SERVER_ERROR_CODES)
        & label_not_equals("endpoint", DEBUG_ROUTE)
    )
    return METRIC_SAMPLES.read(spark, data_dir).filter(is_selected).distinct()


def instant_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series at 30-second steps, with a five-minute lookback."""
    chunks = pack_chunks(METRIC_SAMPLES.read(spark, data_dir), WINDOW_S, spread=True)
    return latest_value(chunks, SERIES)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute rate of each counter series, adjusted for counter resets."""
    counters = METRIC_SAMPLES.read(spark, data_dir).filter(inventory.is_counter())
    return rate(pack_chunks(counters, WINDOW_S, spread=True), SERIES).withColumnRenamed(
        "value", "rate"
    )


def process_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect process and machine restarts from counter resets."""
    return inventory.detect_restarts(METRIC_SAMPLES.read(spark, data_dir))
