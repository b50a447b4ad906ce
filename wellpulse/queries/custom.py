"""Queries that run the example configuration of custom rules and panels."""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.config.custom import (
    load_custom_panels,
    load_custom_routes,
    load_custom_rules,
)
from wellpulse.functions.clock import MICROS_PER_SECOND, MINUTE_S
from wellpulse.jobs import custom as jobs
from wellpulse.operators.spans import time_span
from wellpulse.plans.custom import union_sample_feeds
from wellpulse.sources.inputs import read_monitoring_inputs
from wellpulse.sources.store import create_scratch_store

NO_DATA_DURATION_S = 15 * MINUTE_S


def configured_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the custom rules until 15 minutes after the last sample and return the alerts."""
    exported, scrapes, targets = read_monitoring_inputs(spark, data_dir)
    store = create_scratch_store(spark, "custom-alerts")
    samples = union_sample_feeds(exported, scrapes, targets)
    until = time_span(samples).last + NO_DATA_DURATION_S * MICROS_PER_SECOND
    jobs.evaluate_rules(
        store, samples, targets, load_custom_rules(), load_custom_routes(), until
    )
    return store.read(jobs.ALERTS)


def configured_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the custom panels and return the stored series with their labels and legends."""
    exported, scrapes, targets = read_monitoring_inputs(spark, data_dir)
    store = create_scratch_store(spark, "custom-panels")
    samples = union_sample_feeds(exported, scrapes, targets)
    jobs.refresh_panels(store, samples, targets, load_custom_panels())
    return store.read(jobs.PANELS)
