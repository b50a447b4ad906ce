"""Jobs that load samples from scraped text or another store into day-partitioned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import DAY_S, HOUR_S, floor_period_index
from wellpulse.operators.series import EXTRA_LABELS, SERIES, with_extra_labels
from wellpulse.operators.spans import MIN_MICROS, Span, time_span
from wellpulse.plans.scrapes import to_series, malformed_lines, parse_samples
from wellpulse.sources.inputs import METRIC_SAMPLES
from wellpulse.sources.merges import (
    filter_new_rows,
    append_new,
    get_overlapping_partitions,
    read_time_range,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

RETENTION_DAYS = 15

# External labels that identify which installation a sample came from.
MONITOR = "wellpulse"
ENVIRONMENT = "production"

SCRAPE_LINE_KEY = ("scrape_id", "line_no")
_TARGET_LABELS_SCHEMA = "service string, env string, component string"
SCRAPED_SAMPLES = Table(
    "scraped_samples",
    f"""scrape_id bigint, line_no int, metric string, labels array<string>, value double,
    job string, instance string, ts timestamp, {_TARGET_LABELS_SCHEMA}, monitor string, environment string""",
    SCRAPE_LINE_KEY,
    DayPartitioner("ts"),
    ("metric",),
)
QUARANTINE = Table(
    "malformed_lines",
    "scrape_id bigint, line_no int, job string, instance string, ts timestamp, line string",
    SCRAPE_LINE_KEY,
    DayPartitioner("ts"),
)
SAMPLES = Table(
    METRIC_SAMPLES.name,
    f"{METRIC_SAMPLES.schema}, {EXTRA_LABELS} array<string>, {_TARGET_LABELS_SCHEMA}",
    (*SERIES, EXTRA_LABELS, "ts"),
    DayPartitioner("ts"),
    ("metric",),
)


def ingest_scrapes(
    store: Store,
    scrapes: DataFrame,
    targets: DataFrame,
    monitor: str = MONITOR,
    environment: str = ENVIRONMENT,
) -> None:
    """Parse scrapes, append samples that are not yet stored, and quarantine malformed lines."""
    append_new(store, QUARANTINE, malformed_lines(scrapes))
    external_labels = {"monitor": F.lit(monitor), "environment": F.lit(environment)}
    samples = parse_samples(scrapes.distinct(), targets).withColumns(external_labels)
    store.append(
        SCRAPED_SAMPLES, filter_new_rows(store, SCRAPED_SAMPLES, samples, like=scrapes)
    )


def merge_scraped(
    store: Store, scrape_span: Span, retention_days: int = RETENTION_DAYS
) -> None:
    """Merge the samples scraped within ``scrape_span`` into the stored series."""
    merge_samples(
        store,
        to_series(read_time_range(store, SCRAPED_SAMPLES, scrape_span)),
        retention_days,
    )


def merge_samples(
    store: Store, samples: DataFrame, retention_days: int = RETENTION_DAYS
) -> None:
    """Append new samples within the retention window, deduplicated by series and timestamp."""
    retention_span = _get_retention_span(store, retention_days, time_span(samples).last)
    series_hour_key = (*SERIES, EXTRA_LABELS, floor_period_index("ts", HOUR_S))
    append_new(
        store,
        SAMPLES,
        with_extra_labels(samples).filter(retention_span.covers("ts")),
        series_hour_key,
    )


def read_retained_samples(
    store: Store, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Read samples within ``retention_days`` of the latest one, pruning expired partitions."""
    return read_time_range(store, SAMPLES, _get_retention_span(store, retention_days))


def list_expired_partitions(
    store: Store, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Return the paths of fully expired partitions, which are unreferenced and safe to delete."""
    retained_days = get_overlapping_partitions(
        store, SAMPLES, _get_retention_span(store, retention_days)
    )
    return [
        store.folder(SAMPLES, day)
        for day in store.partitions(SAMPLES)
        if day not in retained_days
    ]


def _get_retention_span(
    store: Store, retention_days: int, latest_micros: int = MIN_MICROS
) -> Span:
    if latest_partition := store.partitions(SAMPLES)[-1:]:
        latest_micros = max(
            latest_micros, time_span(store.read(SAMPLES, latest_partition)).last
        )
    return Span(first=latest_micros).reaching_back(retention_days * DAY_S)
