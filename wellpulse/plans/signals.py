"""Signals for dashboards and alert rules, computed as vectors from metric samples.

Functions also accept chunks in place of samples, so samples can be packed once and reused.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import DAY_S, MINUTE_S
from wellpulse.operators.chunks import pack_chunks
from wellpulse.operators.quantiles import bucket_percentiles
from wellpulse.operators.ranges import WINDOW_S, latest_value, mean_over_time, rate
from wellpulse.operators.series import (
    TARGET_LABELS,
    label_equals,
    label_matches,
    selector,
    has_no_optional_labels,
)
from wellpulse.operators.spans import Span
from wellpulse.operators.vectors import aggregate, pivot_series
from wellpulse.plans.instrumentation import API_JOB, LATENCY_BUCKET, REQUESTS_TOTAL
from wellpulse.plans.requests import FORECAST_ROUTE

# Node exporter job and metric names.
HOST_JOB = "node-exporter"
CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
DISK_READ = "node_disk_read_bytes_total"
DISK_WRITTEN = "node_disk_written_bytes_total"
DISK_BUSY = "node_disk_io_time_seconds_total"

SERVER_ERROR_CODES = "5.."


def is_up() -> Column:
    """Match each target's own ``up`` series."""
    return selector("up") & has_no_optional_labels()


def is_api_up() -> Column:
    """Match the ``up`` series of API instances."""
    return is_up() & label_equals("job", API_JOB)


def is_request_count() -> Column:
    """Match the request counters."""
    return selector(REQUESTS_TOTAL)


def is_forecast_bucket() -> Column:
    """Match the latency histogram buckets of the forecast route."""
    return selector(LATENCY_BUCKET, endpoint=FORECAST_ROUTE)


def is_idle_time() -> Column:
    """Match the hosts' per-core CPU idle-time counters."""
    return selector(CPU_SECONDS, job=HOST_JOB, mode="idle")


def is_memory_gauge() -> Column:
    """Match the hosts' total and available memory gauges."""
    is_memory = F.col("metric").isin(MEMORY_TOTAL, MEMORY_AVAILABLE)
    return is_memory & label_equals("job", HOST_JOB) & has_no_optional_labels()


def target_up(samples: DataFrame) -> DataFrame:
    """Return the latest scrape status per job and instance."""
    return latest_value(samples.filter(is_up()), TARGET_LABELS).drop("sample_ts")


def api_up(samples: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Return the latest scrape status per API instance."""
    return latest_value(samples.filter(is_api_up()), ["instance"], window_s).drop(
        "sample_ts"
    )


def api_uptime(samples: DataFrame, span: Span) -> DataFrame:
    """Compute each API instance's scrape success ratio over a rolling 24-hour window."""
    return mean_over_time(samples.filter(is_api_up()), ["instance"], DAY_S, span)


def request_rate(
    samples: DataFrame, by: Sequence[str] = (), window_s: int = WINDOW_S
) -> DataFrame:
    """Compute requests per second, summed by the labels in ``by``."""
    return aggregate(rate(samples.filter(is_request_count()), by, window_s), F.sum, by)


def request_outcome_rates(
    samples: DataFrame, keep_labels: Sequence[str] = ()
) -> DataFrame:
    """Compute the rate of each request counter, flagging server error counters as ``failed``."""
    is_error = label_matches("status_code", SERVER_ERROR_CODES)
    counters = pack_chunks(samples.filter(is_request_count()), WINDOW_S).withColumn(
        "failed", is_error
    )
    return rate(counters, [*keep_labels, "failed"])


def server_error_rates(samples: DataFrame) -> DataFrame:
    """Compute ``requests`` and ``errors`` per second; ``errors`` is null without a 5xx series."""
    rates = request_outcome_rates(samples)
    return pivot_series(rates, [], errors=F.col("failed"), requests=F.lit(True))


def server_error_ratio(samples: DataFrame) -> DataFrame:
    """Compute the ratio of server errors to requests; null with no 5xx series or no traffic."""
    rates = server_error_rates(samples)
    return rates.selectExpr("eval_ts", "try_divide(errors, requests) AS value")


def latency_percentiles(
    samples: DataFrame, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute five-minute latency percentiles in a single pass, grouped by the labels in ``by``."""
    rates = rate(samples.filter(selector(LATENCY_BUCKET)), [*by, "le"]).fillna(
        "", list(by)
    )
    return bucket_percentiles(rates, [*by, "eval_ts"], percentiles)


def forecast_latency_p99(samples: DataFrame) -> DataFrame:
    """Compute the p99 latency of the forecast route."""
    percentiles = latency_percentiles(samples.filter(is_forecast_bucket()), [99])
    return percentiles.withColumnRenamed("p99", "value")


def host_cpu(samples: DataFrame) -> DataFrame:
    """Compute each host's CPU usage as the percentage of non-idle time across its cores."""
    idle_ratio = aggregate(
        rate(samples.filter(is_idle_time()), ["instance"]), F.avg, ["instance"]
    )
    return idle_ratio.withColumn("value", 100 - F.col("value") * 100)


def used_percent(total: Column, available: Column) -> Column:
    """Return the percentage of memory in use, or null if the total is 0."""
    return F.try_divide(total - available, total) * 100


def host_memory(samples: DataFrame) -> DataFrame:
    """Compute each host's memory usage percentage at steps where both gauges have a value."""
    gauges = latest_value(samples.filter(is_memory_gauge()), ["metric", "instance"])
    selectors = {
        "total": selector(MEMORY_TOTAL),
        "available": selector(MEMORY_AVAILABLE),
    }
    usage_pct = used_percent(F.col("total"), F.col("available"))
    return (
        pivot_series(gauges, ["instance"], **selectors)
        .filter("total IS NOT NULL AND available IS NOT NULL")
        .select("instance", "eval_ts", usage_pct.alias("value"))
    )


@dataclass(frozen=True)
class Signal:
    """A metric vector that an alert rule can evaluate.

    ``compute`` takes the samples and the span of evaluation steps. It depends only on samples
    matched by ``reads`` within a lookback of ``reach_s`` seconds. A ``bounded`` signal is evaluated
    only between the first and last known samples, because it would treat missing data outside
    that range as meaningful. Results are per instance unless ``service_wide`` is set.
    """

    compute: Callable[[DataFrame, Span], DataFrame]
    reads: Callable[[], Column]
    reach_s: int = WINDOW_S
    bounded: bool = False
    service_wide: bool = False


SIGNALS = {
    "api_up": Signal(lambda samples, _: api_up(samples), is_api_up),
    "api_up_last_minute": Signal(
        lambda samples, _: api_up(samples, MINUTE_S), is_api_up, MINUTE_S, bounded=True
    ),
    "api_uptime_24h": Signal(api_uptime, is_api_up, DAY_S, bounded=True),
    "target_up": Signal(lambda samples, _: target_up(samples), is_up),
    "forecast_latency_p99": Signal(
        lambda samples, _: forecast_latency_p99(samples),
        is_forecast_bucket,
        service_wide=True,
    ),
    "server_error_ratio": Signal(
        lambda samples, _: server_error_ratio(samples),
        is_request_count,
        service_wide=True,
    ),
    "host_cpu_pct": Signal(lambda samples, _: host_cpu(samples), is_idle_time),
    "host_memory_pct": Signal(lambda samples, _: host_memory(samples), is_memory_gauge),
}
