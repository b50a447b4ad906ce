"""Reconstruct an API process's metrics from its requests.

A process counts requests and errors by method, endpoint and status, and keeps a cumulative
latency histogram by method and endpoint. All metrics reset when the process restarts.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    ceil_period_index,
    floor_period_index,
    period_start,
)
from wellpulse.functions.exposition import format_sample_line
from wellpulse.operators.quantiles import bucket_percentiles, exact_percentiles
from wellpulse.operators.rows import explode_range
from wellpulse.operators.sequences import with_window_columns
from wellpulse.plans.requests import deduplicate_requests

SCRAPE_INTERVAL_S = 15
API_JOB = "api"

# Metric names, and the inclusive upper bounds of the latency buckets in seconds.
REQUESTS_TOTAL = "http_requests_total"
ERRORS_TOTAL = "http_request_errors_total"
LATENCY = "http_request_latency_seconds"
LATENCY_BUCKET = f"{LATENCY}_bucket"
LATENCY_COUNT = f"{LATENCY}_count"
LATENCY_SUM = f"{LATENCY}_sum"
BUCKET_BOUNDS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, math.inf)
BUCKET_COLUMNS = tuple(f"bucket_{n}" for n in range(len(BUCKET_BOUNDS)))

FAMILIES = {
    REQUESTS_TOTAL: ("counter", "Requests handled."),
    ERRORS_TOTAL: ("counter", "Requests that ended in a status of 400 or above."),
    LATENCY: ("histogram", "Seconds taken to handle a request."),
}

PROCESS_KEY = ("instance", "process_start")
HISTOGRAM_KEY = (*PROCESS_KEY, "method", "endpoint")
COUNTER_KEY = (*HISTOGRAM_KEY, "status_code")
PERCENTILES = (50, 95, 99)


def bucket_conditions() -> dict[str, Column]:
    """Map each bucket's column name to its latency predicate, in ascending bucket order."""
    latency_s = F.col("latency_us") / MICROS_PER_SECOND
    return {
        name: latency_s <= bound for name, bound in zip(BUCKET_COLUMNS, BUCKET_BOUNDS)
    }


def unpivot_buckets(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the columns named by ``bucket_conditions`` into rows of ``le`` and ``value``."""
    pairs = ", ".join(
        f"double('{le}'), {name}" for name, le in zip(BUCKET_COLUMNS, BUCKET_BOUNDS)
    )
    return df.selectExpr(
        *id_cols, f"stack({len(BUCKET_BOUNDS)}, {pairs}) AS (le, value)"
    )


def final_series(requests: DataFrame) -> DataFrame:
    """Compute the final value of every series per process in a single pass over the requests."""
    buckets = bucket_conditions()
    histograms = (
        deduplicate_requests(requests, *HISTOGRAM_KEY, "status", "latency_us")
        .groupBy(*HISTOGRAM_KEY, "status")
        .agg(
            F.count("*").alias("n"),
            F.sum("latency_us").alias("latency_us"),
            *(F.count_if(condition).alias(name) for name, condition in buckets.items()),
        )
        .groupBy(*HISTOGRAM_KEY)
        .agg(
            F.collect_list(F.struct("status", "n")).alias("per_status"),
            *(F.sum(name).alias(name) for name in ["n", "latency_us", *buckets]),
        )
    )

    def build_series(
        metric: str,
        value: Column,
        status: Column | None = None,
        le: float | None = None,
    ):
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(status).cast("string").alias("status_code"),
            F.lit(le).cast("double").alias("le"),
            value.cast("double").alias("value"),
        )

    error_counts = F.filter("per_status", lambda count: count.status >= 400)
    bounds = zip(BUCKET_COLUMNS, BUCKET_BOUNDS)
    all_series = F.concat(
        F.transform(
            "per_status",
            lambda count: build_series(REQUESTS_TOTAL, count.n, count.status),
        ),
        F.transform(
            error_counts,
            lambda count: build_series(ERRORS_TOTAL, count.n, count.status),
        ),
        F.array(
            *(build_series(LATENCY_BUCKET, F.col(name), le=le) for name, le in bounds),
            build_series(LATENCY_COUNT, F.col("n")),
            build_series(LATENCY_SUM, F.col("latency_us") / MICROS_PER_SECOND),
        ),
    )
    return histograms.select(*HISTOGRAM_KEY, F.inline(all_series)).select(
        *PROCESS_KEY, "metric", "method", "endpoint", "status_code", "le", "value"
    )


def exposition_lines(series: DataFrame) -> DataFrame:
    """Render the exposition text of each instance's latest process, one numbered ``line`` per row.

    Each metric family is grouped after its HELP and TYPE comments, with buckets in ascending order.
    """
    newest_first = Window.partitionBy("instance").orderBy(F.desc("process_start"))
    metric, le = F.col("metric"), F.col("le")
    labels = {name: F.col(name) for name in ("method", "endpoint", "status_code")}
    labels["le"] = F.when(le == math.inf, "+Inf").otherwise(le.cast("string"))
    value_text = F.when(
        metric == LATENCY_SUM, F.expr("string(cast(value AS decimal(38, 6)))")
    )
    value_text = value_text.otherwise(F.expr("string(cast(value AS decimal(38, 1)))"))

    family = F.when(metric.startswith(LATENCY), LATENCY).otherwise(metric)
    headers = [
        [f"# HELP {n} {text}", f"# TYPE {n} {kind}"]
        for n, (kind, text) in FAMILIES.items()
    ]
    headers_by_family = F.map_from_arrays(F.lit(list(FAMILIES)), F.lit(headers))
    output_order = Window.partitionBy("instance").orderBy(
        "family", "endpoint", "method", "metric", "le", "status_code"
    )
    sample = F.array(format_sample_line(metric, labels, value_text))
    lines = F.when(
        F.lag("family").over(output_order) == F.col("family"), sample
    ).otherwise(F.concat(headers_by_family[F.col("family")], sample))
    return (
        series.withColumn("age", F.rank().over(newest_first))
        .filter("age = 1")
        .withColumn("family", family)
        .select(
            "instance",
            F.row_number().over(output_order).alias("sample"),
            lines.alias("lines"),
        )
        .select("instance", "sample", F.posexplode("lines").alias("offset", "line"))
        .selectExpr(
            "instance",
            "row_number() OVER (PARTITION BY instance ORDER BY sample, offset) AS line_no",
            "line",
        )
    )


def counter_history(requests: DataFrame) -> DataFrame:
    """Return each request with its counter's value immediately after that request."""
    return with_window_columns(
        deduplicate_requests(requests, *COUNTER_KEY, "ts"),
        COUNTER_KEY,
        floor_period_index("ts", MINUTE_S),
        ["ts", "request_id"],
        totals={"counter_value": F.lit(1)},
    )


def scraped_counters(requests: DataFrame) -> DataFrame:
    """Simulate the ``value`` scraped from each request counter at every ``tick``."""
    return _simulate_scrapes(
        deduplicate_requests(requests, *COUNTER_KEY, "ts"), {"value": F.lit(True)}
    )


def scraped_samples(requests: DataFrame) -> DataFrame:
    """Simulate scraped counter and bucket samples. Expects deduplicated requests."""
    # Count each request with and without its status, since a counter equals a histogram's total.
    exploded = requests.withColumn(
        "status_code", F.expr("explode(array(status_code, NULL))")
    )
    return (
        unpivot_buckets(
            _simulate_scrapes(exploded, bucket_conditions()), *COUNTER_KEY, "tick"
        )
        .filter("status_code IS NULL OR le = double('inf')")
        .selectExpr(
            f"if(status_code IS NULL, '{LATENCY_BUCKET}', '{REQUESTS_TOTAL}') AS metric",
            f"'{API_JOB}' AS job",
            *COUNTER_KEY,
            "if(status_code IS NULL, le, NULL) AS le",
            "tick AS ts",
            "double(value) AS value",
        )
    )


def _simulate_scrapes(
    requests: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute a cumulative count for each of ``conditions`` per counter and scrape tick.

    Ticks run from the counter's first request to its process's last request. Only ticks with
    requests are shuffled; idle ticks are forward-filled in the final step.
    """
    active_ticks = requests.groupBy(
        *COUNTER_KEY, ceil_period_index("ts", SCRAPE_INTERVAL_S).alias("busy")
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    hour = F.floor(F.col("busy") / (HOUR_S // SCRAPE_INTERVAL_S))
    totals = {name: F.col(name) for name in conditions}
    # Reference the counts so Spark reuses their shuffle for the last ticks instead of rescanning.
    last_ticks = (
        active_ticks.filter(sum(totals.values()) > 0)
        .groupBy(*PROCESS_KEY)
        .agg(F.max("busy").alias("end"))
    )
    cumulative = with_window_columns(
        active_ticks, COUNTER_KEY, hour, ["busy"], totals=totals, following=[]
    )
    fill_until = F.coalesce(F.col("following.busy") - 1, "end")
    ticks = explode_range(
        cumulative.join(last_ticks, list(PROCESS_KEY)),
        F.col("busy"),
        fill_until,
        "tick",
    )
    tick = period_start(F.col("tick"), SCRAPE_INTERVAL_S).alias("tick")
    return ticks.select(*COUNTER_KEY, tick, *conditions)


def approx_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily latency percentiles per endpoint, with rank error at most ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    percentile_cols = [
        (F.col("sketch")[i] / MICROS_PER_SECOND).alias(f"p{p}")
        for i, p in enumerate(PERCENTILES)
    ]
    return (
        deduplicate_requests(requests, "day", "endpoint", "latency_us")
        .groupBy("day", "endpoint")
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx("latency_us", quantiles, accuracy).alias("sketch"),
        )
        .select("day", "endpoint", "requests", *percentile_cols)
    )


def bucket_accuracy(requests: DataFrame) -> DataFrame:
    """Compare exact daily latency percentiles per endpoint with their histogram estimates."""
    keys = ["day", "endpoint"]
    latencies = deduplicate_requests(requests, *keys, "latency_us")
    histograms = latencies.groupBy(*keys).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in bucket_conditions().items()
        )
    )
    estimates = bucket_percentiles(
        unpivot_buckets(histograms, *keys), keys, PERCENTILES, tolerance=0
    )
    estimate = F.coalesce(
        *(F.when(F.col("percentile") == p, F.col(f"p{p}")) for p in PERCENTILES)
    )
    # An inner join would push null filters down into only some branches, causing separate scans.
    return (
        exact_percentiles(latencies, keys, "latency_us", PERCENTILES)
        .join(estimates, keys, "full")
        .select(
            *keys,
            "percentile",
            F.col("n").alias("requests"),
            (F.col("latency_us") / MICROS_PER_SECOND).alias("exact_s"),
            estimate.alias("estimate_s"),
        )
    )
