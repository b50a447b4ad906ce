"""HTTP request extraction from the raw connection log, and traffic reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    utc_day,
)
from wellpulse.functions.text import extract_query_parameter, extract_url_path
from wellpulse.operators.rows import (
    count_distinct_keys,
    deduplicate_by_key,
    union_by_name,
)

# The service's routes. Unmatched paths share one label to keep series cardinality bounded.
FORECAST_ROUTE = "/api/v1/forecast"
WELLS_ROUTE = "/api/v1/wells"
DEBUG_ROUTE = "/api/v1/_debug/error"
METRICS_ROUTE = "/metrics"
UNMATCHED_ENDPOINT = "<unmatched>"

STATUS_WITHOUT_RESPONSE = 500
LATENCY_TARGET_S = 5
MAX_COLLECTOR_DELAY_S = 600

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14


def extract_requests(log: DataFrame) -> DataFrame:
    """Filter the log to HTTP requests, excluding metrics scrapes, and add their labels.

    Adds ``endpoint``, ``latency_us``, the UTC ``day`` and the numeric ``status``, and casts
    ``status_code`` to a string label. Supports streaming input and keeps duplicates; see
    ``deduplicate_requests``.
    """
    path = extract_url_path("url")
    status = F.coalesce("status_code", F.lit(STATUS_WITHOUT_RESPONSE))
    is_known_route = path.isin(FORECAST_ROUTE, WELLS_ROUTE, DEBUG_ROUTE)
    return log.filter(
        (F.col("scope_type") == "http") & (path != METRICS_ROUTE)
    ).withColumns(
        {
            "endpoint": F.when(is_known_route, path).otherwise(UNMATCHED_ENDPOINT),
            "status": status,
            "status_code": status.cast("string"),
            "latency_us": micros_between("started_at", "ts"),
            "day": utc_day("ts"),
        }
    )


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and ``columns``, deduplicated by ``request_id``."""
    return deduplicate_by_key(requests, "request_id", *columns)


def count_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Count distinct requests as ``n``, grouped by ``columns``."""
    return count_distinct_keys(requests, "request_id", *columns)


def is_error() -> Column:
    """Return whether a request failed with a client or server error."""
    return F.col("status") >= 400


def is_server_error() -> Column:
    """Return whether a request failed with a server error (5xx)."""
    return F.col("status").between(500, 599)


def is_slow() -> Column:
    """Return whether a request exceeded the latency target."""
    return F.col("latency_us") > LATENCY_TARGET_S * MICROS_PER_SECOND


def collector_delay_s() -> Column:
    """Return the delay in seconds between a record's event time and arrival at the collector."""
    return micros_between("ts", "logged_at") / MICROS_PER_SECOND


def is_late() -> Column:
    """Return whether a record reached the collector too late for the live counters."""
    return collector_delay_s() > MAX_COLLECTOR_DELAY_S


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and select the fields used by the instrumentation."""
    return deduplicate_requests(
        requests,
        "ts",
        "instance",
        "method",
        "endpoint",
        "status_code",
        is_error().alias("is_error"),
        (F.col("latency_us") / MICROS_PER_SECOND).alias("latency_s"),
        "caller_id",
    )


def endpoint_cardinality(requests: DataFrame) -> DataFrame:
    """Count distinct URLs and paths per method and endpoint, and find the most frequent path."""
    labels = ["method", "endpoint"]
    most_frequent = F.min(F.struct((-F.col("hits")).alias("rank"), "path"))
    return (
        count_requests(requests, *labels, "url")
        .groupBy(*labels, extract_url_path("url").alias("path"))
        .agg(F.sum("n").alias("hits"), F.count("*").alias("urls"))
        .groupBy(*labels)
        .agg(
            F.sum("hits").alias("requests"),
            F.sum("urls").alias("distinct_urls"),
            F.count("*").alias("distinct_paths"),
            most_frequent["path"].alias("top_path"),
            F.max("hits").alias("top_path_requests"),
        )
    )


def raw_label_cardinality(log: DataFrame) -> DataFrame:
    """Estimate distinct URLs, paths and callers per day, plus an overall row with a null ``day``.

    The overall row merges the daily sketches, so the log is read once and never shuffled.
    """
    values = {
        "urls": F.col("url"),
        "paths": extract_url_path("url"),
        "callers": F.col("caller_id"),
    }
    # HLL sketches ignore empty strings, which must be counted here, so hash the values first.
    hashes = {
        name: F.when(value.isNotNull(), F.xxhash64(value))
        for name, value in values.items()
    }
    daily = (
        log.filter(F.col("scope_type") == "http")
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            *(
                F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in hashes.items()
            )
        )
    )
    overall = daily.agg(*(F.hll_union_agg(name).alias(name) for name in values))
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in values]
    return union_by_name([daily, overall]).select("day", *estimates)


def forecasts_per_hour(requests: DataFrame) -> DataFrame:
    """Count forecast requests per hour and outcome (success or error), with running totals."""
    outcome = F.when(is_error(), "error").otherwise("success").alias("status")
    hour = floor_time("ts", HOUR_S).alias("hour_start")
    status_window = Window.partitionBy("status").orderBy("hour_start")
    return (
        count_requests(
            requests.filter(F.col("endpoint") == FORECAST_ROUTE), hour, outcome
        )
        .withColumnRenamed("n", "forecasts")
        .withColumn("per_second", F.col("forecasts") / HOUR_S)
        .withColumn("running_total", F.sum("forecasts").over(status_window))
    )


def external_usage(requests: DataFrame, callers: DataFrame) -> DataFrame:
    """Compute each external caller's daily count and share of forecast and wells requests."""
    business_requests = requests.filter(
        F.col("endpoint").isin(FORECAST_ROUTE, WELLS_ROUTE)
    )
    is_forecast = (F.col("endpoint") == FORECAST_ROUTE).alias("is_forecast")
    usage = (
        count_requests(
            business_requests,
            "day",
            "caller_id",
            is_forecast,
            is_error().alias("failed"),
        )
        .groupBy("day", "caller_id")
        .agg(
            F.sum("n").alias("calls"),
            F.expr("sum(if(is_forecast, n, 0)) AS forecast_calls"),
            F.expr("sum(if(failed, n, 0)) AS failed_calls"),
        )
        .join(callers.filter("is_external"), "caller_id")
    )
    daily_totals = usage.groupBy("day").agg(F.sum("calls").alias("day_calls"))
    return usage.join(daily_totals, "day").select(
        "day",
        "caller_id",
        "caller_name",
        "calls",
        "forecast_calls",
        "failed_calls",
        (F.col("calls") / F.col("day_calls")).alias("day_share"),
    )


def find_heavy_hitter_wells(requests: DataFrame, min_share_pct: float = 1) -> DataFrame:
    """Find wells with at least ``min_share_pct`` percent of the forecast requests that name a well.

    Deduplication already requires the one large shuffle, so counts are exact, not approximate.
    """
    forecasts = requests.filter(F.col("endpoint") == FORECAST_ROUTE)
    per_well = count_requests(
        forecasts, extract_query_parameter("url", "id_well").alias("id_well")
    ).selectExpr("id_well", "if(id_well != '', n, 0) AS requests")
    total = per_well.agg(F.sum("requests")).scalar()
    return per_well.filter(
        (F.col("requests") > 0) & (100 * F.col("requests") >= min_share_pct * total)
    )
