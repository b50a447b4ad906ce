"""Reports on SLO compliance and incident impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_period_index,
    seconds_between,
    add_seconds,
    utc_day,
)
from wellpulse.functions.numbers import is_finite, round_for_comparison
from wellpulse.operators.asof import with_latest_reading
from wellpulse.operators.chunks import BLOCK_S
from wellpulse.operators.intervals import (
    TILES_PER_ROW,
    overlap_summary,
    count_events_in_intervals,
)
from wellpulse.operators.quantiles import exact_percentiles
from wellpulse.operators.ranges import WINDOW_S
from wellpulse.operators.rows import (
    deduplicate_by_key,
    union_by_name,
    estimate_shuffle_partitions,
)
from wellpulse.operators.series import TARGET_LABELS, with_series_id, selector
from wellpulse.plans import signals
from wellpulse.plans.instrumentation import API_JOB
from wellpulse.plans.notifications import is_ever_active
from wellpulse.plans.panels import COLORS
from wellpulse.plans.requests import (
    FORECAST_ROUTE,
    LATENCY_TARGET_S,
    deduplicate_requests,
    is_server_error,
    is_slow,
)
from wellpulse.session import truncate_lineage, in_tasks

# SLO targets, and the UTC hours (Monday to Friday) during which the service must be available.
UPTIME_TARGET_PCT = 99.5
ERROR_TARGET_PCT = 1
OPERATING_HOURS = range(8, 18)

FLAP_WINDOW_S = 10 * MINUTE_S


def availability(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute daily API availability and error budget per environment, in and out of hours."""
    day = utc_day("ts")
    hour = F.pmod(floor_period_index("ts", HOUR_S), F.lit(24))
    in_hours = (F.weekday(day) < 5) & hour.between(
        OPERATING_HOURS[0], OPERATING_HOURS[-1]
    )
    scrapes_per_failure = 100 / (100 - UPTIME_TARGET_PCT)
    return (
        _scrape_outcomes(samples.filter(signals.is_api_up()))
        .groupBy("instance", day.alias("day"), in_hours.alias("in_hours"))
        .agg(F.count("*").alias("samples"), F.count_if("down").alias("failed"))
        .join(targets.select("instance", "env"), "instance", "left")
        .groupBy("day", "env", "in_hours")
        .agg(F.sum("samples").alias("samples"), F.sum("failed").alias("failed"))
        .withColumn("availability_pct", F.expr("100 * (samples - failed) / samples"))
        .withColumn(
            "budget_used", scrapes_per_failure * F.col("failed") / F.col("samples")
        )
        .withColumn("meets_target", F.col("budget_used") <= 1)
    )


def detect_outages(samples: DataFrame, max_gap_s: int = WINDOW_S) -> DataFrame:
    """Find each target's runs of consecutive failed scrapes, with the recovery time if observed.

    A gap longer than ``max_gap_s`` ends a run. Runs are detected per time block, and only the
    segments of runs that cross a block boundary are partitioned by target and merged.
    """
    target_labels = list(TARGET_LABELS)
    nearby_blocks = F.sequence(
        *(
            floor_period_index(add_seconds("ts", s), BLOCK_S)
            for s in (-max_gap_s, max_gap_s)
        )
    )
    block_window = Window.partitionBy("block", *target_labels).orderBy("ts")
    scrape = F.struct("ts", "down")
    prev_scrape = F.lag(scrape).over(block_window)
    next_scrape = F.lead(scrape).over(block_window)
    segments = (
        _scrape_outcomes(samples.filter(signals.is_up()))
        .withColumn("block", F.explode(nearby_blocks))
        .withColumns({"before": prev_scrape, "after": next_scrape})
        .filter(F.col("down") & (floor_period_index("ts", BLOCK_S) == F.col("block")))
        .withColumns(
            {
                "goes_on": F.col("before.down")
                & (F.col("ts") <= add_seconds("before.ts", max_gap_s)),
                "after": F.when(
                    F.col("after.ts") <= add_seconds("ts", max_gap_s), F.col("after")
                ),
            }
        )
        .withColumn(
            "down_since", F.max(F.expr("if(goes_on, NULL, ts)")).over(block_window)
        )
        .groupBy("block", *target_labels, "down_since")
        .agg(
            F.max("ts").alias("last_down"),
            F.count("*").alias("failed_scrapes"),
            F.expr("max(if(after.down, NULL, after.ts)) AS recovered_at"),
            F.expr("max_by(after.down, ts) AS unfinished"),
        )
        .withColumn(
            "block", F.expr("if(down_since IS NULL OR unfinished, NULL, block)")
        )
    )
    segment_window = Window.partitionBy("block", *target_labels).orderBy("last_down")
    return (
        segments.withColumn("down_since", F.max("down_since").over(segment_window))
        .groupBy("block", *target_labels, "down_since")
        .agg(
            F.max("last_down").alias("last_down"),
            F.sum("failed_scrapes").alias("failed_scrapes"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .drop("block")
        .withColumn("duration_s", seconds_between("down_since", "recovered_at"))
    )


def daily_kpis(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute forecast latency, server error rate, uptime and ``missed`` SLOs per UTC day."""
    forecast_latency = F.when(
        F.col("endpoint") == FORECAST_ROUTE, F.col("latency_us")
    ).alias("us")
    unique_requests = deduplicate_requests(
        requests, "day", is_server_error().alias("failed"), forecast_latency
    )
    traffic = unique_requests.groupBy("day").agg(
        F.count("*").alias("requests"),
        F.expr("100 * count_if(failed) / count(*) AS error_pct"),
    )
    latency = exact_percentiles(unique_requests, ["day"], "us", [99]).select(
        "day", (F.col("us") / MICROS_PER_SECOND).alias("forecast_p99_s")
    )
    uptime = (
        with_series_id(samples.filter(selector("up", job=API_JOB)))
        .distinct()
        .groupBy(utc_day("ts").alias("day"))
        .agg((100 * F.avg("value")).alias("uptime_pct"))
    )
    kpi_columns = ["requests", "error_pct", "forecast_p99_s", "uptime_pct"]
    missed_slos = F.array(
        F.when(
            round_for_comparison(F.col("forecast_p99_s")) > LATENCY_TARGET_S, "latency"
        ),
        F.when(
            round_for_comparison(F.col("error_pct")) > ERROR_TARGET_PCT, "error_rate"
        ),
        F.when(round_for_comparison(F.col("uptime_pct")) < UPTIME_TARGET_PCT, "uptime"),
    )
    return (
        union_by_name([traffic, latency, uptime])
        .groupBy("day")
        .agg(*(F.max(name).alias(name) for name in kpi_columns))
        .fillna({"requests": 0})
        .withColumn("missed", F.array_compact(missed_slos))
    )


def latency_by_memory(
    requests: DataFrame, samples: DataFrame, targets: DataFrame
) -> DataFrame:
    """Aggregate daily request latency by the host's memory usage color band at request time."""
    hosts = targets.select("instance", "host")
    total, available = (
        F.max(F.when(F.col("metric") == metric, F.col("value")))
        for metric in (signals.MEMORY_TOTAL, signals.MEMORY_AVAILABLE)
    )
    readings = (
        samples.filter(signals.is_memory_gauge() & is_finite(F.col("value")))
        .groupBy("instance", "ts")
        .agg(F.when(total > 0, signals.used_percent(total, available)).alias("used"))
        .filter("used IS NOT NULL")
        .join(hosts, "instance")
    )
    unique_requests = deduplicate_requests(
        requests, "instance", "ts", "latency_us"
    ).join(hosts, "instance", "left")
    # Requests with a null host never match, so salt their join key with request_id to avoid skew.
    unique_requests = unique_requests.withColumn(
        "stray", F.when(F.col("host").isNull(), F.col("request_id"))
    )
    readings = readings.withColumn("stray", F.lit(None).cast("long"))
    band = F.coalesce(COLORS["memory"].color(F.col("used")), F.lit("unknown"))
    return (
        with_latest_reading(
            unique_requests, readings, ["host", "stray"], "used", WINDOW_S
        )
        .groupBy(utc_day("ts").alias("day"), band.alias("band"))
        .agg(
            F.count("*").alias("requests"),
            (F.avg("latency_us") / MICROS_PER_SECOND).alias("mean_latency_s"),
            F.count_if(is_slow()).alias("slow_requests"),
        )
    )


def alert_impact(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the requests, failures and callers on each alert's instance while it was active."""
    instance_alerts = feed.filter("instance IS NOT NULL")
    alerts = deduplicate_by_key(
        instance_alerts, "alert_id", "alertname", "instance", "starts_at", "ends_at"
    )
    unique_requests = deduplicate_requests(
        requests, "instance", "ts", "caller_id", "status", "latency_us"
    )
    count_conditions = {
        "requests": F.lit(True),
        "server_errors": is_server_error(),
        "slow_requests": is_slow(),
    }
    active = alerts.filter(is_ever_active())
    with in_tasks(
        feed.sparkSession,
        estimate_shuffle_partitions(
            union_by_name([instance_alerts, requests]), TILES_PER_ROW
        ),
    ):
        totals = count_events_in_intervals(
            active,
            "alert_id",
            unique_requests,
            ["instance"],
            count_conditions,
            "caller_id",
        )
        totals = truncate_lineage(totals)
    return (
        alerts.select("alert_id", "alertname", "instance")
        .join(totals.withColumnRenamed("visitors", "callers"), "alert_id", "left")
        .fillna(0, [*count_conditions, "callers"])
    )


def alert_noise(feed: DataFrame) -> DataFrame:
    """Compute the alert count, flap count, active time and peak concurrency per alert name.

    Open alerts are treated as ending at the latest start time in the feed.
    """
    latest_start = feed.agg(F.max("starts_at")).scalar()
    join_keys = ["alertname", "instance"]
    alerts = (
        deduplicate_by_key(feed, "alert_id", *join_keys, "starts_at", "ends_at")
        .withColumn("ends_at", F.coalesce("ends_at", latest_start))
        .filter(is_ever_active())
    )
    starts = alerts.selectExpr(*join_keys, "starts_at AS ts")
    ends = alerts.selectExpr(*join_keys, "ends_at AS ts", "true AS came_back")
    return (
        with_latest_reading(starts, ends, join_keys, "came_back", FLAP_WINDOW_S)
        .groupBy("alertname")
        .agg(F.count("*").alias("alerts"), F.count("came_back").alias("flaps"))
        .join(overlap_summary(alerts, ["alertname"]), "alertname")
    )


def _scrape_outcomes(up_samples: DataFrame) -> DataFrame:
    finite_samples = up_samples.filter(is_finite(F.col("value")))
    return finite_samples.selectExpr(
        *TARGET_LABELS, "ts", "value = 0 AS down"
    ).distinct()
