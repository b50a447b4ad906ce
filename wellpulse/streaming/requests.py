"""Streaming jobs over the request log, which is delivered at least once and possibly out of order.

Each stream stores processed ids in an hour-partitioned table and deduplicates every micro-batch
against the partitions it touches, so duplicates are detected no matter how late they arrive.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.config.alerting import Rule
from wellpulse.functions.clock import HOUR_S, floor_time
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.holds import extend_open_runs, hold_state, with_active_since
from wellpulse.operators.ranges import STEP_S
from wellpulse.operators.spans import Span, time_span
from wellpulse.plans.requests import collector_delay_s, is_late, extract_requests
from wellpulse.plans.rules import breaches
from wellpulse.sources.inputs import REQUEST_LOG
from wellpulse.sources.merges import (
    upsert_totals,
    append_new,
    read_time_range,
    write_revisions_for_backlog,
    taking_in,
)
from wellpulse.sources.store import DayPartitioner, HourPartitioner, Store, Table
from wellpulse.streaming.rollups import TRAFFIC, Rollup
from wellpulse.streaming.runner import run_into_store

REQUEST_KEY = ("request_id",)
REQUEST_RECORDS = Table(
    REQUEST_LOG.name, REQUEST_LOG.schema, REQUEST_KEY, HourPartitioner("ts"), ("ts",)
)
COUNTED_IDS = Table(
    "counted_ids",
    "request_id bigint, ts timestamp",
    REQUEST_KEY,
    HourPartitioner("ts"),
    ("ts",),
)
LATE_RECORDS = Table(
    "late_records", REQUEST_LOG.schema, REQUEST_KEY, DayPartitioner("ts")
)
LATENESS = Table(
    "lateness",
    """hour_start timestamp, instance string, on_time bigint, late bigint, max_delay_s double,
    batch_id bigint""",
    ("hour_start", "instance"),
    DayPartitioner("hour_start"),
    revisable=True,
)
ERROR_ALERT_STATES = Table(
    "error_alert_states",
    """eval_ts timestamp, requests bigint, server_errors bigint, active_since timestamp,
    state string""",
    ("eval_ts",),
    DayPartitioner("eval_ts"),
    revisable=True,
)


def ingest_request_log(
    log_df: DataFrame, output_dir: str, every_s: int | None = None
) -> Store:
    """Append every record, regardless of type, to ``REQUEST_RECORDS`` exactly once."""

    def merge_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        append_new(store, REQUEST_RECORDS, batch_df)

    return run_into_store(log_df, output_dir, merge_batch, every_s)


def filter_on_time_requests(log_df: DataFrame) -> DataFrame:
    """Return requests collected in time for the live counters, without deduplicating."""
    request_columns = ("method", "endpoint", "status", "status_code", "latency_us")
    return extract_requests(log_df.filter(~is_late())).select(
        *COUNTED_IDS.columns, *request_columns
    )


def maintain_rollup(
    log_df: DataFrame, rollup: Rollup, output_dir: str, every_s: int | None = None
) -> Store:
    """Incrementally update the ``rollup`` table from on-time requests, including open windows."""

    def merge_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with taking_in(store, COUNTED_IDS, batch_df) as new_df:
            upsert_totals(
                store, rollup.table, rollup.of(new_df), rollup.added, batch_id
            )

    return run_into_store(
        filter_on_time_requests(log_df), output_dir, merge_batch, every_s
    )


def monitor_error_rate(
    log_df: DataFrame, rule: Rule, output_dir: str, every_s: int | None = None
) -> Store:
    """Evaluate ``rule`` on the server error ratio of each sliding window.

    Requests are counted directly, so no scraping or extrapolation is needed. Each micro-batch
    re-evaluates from the earliest window it changed, extends any alert active just before that
    window, and writes the results to ``ERROR_ALERT_STATES``.
    """
    # Disable rounding: a ratio of two counts has no accumulated floating-point error.
    rule = replace(rule, decimals=None)

    def update_alert_states(store: Store, eval_span: Span) -> None:
        breaches_df = (
            read_time_range(store, TRAFFIC.table, eval_span)
            .groupBy(F.col("window_end").alias("eval_ts"))
            .agg(*(F.sum(name).alias(name) for name in TRAFFIC.totals))
            .filter(breaches(rule, F.col("server_errors") / F.col("requests")))
        )
        previous_state_df = read_time_range(
            store, ERROR_ALERT_STATES, eval_span.preceding(STEP_S)
        )
        active_df = extend_open_runs(
            with_active_since(breaches_df, []), previous_state_df, []
        )
        states_df = active_df.withColumn("state", hold_state(rule.hold_s))
        write_revisions_for_backlog(
            store, ERROR_ALERT_STATES, states_df, Backlog(eval_span.first)
        )

    def merge_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with taking_in(store, COUNTED_IDS, batch_df) as new_df:
            changed_span = time_span(new_df)
            if not changed_span.is_empty:
                upsert_totals(
                    store, TRAFFIC.table, TRAFFIC.of(new_df), TRAFFIC.added, batch_id
                )
                update_alert_states(store, Span(first=changed_span.first))

    return run_into_store(
        filter_on_time_requests(log_df), output_dir, merge_batch, every_s
    )


def capture_late_records(
    log_df: DataFrame, output_dir: str, every_s: int | None = None
) -> Store:
    """Append records that arrived too late for the live counters to ``LATE_RECORDS``.

    ``LATENESS`` counts all records per hour and instance, so the counters can be reconciled.
    """

    def merge_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        append_new(store, LATE_RECORDS, batch_df.filter(is_late()))
        arrivals_df = batch_df.select(*COUNTED_IDS.columns, "instance", "logged_at")
        with taking_in(store, COUNTED_IDS, arrivals_df) as new_df:
            counts_df = new_df.select(
                floor_time("ts", HOUR_S).alias("hour_start"),
                "instance",
                (~is_late()).cast("long").alias("on_time"),
                is_late().cast("long").alias("late"),
                collector_delay_s().alias("max_delay_s"),
            )
            upsert_totals(
                store,
                LATENESS,
                _aggregate_hourly_lateness(counts_df),
                _aggregate_hourly_lateness,
                batch_id,
            )

    return run_into_store(log_df, output_dir, merge_batch, every_s)


def _aggregate_hourly_lateness(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "instance").agg(
        F.sum("on_time").alias("on_time"),
        F.sum("late").alias("late"),
        F.max("max_delay_s").alias("max_delay_s"),
    )
