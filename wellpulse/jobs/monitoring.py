"""Replay the full monitoring pipeline from the raw request log.

The replay shows which notifications each receiver would have been sent, and when, for any period
of traffic, so rules and routes can be tested against past incidents. Each stage persists its
output for the next stage to read.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.config.alerting import Route, Rule
from wellpulse.jobs.alerts import record_alert_notifications, update_alerts
from wellpulse.jobs.evaluation import (
    record_progress,
    changed_settings,
    get_processed_span,
    progress_table,
)
from wellpulse.jobs.requests import METRICS
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.ranges import WINDOW_S
from wellpulse.operators.rows import matching, union_by_name
from wellpulse.operators.spans import MIN_MICROS, Span, time_span
from wellpulse.plans.instrumentation import (
    COUNTER_KEY,
    PROCESS_KEY,
    final_series,
    scraped_samples,
)
from wellpulse.plans.requests import extract_requests
from wellpulse.plans.rules import all_matches, rule_input_filter, pack_rule_chunks
from wellpulse.sources.merges import (
    get_overlapping_partitions,
    read_matching,
    read_time_range,
    write_revisions,
    write_revisions_for_keys,
    taking_in,
    upsert,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

# The signals that can be computed from requests alone.
REQUEST_SIGNALS = ("forecast_latency_p99", "server_error_ratio")

_PROCESS_KEY_SCHEMA = "instance string, process_start timestamp"
_COUNTER_KEY_SCHEMA = (
    f"{_PROCESS_KEY_SCHEMA}, method string, endpoint string, status_code string"
)
REQUESTS = Table(
    "observed_requests",
    f"request_id bigint, {_COUNTER_KEY_SCHEMA}, ts timestamp, status int, latency_us bigint",
    ("request_id",),
    DayPartitioner("ts"),
)
PROCESSES = Table(
    "processes",
    f"{_PROCESS_KEY_SCHEMA}, first_ts timestamp, last_ts timestamp",
    PROCESS_KEY,
    revisable=True,
)
SAMPLES = Table(
    "replayed_samples",
    f"metric string, job string, {_COUNTER_KEY_SCHEMA}, le double, ts timestamp, value double",
    ("metric", *COUNTER_KEY, "le", "ts"),
    DayPartitioner("ts"),
    revisable=True,
)
REPLAY_PROGRESS = progress_table("replayed")


def replay(
    store: Store,
    request_log: DataFrame,
    rules: Collection[Rule],
    routes: Sequence[Route],
) -> None:
    """Write counters, 15-second samples, alerts, notifications and, finally, the requests.

    Counters are recomputed only for processes with new requests, and rules are evaluated from the
    earliest affected sample. Changing rules or routes reruns their stages over the full history.
    """
    rules = [rule for rule in rules if rule.signal in REQUEST_SIGNALS]
    if not rules:
        raise ValueError(f"No rule watches any of {', '.join(REQUEST_SIGNALS)}")
    processed_span = get_processed_span(store, REPLAY_PROGRESS)
    full_span = processed_span.hull(time_span(request_log))
    with (
        changed_settings(
            store, replayed_rules=rules, replayed_routes=[*rules, *routes]
        ) as changed,
        taking_in(
            store, REQUESTS, extract_requests(request_log).select(REQUESTS.columns)
        ) as new_requests,
    ):
        incremental_start = min(
            _recompute_samples(store, new_requests), processed_span.last + 1
        )
        eval_span = Span(
            MIN_MICROS if "replayed_rules" in changed else incremental_start
        )
        if eval_span.first <= full_span.last:
            samples = read_time_range(store, SAMPLES, eval_span.reaching_back(WINDOW_S))
            matches = all_matches(
                pack_rule_chunks(samples.filter(rule_input_filter(rules))),
                rules,
                full_span,
                eval_span,
            )
            update_alerts(store, matches, rules, Backlog(eval_span.first))
        notification_start = (
            MIN_MICROS if "replayed_routes" in changed else incremental_start
        )
        if notification_start <= full_span.last:
            record_alert_notifications(
                store, rules, routes, Backlog(notification_start), full_span.last
            )
        record_progress(store, REPLAY_PROGRESS, processed_span, full_span)
        lifetimes = new_requests.selectExpr(
            *PROCESS_KEY, "ts AS first_ts", "ts AS last_ts"
        )
        upsert(store, PROCESSES, lifetimes, _merge_process_lifetimes)


def _recompute_samples(store: Store, new_requests: DataFrame) -> int:
    """Recompute counters and samples of affected processes; return the earliest changed time."""
    batch_span = time_span(new_requests)
    if batch_span.is_empty:
        return batch_span.first
    requests, affected_span = new_requests, Span(batch_span.first)
    if store.has(PROCESSES):
        lifetimes = read_matching(store, PROCESSES, new_requests, PROCESS_KEY)
        stored_requests = read_time_range(
            store, REQUESTS, Span(time_span(lifetimes, "first_ts").first)
        )
        requests = union_by_name(
            [new_requests, matching(stored_requests, new_requests, PROCESS_KEY)]
        )
        # If new requests extend a process's lifetime, backfill the scrapes since its previous end.
        affected_span = Span(
            min(batch_span.first, time_span(lifetimes, "last_ts").first)
        )

    def filter_affected(samples: DataFrame) -> DataFrame:
        return matching(
            samples.filter(affected_span.covers("ts")), new_requests, PROCESS_KEY
        )

    write_revisions_for_keys(
        store, METRICS, final_series(requests), new_requests, PROCESS_KEY
    )
    samples = scraped_samples(requests).filter(affected_span.covers("ts"))
    write_revisions(
        store,
        SAMPLES,
        samples,
        get_overlapping_partitions(store, SAMPLES, affected_span),
        filter_affected,
    )
    return affected_span.first


def _merge_process_lifetimes(lives: DataFrame) -> DataFrame:
    bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return lives.groupBy(*PROCESS_KEY).agg(*bounds)
