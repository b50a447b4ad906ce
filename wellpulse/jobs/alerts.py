"""Incrementally update the alert and notification tables.

Late-arriving data is always processed. It triggers reprocessing only for the affected rules,
instances and groups, from its event time onward, and any results it invalidates are retracted.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.config.alerting import Route, Rule
from wellpulse.functions.clock import (
    MICROS_PER_SECOND,
    micros_to_timestamp,
    add_seconds,
)
from wellpulse.jobs.evaluation import (
    record_progress,
    get_processed_span,
    progress_table,
    store_matches,
)
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.chunks import BLOCK_S, extract_samples
from wellpulse.operators.ranges import STEP_S
from wellpulse.operators.rows import matching, union_by_name
from wellpulse.operators.series import EXTRA_LABELS, SERIES, with_extra_labels
from wellpulse.operators.spans import MIN_MICROS, MAX_MICROS, Span, time_span
from wellpulse.plans import notifications
from wellpulse.plans import rules as plans
from wellpulse.plans.rules import ALERT_KEY
from wellpulse.sources.inputs import ALERT_FEED
from wellpulse.sources.merges import (
    read_time_range,
    write_revisions_for_backlog,
    taking_in,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

_ALERT_KEY_SCHEMA = (
    "rule_id string, job string, instance string, active_since timestamp"
)
MATCHES = Table(
    "rule_matches",
    f"{_ALERT_KEY_SCHEMA}, eval_ts timestamp, value double",
    (*ALERT_KEY, "eval_ts"),
    DayPartitioner("eval_ts"),
    ("eval_ts",),
    revisable=True,
)
ALERTS = Table(
    "alerts",
    f"""{_ALERT_KEY_SCHEMA}, firing_since timestamp, last_active timestamp, evaluations bigint,
    last_value double, severity string, component string, kpi string, alertname string,
    summary string, description string""",
    (*ALERT_KEY, "last_active"),
    DayPartitioner("last_active"),
    revisable=True,
)
STATE_CHANGES = Table(
    "alert_state_changes",
    f"{MATCHES.schema}, state string",
    MATCHES.key,
    DayPartitioner("eval_ts"),
    revisable=True,
)
LABELS = (*SERIES, EXTRA_LABELS)
SAMPLE_CHUNKS = Table(
    "watched_chunks",
    f"""metric string, job string, instance string, method string, endpoint string,
    status_code string, le double, mode string, cpu string, device string,
    {EXTRA_LABELS} array<string>, last_ts timestamp, times array<bigint>, values array<double>""",
    (*LABELS, "times"),
    DayPartitioner("last_ts"),
    ("metric", "last_ts"),
)
EVALUATION_PROGRESS = progress_table("evaluated")

NOTIFICATION_KEY = (*notifications.GROUP_KEY, "sent_ts")
_NOTIFICATION_KEY_SCHEMA = (
    "route int, alertname string, component string, sent_ts timestamp"
)
RECEIVED_ALERTS = Table(
    "received_alerts", ALERT_FEED.schema, ("alert_id",), DayPartitioner("ends_at")
)
GROUP_CHECKS = Table(
    "group_checks",
    """route int, receiver string, alertname string, component string, sent_ts timestamp,
    reason string, alerts bigint""",
    NOTIFICATION_KEY,
    DayPartitioner("sent_ts"),
    revisable=True,
)
NOTIFICATIONS = Table(
    "notifications",
    f"{GROUP_CHECKS.schema}, title string",
    NOTIFICATION_KEY,
    DayPartitioner("sent_ts"),
    revisable=True,
)
NOTIFICATION_LINES = Table(
    "notification_lines",
    f"{_NOTIFICATION_KEY_SCHEMA}, alert_id bigint, description string",
    (*NOTIFICATION_KEY, "alert_id"),
    DayPartitioner("sent_ts"),
    (*NOTIFICATION_KEY, "alert_id"),
    revisable=True,
)
DISPATCH_PROGRESS = progress_table("dispatched")


def evaluate_rules(
    store: Store,
    samples: DataFrame,
    rules: Collection[Rule],
    routes: Sequence[Route] = (),
    until: int | None = None,
) -> None:
    """Evaluate new steps, re-evaluate those affected by late samples, and update the alerts.

    ``samples`` may be the full history or an incremental batch. By default, evaluation continues
    while any sample is within the lookback window. If ``until`` (microseconds) is set, it runs to
    the later of that time and the latest sample, including periods with no data, and logs
    ``STATE_CHANGES``. If ``routes`` are given, the resulting notifications are written to the same
    tables that ``dispatch`` uses.
    """
    processed_span = get_processed_span(store, EVALUATION_PROGRESS)
    batch_span = time_span(samples)
    full_span = processed_span.hull(batch_span)
    if full_span.is_empty:
        return
    full_span = Span(
        full_span.first, max(full_span.last, MIN_MICROS if until is None else until)
    )
    new_chunks = plans.pack_rule_chunks(
        _filter_new_samples(
            store, samples.filter(plans.rule_input_filter(rules)), batch_span
        )
    )
    new_chunks = new_chunks.withColumn(
        "last_ts", F.timestamp_micros(F.element_at("times", -1))
    )
    backlog = Backlog(MIN_MICROS)
    input_chunks = new_chunks
    if not processed_span.is_empty:
        backlog = _compute_backlog(new_chunks, rules, processed_span, full_span)
        input_chunks = _load_backlog_samples(store, new_chunks, rules, backlog)

    eval_span = Span(
        backlog.span.first, MAX_MICROS if until is None else full_span.last
    )
    matches = update_alerts(
        store,
        plans.all_matches(input_chunks, rules, full_span, eval_span),
        rules,
        backlog,
    )
    if until is not None:
        changes = plans.state_changes(matches, rules).filter(
            eval_span.covers("eval_ts")
        )
        write_revisions_for_backlog(store, STATE_CHANGES, changes, backlog)
    if routes:
        record_alert_notifications(store, rules, routes, backlog, full_span.last)
    record_progress(store, EVALUATION_PROGRESS, processed_span, full_span)
    store.append(SAMPLE_CHUNKS, new_chunks)


def update_alerts(
    store: Store, matches: DataFrame, rules: Collection[Rule], backlog: Backlog
) -> DataFrame:
    """Write the matches in ``backlog`` and their alerts; return the result of ``store_matches``."""
    matches = store_matches(store, MATCHES, matches, backlog)
    write_revisions_for_backlog(
        store, ALERTS, plans.build_alerts(matches, rules), backlog.reaching_back(STEP_S)
    )
    return matches


def record_alert_notifications(
    store: Store,
    rules: Collection[Rule],
    routes: Sequence[Route],
    eval_backlog: Backlog,
    until: int,
) -> None:
    """Record notifications up to ``until`` for the stored alerts evaluated in ``eval_backlog``.

    Each notification line reports its alert's value as of the scheduled send time.
    """

    def read_fired_alerts(end_span: Span) -> DataFrame:
        return plans.to_alert_feed(
            read_time_range(store, ALERTS, end_span.reaching_back(STEP_S))
        )

    def add_descriptions(lines: DataFrame) -> DataFrame:
        matches = read_time_range(
            store, MATCHES, eval_backlog.span.reaching_back(STEP_S)
        )
        return plans.with_alert_descriptions(lines, matches, rules)

    backlog = Backlog(eval_backlog.fresh)
    if eval_backlog.late is not None:
        late_starts = eval_backlog.late.selectExpr(
            "_key.rule_id", "timestamp_micros(_start) AS ts"
        )
        backlog = _build_group_backlog(
            eval_backlog.fresh, plans.with_rule_labels(late_starts, rules), "ts"
        )
    _record_notifications(
        store, read_fired_alerts, routes, backlog, until, add_descriptions
    )


def dispatch(store: Store, feed: DataFrame, routes: Sequence[Route]) -> None:
    """Ingest alerts from external evaluators and record the notifications that are due.

    The latest start of any alert is used as the current time, so each batch advances the timers
    of all groups. Notifications are only recorded, not delivered.
    """
    processed_span = get_processed_span(store, DISPATCH_PROGRESS)
    with taking_in(store, RECEIVED_ALERTS, feed) as new_alerts:
        batch_span = time_span(new_alerts, "starts_at")
        if batch_span.is_empty:
            return
        full_span, backlog = processed_span.hull(batch_span), Backlog(MIN_MICROS)
        if not processed_span.is_empty:
            backlog = _build_group_backlog(
                processed_span.last + 1, new_alerts, "starts_at"
            )

        def read_received_alerts(end_span: Span) -> DataFrame:
            return union_by_name(
                [read_time_range(store, RECEIVED_ALERTS, end_span), new_alerts]
            )

        _record_notifications(
            store, read_received_alerts, routes, backlog, full_span.last
        )
        record_progress(store, DISPATCH_PROGRESS, processed_span, full_span)


def read_notifications(store: Store) -> DataFrame:
    """Return the current (non-retracted) notifications, without titles or lines."""
    return store.read(NOTIFICATIONS).drop("title")


def read_notification_lines(store: Store) -> DataFrame:
    """Left-join current notifications to their lines. All-resolved notifications have no lines."""
    join_key = F.struct(*NOTIFICATION_KEY).alias("key")
    lines = store.read(NOTIFICATION_LINES).select(join_key, "alert_id", "description")
    return (
        store.read(NOTIFICATIONS)
        .select("*", join_key)
        .join(lines, "key", "left")
        .drop("key")
    )


def _filter_new_samples(
    store: Store, samples: DataFrame, batch_span: Span
) -> DataFrame:
    samples = with_extra_labels(samples).select(*LABELS, "ts", "value")
    if not store.has(SAMPLE_CHUNKS):
        return samples
    end_span = Span(batch_span.first, batch_span.last + BLOCK_S * MICROS_PER_SECOND)
    existing = extract_samples(
        read_time_range(store, SAMPLE_CHUNKS, end_span), LABELS
    ).filter(batch_span.covers("ts"))
    return matching(samples, existing, [*LABELS, "ts"], "left_anti")


def _compute_backlog(
    new_chunks: DataFrame,
    rules: Collection[Rule],
    processed_span: Span,
    full_span: Span,
) -> Backlog:
    """Return unevaluated steps plus, per rule and instance, steps since its earliest new sample."""
    starts = plans.explode_by_rule(new_chunks, rules).selectExpr(
        "rule_id", "instance", "timestamp_micros(times[0]) AS ts"
    )
    if full_span.first < processed_span.first:
        # No-data conditions are evaluated from the earliest sample of any metric.
        no_data_rule_ids = F.lit(
            [rule.rule_id for rule in rules if rule.no_data == "alerting"]
        )
        rule_id = F.explode(no_data_rule_ids.cast("array<string>")).alias("rule_id")
        no_data_starts = new_chunks.sparkSession.range(1).select(
            rule_id, micros_to_timestamp(full_span.first).alias("ts")
        )
        starts = union_by_name([starts, no_data_starts])
    return Backlog.after(
        processed_span.last + 1, starts, "ts", plans.evaluation_partition_key(rules)
    )


def _load_backlog_samples(
    store: Store, new_chunks: DataFrame, rules: Collection[Rule], backlog: Backlog
) -> DataFrame:
    """Pack the new samples into chunks with the stored samples needed to evaluate ``backlog``."""
    lookback_s = max(plans.signal_of(rule).reach_s for rule in rules)
    stored_chunks = read_time_range(
        store, SAMPLE_CHUNKS, backlog.span.reaching_back(lookback_s)
    )
    stored_chunks = stored_chunks.filter(
        plans.rule_input_filter(rules, backlog.span, "last_ts")
    )
    visible_until = add_seconds("last_ts", F.col("reach_s"))
    rule_chunks = plans.explode_by_rule(stored_chunks, rules).withColumn(
        "seen", visible_until
    )
    return plans.pack_rule_chunks(
        extract_samples(
            union_by_name([backlog.covered(rule_chunks, "seen"), new_chunks]), LABELS
        )
    )


def _build_group_backlog(
    unprocessed_start: int, alerts: DataFrame, time_col: str
) -> Backlog:
    return Backlog.after(
        unprocessed_start, alerts, time_col, F.struct("alertname", "component")
    )


def _record_notifications(
    store: Store,
    read_alerts_ending_in: Callable[[Span], DataFrame],
    routes: Sequence[Route],
    backlog: Backlog,
    until: int,
    add_descriptions: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> None:
    """Resume each group's schedule from the last check before its backlog, through ``until``."""
    # This is the longest gap between checks of an open group, so older state can be ignored.
    lookback_s = max(
        r.group_wait_s + r.group_interval_s + r.repeat_interval_s for r in routes
    )
    extended_backlog = backlog.reaching_back(lookback_s)
    feed = notifications.truncate_alerts(
        read_alerts_ending_in(extended_backlog.span), until
    )
    alerts = pending = notifications.group_alerts(
        extended_backlog.covered(feed, "ends_at"), routes, until
    )
    if store.has(GROUP_CHECKS):
        prior_checks = backlog.preceding(
            read_time_range(store, GROUP_CHECKS, extended_backlog.span),
            "sent_ts",
            lookback_s,
        )
        pending = notifications.resume_from_schedule(alerts, prior_checks)
    write_revisions_for_backlog(
        store, GROUP_CHECKS, notifications.build_schedule(pending, until), backlog
    )
    sent = backlog.covered(
        read_time_range(store, GROUP_CHECKS, backlog.span), "sent_ts"
    )
    sent = sent.filter(F.col("reason") != notifications.SILENT)
    lines = add_descriptions(notifications.build_message_lines(sent, alerts))
    write_revisions_for_backlog(store, NOTIFICATION_LINES, lines, backlog)
    write_revisions_for_backlog(
        store, NOTIFICATIONS, sent.withColumn("title", F.col("alertname")), backlog
    )
