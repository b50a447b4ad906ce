"""Evaluate user-defined rules and refresh user-defined panels."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.config.alerting import Route
from wellpulse.config.custom import CustomPanel, CustomRule
from wellpulse.jobs import evaluation
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.ranges import STEP_S
from wellpulse.operators.rows import union_by_name
from wellpulse.operators.series import EXTRA_LABELS
from wellpulse.operators.spans import MIN_MICROS, Span, time_span
from wellpulse.plans import custom
from wellpulse.plans.scrapes import STATIC_LABELS
from wellpulse.session import in_tasks
from wellpulse.sources.inputs import METRIC_SAMPLES
from wellpulse.sources.merges import (
    read_time_range,
    write_revisions,
    write_revisions_for_backlog,
    taking_in,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

CUSTOM_SAMPLES = Table(
    "custom_samples",
    f"{METRIC_SAMPLES.schema}, {EXTRA_LABELS} array<string>, scraped boolean",
    (*custom.SAMPLE_KEY, "scraped"),
    DayPartitioner("ts"),
    ("ts",),
)
_ALERT_KEY_SCHEMA = "rule_id string, labels array<string>, active_since timestamp"
MATCHES = Table(
    "custom_matches",
    f"{_ALERT_KEY_SCHEMA}, eval_ts timestamp, value double",
    ("rule_id", "labels", "eval_ts"),
    DayPartitioner("eval_ts"),
    revisable=True,
)
ALERTS = Table(
    "custom_alerts",
    f"{_ALERT_KEY_SCHEMA}, firing_since timestamp, last_active timestamp, last_value double, receiver string",
    ("rule_id", "labels", "last_active"),
    DayPartitioner("last_active"),
    revisable=True,
)
EVALUATION_PROGRESS = evaluation.progress_table("custom_evaluated")
PANELS = Table(
    "custom_panels",
    "panel string, labels array<string>, eval_ts timestamp, legend string, value double",
    ("panel", "labels", "eval_ts"),
    revisable=True,
)


def evaluate_rules(
    store: Store,
    samples: DataFrame,
    targets: DataFrame,
    rules: Collection[CustomRule],
    routes: Sequence[Route],
    until: int | None = None,
) -> list[str]:
    """Update the alerts through ``until`` (microseconds), which defaults to the latest sample.

    ``samples`` comes from ``union_sample_feeds`` and may be the full history or an incremental
    batch. Evaluation starts at the earliest new sample. All history is re-evaluated if its start
    time, the rules, the routes or the target labels have changed.

    Returns the IDs of the rules that match no series in ``samples``.
    """
    measures = {rule.rule_id: rule.measure for rule in rules}
    processed_span = evaluation.get_processed_span(store, EVALUATION_PROGRESS)
    full_span = processed_span.hull(time_span(samples))
    if full_span.is_empty:
        return list(measures)
    if until is not None:
        full_span = Span(full_span.first, max(until, processed_span.last))
    label_hash = F.xxhash64(F.to_json(F.struct("instance", *STATIC_LABELS)))
    settings = [*rules, *routes, targets.agg(F.bit_xor(label_hash)).first()[0]]
    with (
        evaluation.changed_settings(store, custom_rules=settings) as changed,
        in_tasks(
            store.spark, custom.estimate_measure_partitions(samples, measures.values())
        ),
        taking_in(
            store,
            CUSTOM_SAMPLES,
            samples.filter(custom.metric_filter(measures.values())),
        ) as new_samples,
    ):
        needs_full_refresh = changed or full_span.first < processed_span.first
        backlog = Backlog(
            MIN_MICROS
            if needs_full_refresh
            else min(time_span(new_samples).first, processed_span.last + 1)
        )
        read_span = backlog.span.reaching_back(
            max(measure.window_s for measure in measures.values())
        )
        input_samples = union_by_name(
            [new_samples, read_time_range(store, CUSTOM_SAMPLES, read_span)]
        )
        # Re-estimate partitions, since a small batch can trigger reprocessing of a long history.
        with in_tasks(
            store.spark,
            custom.estimate_measure_partitions(input_samples, measures.values()),
        ):
            chunks = custom.pack_measure_chunks(
                input_samples, targets, measures.values()
            )
            matches = custom.rule_matches(
                chunks, rules, backlog.span.overlap(full_span)
            )
            matches = evaluation.store_matches(store, MATCHES, matches, backlog)
        alerts = custom.build_alerts(matches, rules, routes)
        write_revisions_for_backlog(
            store, ALERTS, alerts, backlog.reaching_back(STEP_S)
        )
        evaluation.record_progress(
            store, EVALUATION_PROGRESS, processed_span, full_span
        )
    return custom.find_unmatched_measures(samples, targets, measures)


def refresh_panels(
    store: Store,
    samples: DataFrame,
    targets: DataFrame,
    panels: Collection[CustomPanel],
) -> list[str]:
    """Recompute all panel series up to the latest sample; return names of panels with no series."""
    measures = {panel.name: panel.measure for panel in panels}
    eval_span = Span(last=time_span(samples).last)
    with in_tasks(
        store.spark, custom.estimate_measure_partitions(samples, measures.values())
    ):
        chunks = custom.pack_measure_chunks(samples, targets, measures.values())
        write_revisions(store, PANELS, custom.panel_series(chunks, panels, eval_span))
    return custom.find_unmatched_measures(samples, targets, measures)
