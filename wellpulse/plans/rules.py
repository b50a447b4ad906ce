"""Alert rule evaluation: derive matches from samples and aggregate them into alerts.

A *match* is a step at which a rule's condition holds for one set of labels. An *alert* is a run
of consecutive matches; it starts as pending and fires once the rule's hold duration has elapsed.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.config.alerting import COMPARISONS, Rule, Threshold
from wellpulse.functions.clock import floor_time, seconds_between, add_seconds
from wellpulse.functions.numbers import round_for_comparison
from wellpulse.functions.templates import render
from wellpulse.operators.chunks import pack_chunks
from wellpulse.operators.holds import hold_state, with_active_since
from wellpulse.operators.ranges import STEP_S, WINDOW_S
from wellpulse.operators.rows import union_by_name, build_and_union
from wellpulse.operators.series import TARGET_LABELS
from wellpulse.operators.spans import UNBOUNDED_SPAN, Span, time_span
from wellpulse.operators.vectors import step_grid
from wellpulse.plans.signals import SIGNALS, Signal
from wellpulse.session import truncate_lineage

ALERT_KEY = ("rule_id", *TARGET_LABELS)
RULE_LABELS = ("alertname", "severity", "component")
TEMPLATE_LABELS = (*RULE_LABELS, *TARGET_LABELS)


def signal_of(rule: Rule) -> Signal:
    """Return the signal that ``rule`` monitors."""
    if rule.signal not in SIGNALS:
        raise ValueError(f"{rule.rule_id}: signal must be one of {', '.join(SIGNALS)}")
    return SIGNALS[rule.signal]


def rule_input_filter(
    rules: Collection[Rule], eval_span: Span = UNBOUNDED_SPAN, time_column: str = "ts"
) -> Column:
    """Return a predicate for the samples needed to evaluate ``rules`` over ``eval_span``."""
    signals = dict.fromkeys(map(signal_of, rules))
    return reduce(
        or_,
        (
            s.reads() & eval_span.reaching_back(s.reach_s).covers(time_column)
            for s in signals
        ),
    )


def explode_by_rule(samples: DataFrame, rules: Collection[Rule]) -> DataFrame:
    """Emit each sample or chunk once per rule that reads it, adding ``rule_id`` and ``reach_s``."""

    def build_rule_case(rule: Rule) -> Column:
        fields = {"rule_id": rule.rule_id, "reach_s": signal_of(rule).reach_s}
        rule_struct = F.named_struct(
            *(F.lit(part) for field in fields.items() for part in field)
        )
        return F.when(signal_of(rule).reads(), rule_struct)

    return samples.select(
        "*", F.inline(F.array_compact(F.array(*map(build_rule_case, rules))))
    )


def evaluation_partition_key(rules: Collection[Rule]) -> Column:
    """Return the key within which a sample can affect matches: rule and, if possible, instance."""
    cross_instance_ids = [
        r.rule_id for r in rules if signal_of(r).service_wide or r.no_data == "alerting"
    ]
    instance = F.when(~F.col("rule_id").isin(cross_instance_ids), F.col("instance"))
    return F.named_struct(
        F.lit("rule_id"), F.col("rule_id"), F.lit("instance"), instance
    )


def breaches(rule: Threshold, value: Column) -> Column:
    """Return whether ``value`` breaches the threshold of ``rule``."""
    comparison_value = value
    if rule.decimals is not None:
        # Rounding is slow and can only change the result for values close to the threshold.
        is_close = F.abs(value - rule.threshold) < 10.0**-rule.decimals
        comparison_value = F.when(
            is_close, round_for_comparison(value, rule.decimals)
        ).otherwise(value)
    # Spark treats NaN as greater than any number, but NaN must never trigger an alert.
    return COMPARISONS[rule.comparison](comparison_value, rule.threshold) & ~F.isnan(
        value
    )


def fires_after_s(rule: Threshold) -> int:
    """Return the seconds from an alert's first match to the step at which it fires."""
    return math.ceil(rule.hold_s / STEP_S) * STEP_S


def filter_matches(vector: DataFrame, rule: Threshold, eval_span: Span) -> DataFrame:
    """Return the vector's matching rows within ``eval_span``. A no-data match is a row of nulls."""
    value = F.col("value")
    vector = vector.filter(eval_span.covers("eval_ts") & value.isNotNull())
    if rule.no_data == "alerting":
        return _matches_or_no_data(vector, breaches(rule, value), eval_span)
    return vector.filter(breaches(rule, value))


def rule_states(samples: DataFrame, rule: Rule) -> DataFrame:
    """Evaluate one rule and return its matches with ``active_since`` and ``state``."""
    data_span = time_span(samples) if _is_bounded(rule) else UNBOUNDED_SPAN
    matches = _evaluate_rule(samples, rule, data_span, UNBOUNDED_SPAN)
    labels = [label for label in TARGET_LABELS if label in matches.columns]
    return with_active_since(matches, labels).withColumn(
        "state", hold_state(rule.hold_s)
    )


def pack_rule_chunks(samples: DataFrame) -> DataFrame:
    """Pack samples into chunks that any number of rules can read without another shuffle."""
    return truncate_lineage(pack_chunks(samples, WINDOW_S))


def all_matches(
    chunks: DataFrame,
    rules: Collection[Rule],
    data_span: Span,
    eval_span: Span = UNBOUNDED_SPAN,
) -> DataFrame:
    """Return the matches of all ``rules`` within ``eval_span``, from ``pack_rule_chunks`` output.

    ``data_span`` ranges from the first to the last sample across all metrics.
    """

    def build_keyed_matches(rule: Rule) -> DataFrame:
        matches = _evaluate_rule(chunks, rule, data_span, eval_span)
        labels = [
            (
                F.col(label)
                if label in matches.columns
                else F.lit(None).cast("string").alias(label)
            )
            for label in TARGET_LABELS
        ]
        return matches.select(
            F.lit(rule.rule_id).alias("rule_id"), *labels, "eval_ts", "value"
        )

    return build_and_union(partial(build_keyed_matches, rule) for rule in rules)


def aggregate_match_runs(
    matches: DataFrame, rules: Collection[Threshold], keys: Sequence[str] = ALERT_KEY
) -> DataFrame:
    """Return one row per run of consecutive matches, with its firing and end times and values."""
    fires_at = add_seconds("active_since", _lookup_rule_setting(rules, fires_after_s))
    return (
        matches.groupBy(*keys, "active_since")
        .agg(
            F.max("eval_ts").alias("last_active"),
            F.max_by("value", "eval_ts").alias("last_value"),
            F.expr("max(if(eval_ts = active_since, value, NULL)) AS first_value"),
            F.max(F.when(F.col("eval_ts") == fires_at, F.col("value"))).alias(
                "firing_value"
            ),
        )
        .withColumn("firing_since", F.when(fires_at <= F.col("last_active"), fires_at))
    )


def build_alerts(matches: DataFrame, rules: Collection[Rule]) -> DataFrame:
    """Build one row per alert, with its rule's labels and templates rendered for its latest value.

    All output is derived from an alert's latest match, so earlier matches may be omitted.
    """
    evaluation_count = (seconds_between("active_since", "last_active") / STEP_S).cast(
        "long"
    ) + 1
    rendered_texts = F.transform(
        F.array(
            *(
                _lookup_rule_setting(rules, attrgetter(name))
                for name in ("summary", "description")
            )
        ),
        lambda template: render(template, TEMPLATE_LABELS, F.col("last_value")),
    )
    return (
        with_rule_labels(aggregate_match_runs(matches, rules), rules)
        .withColumns({"evaluations": evaluation_count, "texts": rendered_texts})
        .selectExpr(
            "* EXCEPT (texts, first_value, firing_value)",
            "texts[0] AS summary",
            "texts[1] AS description",
        )
    )


def state_changes(matches: DataFrame, rules: Collection[Rule]) -> DataFrame:
    """Return each alert's state transitions: pending, firing, resolved, or cancelled if unfired.

    ``value`` comes from the match at the transition, and is null if that is not in ``matches``.
    """
    return (
        aggregate_match_runs(matches, rules)
        .withColumn("ended", add_seconds("last_active", STEP_S))
        .selectExpr(
            *ALERT_KEY,
            """stack(3,
                active_since, if(firing_since <=> active_since, NULL, 'pending'), first_value,
                firing_since, 'firing', firing_value,
                ended, if(firing_since IS NULL, 'cancelled', 'resolved'), double(NULL)
            ) AS (eval_ts, state, value)""",
            "active_since",
        )
        .filter("eval_ts IS NOT NULL AND state IS NOT NULL")
    )


def to_alert_feed(alerts: DataFrame) -> DataFrame:
    """Convert the alerts that fired to the feed schema that the notifier consumes."""
    return alerts.filter(F.col("firing_since").isNotNull()).select(
        _alert_id().alias("alert_id"),
        *TEMPLATE_LABELS,
        F.col("firing_since").alias("starts_at"),
        add_seconds("last_active", STEP_S).alias("ends_at"),
        "description",
    )


def with_alert_descriptions(
    lines: DataFrame, matches: DataFrame, rules: Collection[Rule]
) -> DataFrame:
    """Add the description of each message line's ``alert_id`` as of its ``sent_ts``."""
    description = render(
        _lookup_rule_setting(rules, attrgetter("description")),
        TEMPLATE_LABELS,
        F.col("value"),
    )
    aligned_lines = lines.withColumn("eval_ts", floor_time("sent_ts", STEP_S))
    joined = aligned_lines.join(
        matches.withColumn("alert_id", _alert_id()), ["alert_id", "eval_ts"]
    )
    return with_rule_labels(joined, rules).withColumn("description", description)


def with_rule_labels(df: DataFrame, rules: Collection[Rule]) -> DataFrame:
    """Add the labels and the ``kpi`` of each row's rule."""
    names = (*RULE_LABELS, "kpi")
    return df.withColumns(
        {n: _lookup_rule_setting(rules, attrgetter(n)).cast("string") for n in names}
    )


def _alert_id() -> Column:
    return F.xxhash64(*ALERT_KEY, "active_since")


def _lookup_rule_setting(
    rules: Collection[Threshold], get_setting: Callable[[Threshold], object]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("rule_id") == rule.rule_id, get_setting(rule)) for rule in rules)
    )


def _is_bounded(rule: Rule) -> bool:
    return signal_of(rule).bounded or rule.no_data == "alerting"


def _evaluate_rule(
    samples: DataFrame, rule: Rule, data_span: Span, eval_span: Span
) -> DataFrame:
    if _is_bounded(rule):
        eval_span = eval_span.overlap(data_span)
    return filter_matches(signal_of(rule).compute(samples, eval_span), rule, eval_span)


def _matches_or_no_data(
    vector: DataFrame, condition: Column, eval_span: Span
) -> DataFrame:
    """Return the rows that meet ``condition``, plus a row of nulls for each step with no data.

    Every row emits a null placeholder at its step, and matching rows also emit themselves, so the
    vector is computed only once.
    """
    match = F.struct(*(name for name in vector.columns if name != "eval_ts"))
    entries = F.when(condition, F.array(F.lit(None), match)).otherwise(
        F.array(F.lit(None))
    )
    observed = vector.select(
        "eval_ts", F.explode(entries).alias("match"), F.lit(True).alias("heard")
    )
    return (
        union_by_name([observed, step_grid(vector.sparkSession, eval_span)])
        .groupBy("eval_ts", "match")
        .agg(F.count("heard").alias("heard"))
        .filter("match IS NOT NULL OR heard = 0")
        .select("eval_ts", "match.*")
        .select(vector.columns)
    )
