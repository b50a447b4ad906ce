"""Evaluate user-configured measures over the combined exported and scraped samples.

In a measure's vector, ``labels`` holds the non-empty grouping labels as sorted ``key=value``
strings. A label can come from a sample column, the sample's extra labels or its target's labels.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.config.alerting import Route
from wellpulse.config.custom import LABEL_NAME, CustomPanel, CustomRule, MetricQuery
from wellpulse.functions.clock import floor_period_index
from wellpulse.functions.numbers import is_finite
from wellpulse.operators.chunks import BLOCK_S, pack_chunks
from wellpulse.operators.quantiles import bucket_percentiles
from wellpulse.operators.ranges import latest_value, mean_over_time, rate
from wellpulse.operators.rows import union_by_name, estimate_shuffle_partitions
from wellpulse.operators.series import (
    EXTRA_LABELS,
    SERIES,
    label_equals,
    label_matches,
    get_label_value,
    with_extra_labels,
)
from wellpulse.operators.spans import Span
from wellpulse.plans.notifications import route_alerts
from wellpulse.plans.rules import filter_matches, aggregate_match_runs
from wellpulse.plans.scrapes import (
    STATIC_LABELS,
    to_series,
    max_sample_count,
    parse_samples,
)
from wellpulse.session import truncate_lineage, in_tasks

SAMPLE_KEY = (*SERIES, EXTRA_LABELS, "ts")


def union_sample_feeds(
    exported: DataFrame, scrapes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Union the finite exported and scraped samples, adding a ``scraped`` flag."""
    scraped = to_series(parse_samples(scrapes.distinct(), targets)).drop(*STATIC_LABELS)
    with in_tasks(
        scrapes.sparkSession, estimate_shuffle_partitions(scrapes, max_sample_count())
    ):
        feeds = {True: truncate_lineage(scraped), False: with_extra_labels(exported)}
    tagged = (
        feed.withColumn("scraped", F.lit(is_scraped))
        for is_scraped, feed in feeds.items()
    )
    return union_by_name(tagged).filter(is_finite(F.col("value")))


def metric_filter(measures: Collection[MetricQuery]) -> Column:
    """Return a predicate matching samples of any metric used by ``measures``."""
    return F.col("metric").isin([measure.metric for measure in measures])


def estimate_measure_partitions(
    samples: DataFrame, measures: Collection[MetricQuery]
) -> int:
    """Estimate the shuffle partitions needed for the measures' input samples and derived data."""
    return estimate_shuffle_partitions(samples.filter(metric_filter(measures)))


def pack_measure_chunks(
    samples: DataFrame, targets: DataFrame, measures: Collection[MetricQuery]
) -> DataFrame:
    """Pack the series selected by ``measures`` into chunks and add their target labels.

    ``samples`` comes from ``union_sample_feeds``. It is deduplicated by series and timestamp,
    preferring the scraped sample.
    """
    # Repartition by chunk first, or each task would hold all samples from its input files.
    deduplicated = (
        samples.filter(metric_filter(measures))
        .withColumn("_block", floor_period_index("ts", BLOCK_S))
        .repartition(*SERIES, EXTRA_LABELS, "_block")
        .groupBy(*SAMPLE_KEY, "_block")
        .agg(F.max_by("value", "scraped").alias("value"))
        .drop("_block")
    )
    lookback_s = max(
        0 if measure.function == "mean" else measure.window_s for measure in measures
    )
    chunks = _with_target_labels(pack_chunks(deduplicated, lookback_s), targets)
    return truncate_lineage(chunks.filter(reduce(or_, map(_measure_filter, measures))))


def find_unmatched_measures(
    samples: DataFrame, targets: DataFrame, measures: Mapping[str, MetricQuery]
) -> list[str]:
    """Return the names of the measures that match no samples."""
    series = samples.filter(metric_filter(measures.values())).select(
        *SERIES, EXTRA_LABELS
    )
    count_exprs = (
        F.count_if(_measure_filter(measure)) for measure in measures.values()
    )
    counts = _with_target_labels(series.distinct(), targets).agg(*count_exprs).first()
    return [name for name, count in zip(measures, counts, strict=True) if not count]


def vector(chunks: DataFrame, measure: MetricQuery, steps: Span) -> DataFrame:
    """Evaluate a measure over ``steps`` into ``labels``, ``eval_ts`` and a non-null ``value``."""
    label_values = {name: F.nullif(_label(name), F.lit("")) for name in measure.by}
    pairs = (F.concat(F.lit(f"{name}="), value) for name, value in label_values.items())
    labels = F.sort_array(F.array_compact(F.array(*pairs).cast("array<string>")))
    selected = chunks.filter(_measure_filter(measure)).withColumn("labels", labels)
    group_keys = ["labels", "eval_ts"]
    in_range = steps.covers("eval_ts")
    if measure.function == "percentile":
        buckets = rate(selected, ["labels", "le"], measure.window_s).filter(in_range)
        aggregated = bucket_percentiles(buckets, group_keys, [measure.percentile])
    else:
        range_args = selected, ["labels"], measure.window_s
        if measure.function == "mean":
            series = mean_over_time(*range_args, steps)
        else:
            series = (rate if measure.function == "rate" else latest_value)(*range_args)
        agg_expr = F.call_function(measure.aggregate, F.col("value")).cast("double")
        aggregated = series.filter(in_range).groupBy(group_keys).agg(agg_expr)
    return aggregated.toDF(*group_keys, "value").filter("value IS NOT NULL")


def panel_series(
    chunks: DataFrame, panels: Collection[CustomPanel], steps: Span
) -> DataFrame:
    """Evaluate every panel, adding its name as ``panel`` and a ``legend`` for each series."""

    def evaluate_panel(panel: CustomPanel) -> DataFrame:
        tokens = enumerate(re.split(rf"\{{\{{ *({LABEL_NAME}) *\}}\}}", panel.legend))
        rendered = (
            get_label_value("labels", text) if i % 2 else F.lit(text)
            for i, text in tokens
        )
        panel_cols = {"panel": F.lit(panel.name), "legend": F.concat_ws("", *rendered)}
        return vector(chunks, panel.measure, steps).withColumns(panel_cols)

    return union_by_name(map(evaluate_panel, panels))


def rule_matches(
    chunks: DataFrame, rules: Collection[CustomRule], steps: Span
) -> DataFrame:
    """Return all matches with their ``rule_id``. No-data matches have no labels and null values."""

    def evaluate_rule(rule: CustomRule) -> DataFrame:
        matches = filter_matches(vector(chunks, rule.measure, steps), rule, steps)
        labels = F.coalesce("labels", F.array())
        return matches.withColumns({"rule_id": F.lit(rule.rule_id), "labels": labels})

    return union_by_name(map(evaluate_rule, rules))


def build_alerts(
    matches: DataFrame, rules: Collection[CustomRule], routes: Sequence[Route]
) -> DataFrame:
    """Group consecutive matches into alerts, each with the receiver of its first matching route."""

    def resolve_label(name: str) -> Column:
        label_value = F.coalesce(get_label_value("labels", name), F.lit(""))
        return F.col(name) if name == "rule_id" else label_value

    return route_alerts(
        aggregate_match_runs(matches, rules, ["rule_id", "labels"]),
        routes,
        resolve_label,
    )


def _with_target_labels(df: DataFrame, targets: DataFrame) -> DataFrame:
    return df.join(targets.select("instance", *STATIC_LABELS), "instance", "left")


def _label(name: str) -> Column:
    if name in SERIES:
        return F.col(name).cast("string")
    extra_label = get_label_value(EXTRA_LABELS, name)
    return F.coalesce(name, extra_label) if name in STATIC_LABELS else extra_label


def _measure_filter(measure: MetricQuery) -> Column:
    conditions = [
        *(label_equals(_label(name), value) for name, value in measure.equal.items()),
        *(
            ~label_equals(_label(name), value)
            for name, value in measure.unequal.items()
        ),
        *(
            label_matches(_label(name), pattern)
            for name, pattern in measure.matching.items()
        ),
        *(
            ~label_matches(_label(name), pattern)
            for name, pattern in measure.not_matching.items()
        ),
    ]
    return reduce(and_, conditions, F.col("metric") == measure.metric)
