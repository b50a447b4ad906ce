"""Sample store inventory: series counts, label cardinality and restarts from counter resets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import utc_day
from wellpulse.operators.chunks import with_previous_sample
from wellpulse.operators.series import LABELS, SERIES, TARGET_LABELS

LABEL_VALUE_LIMIT = 100
COUNTER_SUFFIXES = ("total", "bucket", "count", "sum")


def is_counter() -> Column:
    """Return a predicate matching counters (monotonic until a restart) by metric name suffix."""
    metric = F.col("metric")
    return metric.contains("_") & F.substring_index(metric, "_", -1).isin(
        *COUNTER_SUFFIXES
    )


def label_cardinality(samples: DataFrame, limit: int = LABEL_VALUE_LIMIT) -> DataFrame:
    """Count distinct values and series per metric and label, flagging ``limit`` or more values."""
    pairs = ", ".join(f"'{label}', string({label})" for label in LABELS)
    return (
        samples.select(*SERIES)
        .distinct()
        .selectExpr("metric", f"stack({len(LABELS)}, {pairs}) AS (label, text)")
        .groupBy("metric", "label", "text")
        .count()
        .groupBy("metric", "label")
        .agg(F.count("text").alias("label_values"), F.sum("count").alias("series"))
        .filter("label_values > 0")
        .withColumn("over_limit", F.col("label_values") >= limit)
    )


def summarize_samples(samples: DataFrame) -> DataFrame:
    """Return the sample count, series count and time range per UTC day, job and metric.

    Expects deduplicated samples.
    """
    return (
        samples.groupBy(utc_day("ts").alias("day"), *SERIES)
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .groupBy("day", "job", "metric")
        .agg(
            F.sum("n").alias("samples"),
            F.count("*").alias("series"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def detect_restarts(samples: DataFrame) -> DataFrame:
    """Find scrapes where a target's counters reset, with the last sample time before the reset."""
    counters = samples.filter(F.col("metric").endswith("_total"))
    return (
        with_previous_sample(counters, TARGET_LABELS)
        .filter("value < previous_value")
        .groupBy(*TARGET_LABELS, "ts")
        .agg(
            F.count("*").alias("series_reset"), F.max("previous_ts").alias("last_seen")
        )
    )
