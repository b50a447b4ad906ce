"""Aggregate and combine vectors: DataFrames of labels, ``eval_ts`` and ``value``.

A series has no row at steps where it has no value. Grouping treats a null label as an empty string.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wellpulse.functions.clock import period_start
from wellpulse.operators.ranges import STEP_S
from wellpulse.operators.spans import Span


def step_grid(spark: SparkSession, span: Span, step_s: int = STEP_S) -> DataFrame:
    """Generate one ``eval_ts`` row for every step within ``span``."""
    first_step, last_step = span.steps(step_s)
    steps = spark.range(first_step, max(first_step, last_step + 1))
    return steps.select(period_start(F.col("id"), step_s).alias("eval_ts"))


def aggregate(
    vector: DataFrame, agg_func: Callable[[str], Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the series at each step, grouped by the labels in ``by``."""
    return _group_by_step(vector, by).agg(agg_func("value").alias("value"))


def pivot_series(
    vector: DataFrame, by: Sequence[str], **selectors: Column
) -> DataFrame:
    """Sum the series matching each of ``selectors`` into a column of that name, null if none match.

    Arithmetic between these columns is equivalent to arithmetic between vectors matched on the
    labels in ``by``, and ``coalesce`` is equivalent to their ``or``. This takes one aggregation
    instead of a scan per operand and a join.
    """
    sums = (
        F.sum(F.when(condition, F.col("value"))).alias(name)
        for name, condition in selectors.items()
    )
    return _group_by_step(vector, by).agg(*sums)


def _group_by_step(vector: DataFrame, by: Sequence[str]) -> GroupedData:
    labels = [F.coalesce(label, F.lit("")).alias(label) for label in by]
    return vector.groupBy(*labels, "eval_ts")
