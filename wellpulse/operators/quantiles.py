"""Percentiles, estimated from cumulative histogram buckets or computed exactly without a full sort."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative tolerance for comparing a bucket with a rank, since bucket rates are floating-point sums.
RANK_TOLERANCE = 1e-9

BIN_BITS = 16


def bucket_percentiles(
    buckets: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Estimate percentiles, as columns such as ``p50``, from rows of ``le`` and ``value``.

    Values are summed per key and bound and made non-decreasing, since missing samples can leave
    buckets inconsistent. The estimate is interpolated linearly within the first bucket that
    reaches the rank; the +Inf bucket returns its lower bound. It is null without observations.
    """
    is_valid_bound = F.col("le") <= math.inf
    bucket_window = Window.partitionBy(*keys).orderBy("le")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_inf_bucket = F.bool_or(F.col("le") == math.inf).over(full_window)
    histogram = (
        buckets.groupBy(*keys, "le")
        .agg(F.sum(F.when(is_valid_bound, F.col("value"))).alias("value"))
        .select(
            *keys,
            "le",
            "value",
            F.coalesce(F.max("le").over(preceding_window), F.lit(0.0)).alias("lower"),
            F.coalesce(F.max("value").over(preceding_window), F.lit(0.0)).alias(
                "below"
            ),
            F.when(has_inf_bucket, F.max("value").over(full_window)).alias("total"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        rank = f"{percentile} * total / 100"
        reaches_rank = f"total > 0 AND value >= {rank} * {1 - tolerance}D"
        interpolated = (
            f"lower + (le - lower) * try_divide({rank} - below, value - below)"
        )
        estimate = f"if(le = double('inf'), lower, {interpolated})"
        return F.expr(
            f"min_by({estimate}, if({reaches_rank}, le, NULL)) AS p{percentile}"
        )

    return histogram.groupBy(*keys).agg(*map(estimate_percentile, percentiles))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the integer ``column`` value at rank ceil(p * n / 100) per key and ``percentile`` p.

    Counts per bin of 65,536 consecutive values locate the bin containing each rank, and only that
    bin's distinct values are sorted. The result also includes ``n``, the key's non-null count.
    """
    value_counts = (
        df.groupBy(*keys, column)
        .agg(F.count(column).alias("ties"))
        .withColumn(
            "bin", F.struct(F.shiftright(column, BIN_BITS).alias("number"), *keys)
        )
    )
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    target_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("ties").alias("size"))
        .withColumn("before", F.sum("size").over(bin_window) - F.col("size"))
        .withColumn("n", F.sum("size").over(Window.partitionBy(*keys)))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .withColumn("position", F.expr("(percentile * n + 99) div 100 - before"))
        .filter("position BETWEEN 1 AND size")
    )
    value_window = Window.partitionBy(*keys, "percentile").orderBy(column)
    return (
        value_counts.join(target_bins.drop(*keys), "bin")
        .withColumn("reached", F.sum("ties").over(value_window))
        .filter("reached - ties < position AND position <= reached")
        .select(*keys, "percentile", "n", column)
    )
