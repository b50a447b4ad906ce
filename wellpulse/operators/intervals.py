"""Aggregations over overlapping intervals ``[starts_at, ends_at)`` without a range join.

Under a hot key, joining intervals to their events grows with the product of the two row counts.
These operators use a sweep line over each key's timeline instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_to_timestamp,
    floor_period_index,
)
from wellpulse.operators.rows import union_by_name
from wellpulse.operators.sequences import with_window_columns
from wellpulse.operators.spans import MAX_MICROS
from wellpulse.session import truncate_lineage

TIME_BLOCK_S = MINUTE_S
POSITION_BLOCK_BITS = 12
# Approximate fan-out per event or interval in ``count_events_in_intervals``. Only used to size tasks.
TILES_PER_ROW = 4


def overlap_summary(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``active_s`` (seconds covered by any interval) and the ``peak_active`` count per key."""
    deltas = (
        intervals.selectExpr(
            *keys, "stack(2, starts_at, 1, ends_at, -1) AS (ts, change)"
        )
        .groupBy(*keys, "ts")
        .agg(F.sum("change").alias("change"))
    )
    active_counts = with_window_columns(
        deltas,
        keys,
        floor_period_index("ts", TIME_BLOCK_S),
        ["ts"],
        totals={"active": F.col("change")},
    )
    # Covered time is the sum of the coverage end times minus the sum of the coverage start times.
    is_end = F.col("active") == 0
    is_start = F.col("active") == F.col("change")
    signed_micros = F.unix_micros("ts").cast("decimal(20,0)") * (
        is_end.cast("int") - is_start.cast("int")
    )
    return active_counts.groupBy(*keys).agg(
        (F.sum(signed_micros).cast("long") / MICROS_PER_SECOND).alias("active_s"),
        F.max("active").alias("peak_active"),
    )


def count_events_in_intervals(
    intervals: DataFrame,
    interval_id: str,
    events: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    visitor_id: str,
) -> DataFrame:
    """For each non-empty interval, count the key's events whose ``ts`` falls within it.

    The result has ``interval_id``, one count column per entry in ``conditions``, and ``visitors``,
    the exact distinct count of non-null values in the ``visitor_id`` column. An interval with a
    null end is open-ended.

    Interval boundaries are numbered along the key's timeline, and events are aggregated per
    segment between two boundaries. A visitor is counted in its first segment within an interval,
    that is, when the interval starts after the segment of its previous visit.
    """
    segments = truncate_lineage(
        _aggregate_event_segments(
            intervals, interval_id, events, keys, conditions, visitor_id
        )
    )
    ranges = (
        segments.filter(F.col(interval_id).isNotNull())
        .groupBy(*keys, interval_id)
        .agg(F.min("position").alias("start"), F.max("position").alias("position"))
    )
    segment_counts = segments.groupBy(*keys, "position").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    visits = with_window_columns(
        segments.filter(F.col(visitor_id).isNotNull()).select(
            *keys, visitor_id, "position"
        ),
        [*keys, visitor_id],
        F.shiftright("position", POSITION_BLOCK_BITS),
        ["position"],
        previous=[],
    ).selectExpr(*keys, "position", "previous.position AS after", "1L AS visitors")
    points = union_by_name([segment_counts, visits]).fillna({"after": 0})
    return _sums_in_ranges(points, ranges, interval_id, keys, [*conditions, "visitors"])


def _aggregate_event_segments(
    intervals, interval_id, events, keys, conditions, visitor_id
) -> DataFrame:
    """Assign each boundary a ``position`` and count covered events per visitor and preceding boundary."""
    boundaries = intervals.withColumn(
        "ends_at", F.coalesce("ends_at", micros_to_timestamp(MAX_MICROS))
    ).selectExpr(
        *keys, interval_id, "stack(2, starts_at, 1, ends_at, -1) AS (ts, change)"
    )
    is_boundary = F.col("change").isNotNull()
    timeline = with_window_columns(
        union_by_name([boundaries, events]),
        keys,
        floor_period_index("ts", TIME_BLOCK_S),
        ["ts", F.asc_nulls_last(interval_id)],
        totals={"position": is_boundary.cast("long"), "active": F.col("change")},
    )
    return (
        timeline.filter(is_boundary | (F.col("active") > 0))
        .groupBy(*keys, "position", interval_id, visitor_id)
        .agg(
            *(
                F.count_if(~is_boundary & condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _sums_in_ranges(points, ranges, range_id, keys, value_columns) -> DataFrame:
    """For each range, sum the points with ``after < start <= position <`` the range's ``position``.

    As in a segment tree, the range starts that a point contributes to are decomposed into a
    logarithmic number of aligned tiles of 2^level positions. At each level, a range looks up the
    tile containing its start, where a running total gives the sum of the points before its end.
    """

    def explode_levels(max_tile_width: str) -> Column:
        return F.expr(
            f"explode(sequence(0, length(bin({max_tile_width})) - 1)) AS level"
        )

    tiled_points = (
        points.select("*", explode_levels("position - after"))
        .selectExpr(
            "*",
            "shiftright(after, level) + 1 AS low",
            "shiftright(position + 1, level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, -1), if(high % 2 = 1, high - 1, -1))) AS tile",
        )
        .filter("tile >= 0")
        .groupBy(*keys, "level", "tile", "position")
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )
    tiled_ranges = ranges.select("*", explode_levels("start")).selectExpr(
        *keys, "level", "shiftright(start, level) AS tile", "position", range_id
    )
    running_totals = with_window_columns(
        union_by_name([tiled_points, tiled_ranges]),
        [*keys, "level", "tile"],
        F.shiftright("position", POSITION_BLOCK_BITS),
        ["position", F.asc_nulls_last(range_id)],
        totals={name: F.coalesce(name, F.lit(0)) for name in value_columns},
    )
    return (
        running_totals.filter(F.col(range_id).isNotNull())
        .groupBy(range_id)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )
