"""As-of join of rows to the latest reading at or before their timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import floor_period_index, add_seconds
from wellpulse.operators.rows import union_by_name


def with_latest_reading(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    column: str,
    tolerance_s: int,
) -> DataFrame:
    """Add ``column`` from the key's latest reading in ``[ts - tolerance_s, ts]``, or null if none.

    Ties on ``ts`` resolve to the maximum value, and key matching is null-safe. Rows and readings
    are sorted together per key and period of ``tolerance_s`` seconds, with each reading replicated
    into the next period, so no row is ever paired with more than one reading.
    """
    period_index = floor_period_index("ts", tolerance_s)
    candidate_readings = (
        readings.groupBy(*keys, "ts")
        .agg(F.max(column).alias(column))
        .select(
            *keys,
            "ts",
            F.struct("ts", column).alias("_reading"),
            F.explode(F.array(period_index, period_index + 1)).alias("_period"),
        )
    )
    is_left_row = F.col("_reading").isNull()
    running_window = (
        Window.partitionBy("_period", *keys)
        .orderBy("ts", is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_within_tolerance = F.col("ts") <= add_seconds("_latest.ts", tolerance_s)
    return (
        union_by_name([df.withColumn("_period", period_index), candidate_readings])
        .withColumn(
            "_latest", F.last("_reading", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(
            *df.columns,
            F.when(is_within_tolerance, F.col("_latest")[column]).alias(column),
        )
    )
