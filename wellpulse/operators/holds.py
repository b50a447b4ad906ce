"""Track how long an alert condition has been true, to derive its pending or firing state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import (
    DAY_S,
    floor_period_index,
    period_start,
    add_seconds,
)
from wellpulse.operators.ranges import STEP_S


def with_active_since(
    matches: DataFrame, keys: Sequence[str], step_s: int = STEP_S
) -> DataFrame:
    """Add ``active_since``, the start of the run of consecutive steps that each match belongs to.

    ``matches`` has one row per key and ``eval_ts`` at which the condition is true; a missing step
    ends the run. Runs are detected per key and day. Only each day's final step goes through a
    window over the whole key, which merges runs that cross midnight. Key matching is null-safe.
    """
    steps_per_day = max(DAY_S // step_s, 1)

    def build_day_keys(step: Column) -> list[Column]:
        # The struct makes the join null-safe, and the leading hash makes it fast to sort.
        day_key = F.struct(F.floor(step / steps_per_day).alias("_number"), *keys)
        return [F.xxhash64(day_key).alias("_hash"), day_key.alias("_day")]

    step = floor_period_index("eval_ts", step_s)
    steps = matches.select("*", step.alias("_step"), *build_day_keys(step))
    # Ordering by every column keeps both uses of this window identical, so they share one shuffle.
    day_window = Window.partitionBy("_hash", "_day").orderBy("_step", *matches.columns)
    is_consecutive = F.lag("_step").over(day_window) == F.col("_step") - 1
    run_starts = steps.withColumn(
        "_since", F.when(is_consecutive, None).otherwise(F.col("_step"))
    )
    daily_runs = run_starts.withColumn("_since", F.max("_since").over(day_window))

    starts_at_midnight = F.col("_since") % steps_per_day == 0
    key_window = Window.partitionBy(*keys).orderBy("_step")
    continues_previous_day = starts_at_midnight & (
        F.lag("_step").over(key_window) == F.col("_step") - steps_per_day
    )
    carryover_runs = (
        daily_runs.filter((F.col("_step") + 1) % steps_per_day == 0)
        .withColumn(
            "_since", F.when(continues_previous_day, None).otherwise(F.col("_since"))
        )
        .select(
            *build_day_keys(F.col("_step") + 1),
            F.max("_since").over(key_window).alias("_carried")
        )
    )
    start_step = F.coalesce(F.when(starts_at_midnight, F.col("_carried")), "_since")
    return daily_runs.join(carryover_runs, ["_hash", "_day"], "left").select(
        *matches.columns, period_start(start_step, step_s).alias("active_since")
    )


def extend_open_runs(
    matches: DataFrame, open_runs: DataFrame, keys: Sequence[str], step_s: int = STEP_S
) -> DataFrame:
    """Backdate ``active_since`` for runs that start one step after an earlier match in ``open_runs``."""
    previous_runs = open_runs.select(
        F.struct(add_seconds("eval_ts", step_s).alias("active_since"), *keys).alias(
            "_seam"
        ),
        F.col("active_since").alias("_earlier"),
    )
    return (
        matches.withColumn("_seam", F.struct("active_since", *keys))
        .join(previous_runs, "_seam", "left")
        .withColumn("active_since", F.coalesce("_earlier", "active_since"))
        .select(matches.columns)
    )


def hold_state(hold_s: Column | int) -> Column:
    """Return 'firing' once a run has lasted ``hold_s`` seconds, and 'pending' until then."""
    is_firing = F.col("eval_ts") >= add_seconds("active_since", hold_s)
    return F.when(is_firing, "firing").otherwise("pending")
