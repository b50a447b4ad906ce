"""Streaming jobs that track counter increases from samples and target health from scrapes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import HOUR_S, floor_time
from wellpulse.operators.chunks import with_previous_sample
from wellpulse.operators.rows import matching, union_by_name
from wellpulse.operators.series import SERIES_ID, TARGET_LABELS, with_series_id
from wellpulse.plans.scrapes import succeeded
from wellpulse.plans.signals import is_request_count
from wellpulse.session import truncate_lineage
from wellpulse.sources.merges import (
    upsert_totals,
    append_new,
    read_matching,
    taking_in,
    get_affected_partitions,
    upsert,
)
from wellpulse.sources.store import (
    DayPartitioner,
    HashPartitioner,
    HourPartitioner,
    Store,
    Table,
)
from wellpulse.streaming.runner import run_into_store

_SAMPLE_KEY_SCHEMA = "series_high bigint, series_low bigint, ts timestamp"
COUNTER_SAMPLES = Table(
    "counter_samples",
    f"{_SAMPLE_KEY_SCHEMA}, instance string, endpoint string, value double",
    (*SERIES_ID, "ts"),
    HourPartitioner("ts"),
)
SERIES_HOURS = Table(
    "series_hours", _SAMPLE_KEY_SCHEMA, COUNTER_SAMPLES.key, DayPartitioner("ts")
)
HOURLY_INCREASES = Table(
    "hourly_increases",
    """hour_start timestamp, instance string, endpoint string, increase double, resets bigint,
    batch_id bigint""",
    ("hour_start", "instance", "endpoint"),
    DayPartitioner("hour_start"),
    revisable=True,
)

TARGET_PARTITIONER = HashPartitioner("instance", buckets=16)
SEEN_SCRAPES = Table(
    "seen_scrapes",
    "scrape_id bigint, ts timestamp",
    ["scrape_id"],
    HourPartitioner("ts"),
)
FAILURE_STREAKS = Table(
    "failure_streaks",
    "job string, instance string, ts timestamp, scrape_id bigint, succeeded boolean",
    (*TARGET_LABELS, "scrape_id"),
    TARGET_PARTITIONER,
    revisable=True,
)
TARGET_HEALTH = Table(
    "target_health",
    """job string, instance string, attempts bigint, last_scrape timestamp, health string,
    last_success timestamp, failures_in_row bigint, batch_id bigint""",
    TARGET_LABELS,
    TARGET_PARTITIONER,
    revisable=True,
)


def track_counter_increases(
    samples_df: DataFrame, output_dir: str, every_s: int | None = None
) -> Store:
    """Track request counter increases in ``HOURLY_INCREASES``, adjusted for counter resets.

    A sample only affects the deltas to its adjacent samples, no matter how late it arrives.
    ``SERIES_HOURS`` indexes the hours containing them, so other partitions can be pruned.
    """

    def merge_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with taking_in(store, COUNTER_SAMPLES, batch_df) as new_df:
            hours_df = new_df.select(
                *SERIES_ID, floor_time("ts", HOUR_S).alias("ts")
            ).distinct()
            deltas_df = _compute_counter_deltas(new_df)
            if store.has(COUNTER_SAMPLES):
                deltas_df = _compute_delta_adjustments(
                    truncate_lineage(_read_adjacent_samples(store, hours_df)), new_df
                )
            upsert_totals(
                store,
                HOURLY_INCREASES,
                _aggregate_hourly_increases(deltas_df),
                _aggregate_hourly_increases,
                batch_id,
            )
            append_new(store, SERIES_HOURS, hours_df)

    counters_df = with_series_id(
        samples_df.filter(is_request_count()), "instance", "endpoint"
    )
    return run_into_store(
        counters_df.fillna({"endpoint": ""}), output_dir, merge_batch, every_s
    )


def track_target_health(
    scrapes_df: DataFrame, output_dir: str, every_s: int | None = None
) -> Store:
    """Track each target's latest scrape status and consecutive failures in ``TARGET_HEALTH``.

    ``FAILURE_STREAKS`` stores each target's last success and all subsequent failures, which is
    the only state a late-arriving scrape can still change.
    """

    def merge_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with taking_in(store, SEEN_SCRAPES, batch_df) as new_df:
            upsert(store, FAILURE_STREAKS, new_df, _get_current_streaks, TARGET_LABELS)
            health_df = _compute_target_health(
                read_matching(store, FAILURE_STREAKS, new_df, TARGET_LABELS)
            )

            def sum_attempts_with_health(df: DataFrame) -> DataFrame:
                totals_df = df.groupBy(*TARGET_LABELS).agg(
                    F.sum("attempts").alias("attempts")
                )
                return totals_df.join(health_df, list(TARGET_LABELS))

            attempts_df = new_df.groupBy(*TARGET_LABELS).agg(
                F.count("*").alias("attempts")
            )
            upsert_totals(
                store, TARGET_HEALTH, attempts_df, sum_attempts_with_health, batch_id
            )

    outcomes_df = scrapes_df.withColumn("succeeded", succeeded()).select(
        FAILURE_STREAKS.columns
    )
    return run_into_store(outcomes_df, output_dir, merge_batch, every_s)


def _read_adjacent_samples(store: Store, hours_df: DataFrame) -> DataFrame:
    """Read each series' samples for these hours and the nearest non-empty hour on either side."""
    stored_hours_df = matching(store.read(SERIES_HOURS), hours_df, SERIES_ID)
    adjacent_window = Window.partitionBy(*SERIES_ID).orderBy("ts").rowsBetween(-1, 1)
    required_hours_df = truncate_lineage(
        union_by_name([stored_hours_df, hours_df.withColumn("touched", F.lit(True))])
        .groupBy(*SERIES_ID, "ts")
        .agg(F.bool_or(F.bool_or("touched")).over(adjacent_window).alias("wanted"))
        .filter("wanted")
    )
    stored_df = store.read(
        COUNTER_SAMPLES,
        get_affected_partitions(store, COUNTER_SAMPLES, required_hours_df),
    )
    hourly_dfs = (
        df.withColumn("hour", floor_time("ts", HOUR_S))
        for df in (stored_df, required_hours_df)
    )
    return matching(*hourly_dfs, [*SERIES_ID, "hour"]).drop("hour")


def _compute_delta_adjustments(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the deltas added by ``new_df``, plus negated rows retracting those it supersedes."""
    after_df = _compute_counter_deltas(union_by_name([stored_df, new_df]))
    before_df = _compute_counter_deltas(stored_df)
    return (
        union_by_name(
            [after_df.withColumn("n", F.lit(1)), before_df.withColumn("n", F.lit(-1))]
        )
        .groupBy(after_df.columns)
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
        .withColumns(
            {name: F.col(name) * F.col("n") for name in ("increase", "resets")}
        )
    )


def _compute_counter_deltas(samples_df: DataFrame) -> DataFrame:
    return with_previous_sample(samples_df, ["instance", "endpoint"]).select(
        floor_time("ts", HOUR_S).alias("hour_start"),
        "instance",
        "endpoint",
        F.expr("if(value < previous_value, value, value - previous_value) AS increase"),
        F.expr("bigint(value < previous_value) AS resets"),
    )


def _aggregate_hourly_increases(steps: DataFrame) -> DataFrame:
    return steps.groupBy("hour_start", "instance", "endpoint").agg(
        F.sum("increase").alias("increase"), F.sum("resets").alias("resets")
    )


def _get_current_streaks(outcomes: DataFrame) -> DataFrame:
    """Return each target's scrapes from its last success onward, or all if none succeeded."""
    sort_key = F.struct("ts", "scrape_id")
    last_success_df = (
        outcomes.filter("succeeded")
        .groupBy(*TARGET_LABELS)
        .agg(F.max(sort_key).alias("last"))
    )
    joined_df = outcomes.join(last_success_df, list(TARGET_LABELS), "left")
    return (
        joined_df.filter(sort_key == F.greatest(sort_key, "last"))
        .drop("last")
        .distinct()
    )


def _compute_target_health(streaks_df: DataFrame) -> DataFrame:
    return streaks_df.groupBy(*TARGET_LABELS).agg(
        F.max("ts").alias("last_scrape"),
        F.expr("if(bool_and(succeeded), 'up', 'down') AS health"),
        F.expr("max(if(succeeded, ts, NULL)) AS last_success"),
        F.expr("count_if(NOT succeeded) AS failures_in_row"),
    )
