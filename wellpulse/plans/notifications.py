"""Alert routing, grouping and notification scheduling.

Alerts that share a route, a name and a component form a *group*. An alert's start opens its
group if it is closed. An open group is *checked* after the route's group wait and then at every
group interval, until a check finds no active alerts and closes it. A check sends a message if it
is the first, the active alerts have changed, the repeat interval has elapsed, or all alerts have
resolved. A group whose alerts all end during the group wait closes without sending anything.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.config.alerting import Route
from wellpulse.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_to_timestamp,
    ceil_period_index,
    floor_period_index,
    period_start,
    floor_period_index_sql,
)
from wellpulse.functions.templates import render
from wellpulse.operators.rows import explode_range, deduplicate_by_key
from wellpulse.plans.rules import TEMPLATE_LABELS

GROUP_KEY = ("route", "alertname", "component")
ROUTE_SETTINGS = ("receiver", "group_wait_s", "group_interval_s", "repeat_interval_s")
SILENT = "silent"

TICKS_PER_BLOCK = 256


def render_summaries(feed: DataFrame) -> DataFrame:
    """Render each alert's summary template with its labels and value."""
    alerts = deduplicate_by_key(
        feed, "alert_id", *TEMPLATE_LABELS, "value", "summary_tpl"
    )
    summary = render(F.col("summary_tpl"), TEMPLATE_LABELS, F.col("value"))
    return alerts.select("alert_id", summary.alias("summary"))


def route_alerts(
    feed: DataFrame, routes: Sequence[Route], get_label: Callable[[str], Column] = F.col
) -> DataFrame:
    """Add ``route``, the number of the first matching route, and that route's settings."""

    def build_route_case(route: Route) -> Column:
        conditions = (get_label(label) == value for label, value in route.match.items())
        settings = (F.lit(getattr(route, name)).alias(name) for name in ROUTE_SETTINGS)
        route_struct = F.struct(F.lit(route.number).alias("route"), *settings)
        return F.when(reduce(and_, conditions, F.lit(True)), route_struct)

    routed = feed.withColumn("_chosen", F.coalesce(*map(build_route_case, routes)))
    return routed.select(*feed.columns, "_chosen.*")


def is_ever_active() -> Column:
    """Return a predicate that excludes alerts ending at or before their start."""
    return F.col("ends_at").isNull() | (F.col("ends_at") > F.col("starts_at"))


def truncate_alerts(feed: DataFrame, cutoff_us: int) -> DataFrame:
    """Cap each alert's ``ends_at`` at one microsecond after ``cutoff_us``."""
    return feed.withColumn(
        "ends_at", F.least("ends_at", micros_to_timestamp(cutoff_us + 1))
    )


def group_alerts(feed: DataFrame, routes: Sequence[Route], cutoff_us: int) -> DataFrame:
    """Truncate alerts at ``cutoff_us``, drop those never active, and add the ``group`` struct."""
    return (
        route_alerts(truncate_alerts(feed, cutoff_us), routes)
        .filter(is_ever_active())
        .select(
            "alert_id",
            F.struct(*GROUP_KEY, *ROUTE_SETTINGS).alias("group"),
            "starts_at",
            "ends_at",
            F.coalesce("description", F.lit("")).alias("description"),
        )
    )


def build_payloads(alerts: DataFrame, tick_s: int = 5 * MINUTE_S) -> DataFrame:
    """Build the message that each group would send at every tick.

    Expects deduplicated output of ``group_alerts``. Within a block of ticks, the message body is
    built once per interval in which the set of active alerts is unchanged.
    """
    tick_ranges = alerts.withColumns(
        {
            "enters": ceil_period_index("starts_at", tick_s),
            "leaves": ceil_period_index("ends_at", tick_s),
        }
    ).filter("enters < leaves")
    block_bounds = (
        F.floor(F.expr(tick) / TICKS_PER_BLOCK) for tick in ("enters", "leaves - 1")
    )
    clipped_ranges = explode_range(tick_ranges, *block_bounds, "block").withColumns(
        {
            "enters": F.greatest("enters", F.col("block") * TICKS_PER_BLOCK),
            "leaves": F.least("leaves", (F.col("block") + 1) * TICKS_PER_BLOCK),
        }
    )
    change_points = clipped_ranges.groupBy("group", "block").agg(
        F.expr(
            "sort_array(array_union(collect_set(enters), collect_set(leaves))) AS changes"
        )
    )
    interval_payloads = (
        clipped_ranges.join(change_points, ["group", "block"])
        .selectExpr("*", "posexplode(changes) AS (position, since)")
        .filter("enters <= since AND since < leaves")
        .groupBy("group", "since", F.expr("get(changes, position + 1) - 1 AS until"))
        .agg(F.count("*").alias("alerts"), _message_text().alias("body"))
    )
    return interval_payloads.withColumn(
        "tick", F.explode(F.sequence("since", "until"))
    ).select(
        "group.route",
        F.col("group.alertname").alias("title"),
        "group.component",
        period_start(F.col("tick"), tick_s).alias("tick"),
        "group.receiver",
        "alerts",
        "body",
    )


def build_schedule(alerts: DataFrame, cutoff_us: int) -> DataFrame:
    """Return the checks up to ``cutoff_us`` that send a message or close a group.

    Expects deduplicated output of ``group_alerts``.

    ``reason`` is 'first', 'changed', 'repeat', 'resolved', or ``SILENT`` for a group that closes
    without sending. Alerts are reduced to the checks at which they enter and leave their group,
    so an open group's window partition has at most one row per check, regardless of alert count.
    """

    def ceil_check_index(column: str) -> Column:
        interval = f"(group.group_interval_s * {MICROS_PER_SECOND}L)"
        elapsed = f"greatest(unix_micros({column}) - first_check, 0)"
        return F.expr(f"({elapsed} + {interval} - 1) div {interval}")

    count_deltas = (
        _with_first_check(alerts.drop("description"))
        .withColumns(
            {
                "enters": ceil_check_index("starts_at"),
                "leaves": ceil_check_index("ends_at"),
            }
        )
        # An alert that is inactive at every check nets to zero but still triggers the first check.
        .selectExpr(
            "group",
            "first_check",
            """stack(2, if(enters < leaves, enters, 0), 1,
                        if(enters < leaves, leaves, 0), -1) AS (check, change)""",
        )
        .groupBy("group", "first_check", "check")
        .agg(F.sum("change").alias("change"))
    )
    check_window = Window.partitionBy("first_check", "group").orderBy("check")
    active_counts = count_deltas.withColumns(
        {
            "alerts": F.sum("change").over(check_window),
            "unchanged": F.coalesce(
                F.lead("check").over(check_window) - F.col("check") - 1, F.lit(0)
            ),
            "every": F.ceil(
                F.col("group.repeat_interval_s") / F.col("group.group_interval_s")
            ),
        }
    )
    offset = f"(check + repeat * every) * group.group_interval_s * {MICROS_PER_SECOND}"
    return (
        explode_range(
            active_counts, F.expr("0L"), F.expr("unchanged div every"), "repeat"
        )
        .selectExpr(
            "group.route",
            "group.receiver",
            "group.alertname",
            "group.component",
            f"timestamp_micros(first_check + {offset}) AS sent_ts",
            f"""CASE WHEN repeat > 0 THEN 'repeat'
                     WHEN check = 0 THEN if(alerts > 0, 'first', '{SILENT}')
                     ELSE if(alerts > 0, 'changed', 'resolved') END AS reason""",
            "alerts",
        )
        .filter(F.col("sent_ts") <= micros_to_timestamp(cutoff_us))
    )


def resume_from_schedule(alerts: DataFrame, previous_schedule: DataFrame) -> DataFrame:
    """Adjust the output of ``group_alerts`` so that scheduling resumes from ``previous_schedule``.

    A group's only state is the time it last sent or closed. Alerts that had ended by then are
    dropped. Those still active have ``starts_at`` reset so that the first check is at that time.
    """
    last_checks = previous_schedule.groupBy(F.struct(*GROUP_KEY).alias("key")).agg(
        F.max("sent_ts").alias("last")
    )
    reopen_time = f"timestamp_micros(unix_micros(last) - group.group_wait_s * {MICROS_PER_SECOND}L)"
    return (
        alerts.withColumn("key", _group_key())
        .join(last_checks, "key", "left")
        .filter("last IS NULL OR ends_at > last")
        .withColumn(
            "starts_at", F.expr(f"if(starts_at <= last, {reopen_time}, starts_at)")
        )
        .select(alerts.columns)
    )


def build_message_lines(messages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Join each message to the ``group_alerts`` rows active at ``sent_ts``, with descriptions."""
    hourly_alerts = explode_range(
        alerts.withColumn("key", _group_key()).drop("group"),
        floor_period_index("starts_at", HOUR_S),
        floor_period_index("ends_at", HOUR_S),
        "hour",
    )
    return (
        messages.withColumns(
            {"key": F.struct(*GROUP_KEY), "hour": floor_period_index("sent_ts", HOUR_S)}
        )
        .join(hourly_alerts, ["hour", "key"])
        .filter("starts_at <= sent_ts AND sent_ts < ends_at")
        .select(*messages.columns, "alert_id", "description")
    )


def _group_key() -> Column:
    return F.struct(*(F.col(f"group.{name}").alias(name) for name in GROUP_KEY))


def _message_text() -> Column:
    lines = F.sort_array(F.collect_list(F.struct("alert_id", "description")))[
        "description"
    ]
    return F.concat(F.array_join(lines, "\n"), F.lit("\n"))


def _with_first_check(alerts: DataFrame) -> DataFrame:
    """Add ``first_check``, the open time of each alert's group plus its wait, in microseconds.

    This step is sequential: a group's close time depends on its open time, which depends on the
    previous close time. However, a group is always closed after a gap longer than wait plus
    interval, so its timeline is split at such gaps into independently processed sessions.
    """
    alerts = alerts.withColumn("hour", floor_period_index("starts_at", HOUR_S))
    open_times = _find_group_open_times(_merge_active_intervals(alerts))
    hour_bounds = (
        F.expr(floor_period_index_sql(bound, HOUR_S))
        for bound in ("opened", "last_start")
    )
    return (
        alerts.join(explode_range(open_times, *hour_bounds, "hour"), ["group", "hour"])
        .filter("unix_micros(starts_at) BETWEEN opened AND last_start")
        .selectExpr(
            *alerts.columns,
            f"opened + group.group_wait_s * {MICROS_PER_SECOND}L AS first_check",
        )
    )


def _merge_active_intervals(alerts: DataFrame) -> DataFrame:
    """Collect the alerts' active intervals into ``spells``, per group and start hour.

    Overlapping alerts affect a group like a single long alert. Intervals whose start and end have
    the same longest common binary prefix all overlap at that prefix's split point, so they can be
    merged map-side, which reduces an alert storm before the shuffle.
    """
    split_prefix = "shiftright(end, length(bin(start ^ end)) - 1)"
    return (
        alerts.selectExpr(
            "*", "unix_micros(starts_at) AS start", "unix_micros(ends_at) AS end"
        )
        .groupBy(
            "group", "hour", F.expr("length(bin(start ^ end))"), F.expr(split_prefix)
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("group", "hour")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spells"))
    )


def _find_group_open_times(hourly_intervals: DataFrame) -> DataFrame:
    """Return each time a group ``opened``, with ``last_start``, the bound on its alerts' starts."""
    wait, interval = (
        f"(group.group_{name}_s * {MICROS_PER_SECOND}L)"
        for name in ("wait", "interval")
    )
    group_window = Window.partitionBy("group").orderBy("hour")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_us = F.expr("spells[0].start") - F.max(F.array_max("spells.end")).over(
        preceding_window
    )
    session_start = F.when(gap_us <= F.expr(f"{wait} + {interval}"), None).otherwise(
        F.col("hour")
    )
    sessions = hourly_intervals.withColumn("piece", session_start).select(
        "group", "hour", F.max("piece").over(group_window).alias("piece")
    )

    def build_close_time_sql(open_time: str) -> str:
        check_after_end = (
            f"spell.end + pmod({open_time} + {wait} - spell.end, {interval})"
        )
        return f"greatest({open_time} + {wait}, {check_after_end})"

    open_times_sql = f"""aggregate(
        spells, struct(CAST(array() AS array<bigint>) AS times, bigint(NULL) AS closes),
        (so_far, spell) -> if(
            spell.start <= so_far.closes,
            struct(so_far.times AS times,
                greatest(so_far.closes, {build_close_time_sql("element_at(so_far.times, -1)")}) AS closes),
            struct(so_far.times || array(spell.start) AS times,
                {build_close_time_sql("spell.start")} AS closes)),
        finished -> finished.times)"""
    return (
        hourly_intervals.join(sessions, ["group", "hour"])
        .groupBy("group", "piece")
        .agg(
            F.sort_array(F.flatten(F.collect_list("spells"))).alias("spells"),
            ((F.max("hour") + 1) * HOUR_S * MICROS_PER_SECOND).alias("piece_end"),
        )
        .selectExpr("group", "piece_end", f"{open_times_sql} AS times")
        .selectExpr("*", "posexplode(times) AS (position, opened)")
        .selectExpr(
            "group",
            "opened",
            "coalesce(get(times, position + 1), piece_end) - 1 AS last_start",
        )
    )
