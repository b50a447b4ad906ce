"""Refresh the dashboard tables and run health checks on the monitoring stack."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import DAY_S, HOUR_S
from wellpulse.operators.spans import Span
from wellpulse.plans.health import check_snapshots
from wellpulse.plans.panels import dashboard_series, legend_values
from wellpulse.sources.merges import write_revisions
from wellpulse.sources.store import Store, Table

PANEL_SERIES_KEY = ("panel", "legend")
PANEL_SERIES = Table(
    "panel_series",
    "panel string, legend string, eval_ts timestamp, value double",
    (*PANEL_SERIES_KEY, "eval_ts"),
    revisable=True,
)
PANEL_VALUES = Table(
    "panel_values",
    """panel string, legend string, points bigint, last_value double, mean_value double,
    max_value double, sum_value double, color string""",
    PANEL_SERIES_KEY,
    revisable=True,
)

_HEALTH_CHECK_SCHEMA = """snapshot_id bigint, ts timestamp, api_health string, node_health string,
    datasource_status string, failed_checks array<string>, passed boolean"""
HEALTH_CHECKS = Table(
    "health_checks", _HEALTH_CHECK_SCHEMA, ["snapshot_id"], revisable=True
)
HEALTH_FAILURES = Table(
    "health_failures",
    _HEALTH_CHECK_SCHEMA,
    ["snapshot_id"],
    format="json",
    revisable=True,
)


def get_display_span(end: int, range_s: int = HOUR_S) -> Span:
    """Return the span of ``range_s`` seconds ending at ``end`` (microseconds)."""
    return Span(end, end).reaching_back(range_s)


def refresh(
    store: Store, read_samples: Callable[[Span], DataFrame], display_span: Span
) -> None:
    """Refresh all panels for ``display_span``, reading only that span and its lookback window."""
    write_revisions(
        store,
        PANEL_SERIES,
        dashboard_series(read_samples(display_span.reaching_back(DAY_S)), display_span),
    )
    write_revisions(store, PANEL_VALUES, legend_values(store.read(PANEL_SERIES)))


def check_stack_health(store: Store, snapshots: DataFrame) -> None:
    """Write the health check results for each snapshot and a report of the failed snapshots."""
    write_revisions(store, HEALTH_CHECKS, check_snapshots(snapshots))
    write_revisions(
        store, HEALTH_FAILURES, store.read(HEALTH_CHECKS).filter("NOT passed")
    )


def is_stack_healthy(store: Store) -> bool:
    """Return whether the latest checked snapshot passed, or False if there are no snapshots."""
    latest_passed = F.max_by("passed", F.struct("ts", "snapshot_id"))
    return bool(store.read(HEALTH_CHECKS).agg(latest_passed).first()[0])
