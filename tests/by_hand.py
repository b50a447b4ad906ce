"""Pure-Python reference implementations for results that cannot be expressed in SQL."""

import math
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

from tests.comparing import SQL_STATEMENTS, run_sql
from wellpulse.config.alerting import load_rules

# Default routes: route ID -> (receiver, group wait in seconds, repeat interval in seconds).
ROUTES = {
    1: ("email-ops", 0, 3600),
    2: ("webhook-demo", 30, 7200),
    3: ("webhook-demo", 60, 7200),
    4: ("webhook-demo", 10, 14400),
}


def read_deduplicated_rows(data_dir: str, table_name: str, key: str) -> list[dict]:
    """Read a table's rows, deduplicated and sorted by ``key``."""
    rows_by_key = {
        row[key]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }
    return [rows_by_key[key_value] for key_value in sorted(rows_by_key)]


def simulate_notifications(alerts: list[dict], until=None) -> list[dict]:
    """Route and group alerts, then step through each group's timer to generate notifications."""
    until = until or max(alert["starts_at"] for alert in alerts)
    groups = defaultdict(list)
    for alert in alerts:
        if alert["ends_at"] is None or alert["ends_at"] > alert["starts_at"]:
            component_route = {"host": 2, "prometheus": 3}.get(alert["component"], 4)
            route = 1 if alert["severity"] == "critical" else component_route
            groups[route, alert["alertname"], alert["component"]].append(alert)
    return [
        {
            "route": route,
            "receiver": ROUTES[route][0],
            "alertname": name,
            "component": component,
        }
        | notification
        for (route, name, component), group_alerts in groups.items()
        for notification in _simulate_group_notifications(
            group_alerts, *ROUTES[route][1:], until
        )
    ]


def simulate_rule_notifications(data_dir: str) -> list[dict]:
    """Simulate notifications for the alerts that the default rules fire in the reference SQL."""
    alert_names = {rule_id: rule.alertname for rule_id, rule in load_rules().items()}
    fired_alerts = run_sql(
        data_dir,
        f"""SELECT *, firing_since AS starts_at, last_active + INTERVAL 30 SECONDS AS ends_at
        FROM ({SQL_STATEMENTS["alert_evaluation_job"]}) WHERE firing_since IS NOT NULL""",
    ).to_pylist()
    latest_ts = run_sql(data_dir, "SELECT max(ts)::TIMESTAMP FROM metric_samples")[0][
        0
    ].as_py()
    alerts = [
        alert | {"alertname": alert_names[alert["rule_id"]], "description": ""}
        for alert in fired_alerts
    ]
    return simulate_notifications(alerts, latest_ts)


def _simulate_group_notifications(alerts, wait_s, repeat_s, until):
    start_times = sorted(alert["starts_at"] for alert in alerts)
    while start_times:
        now, last_sent_alerts, last_sent_ts = (
            start_times[0] + timedelta(seconds=wait_s),
            None,
            None,
        )
        while now <= until:
            active = [
                a for a in alerts if a["starts_at"] <= now and not _has_ended(a, now)
            ]
            if not active:
                reason = "resolved" if last_sent_alerts else None
            elif active != last_sent_alerts:
                reason = "changed" if last_sent_alerts else "first"
            else:
                reason = (
                    "repeat"
                    if now - last_sent_ts >= timedelta(seconds=repeat_s)
                    else None
                )
            if reason:
                text = "".join(f"{alert['description'] or ''}\n" for alert in active)
                yield {
                    "sent_ts": now,
                    "reason": reason,
                    "alerts": len(active),
                    "text": text,
                }
                last_sent_alerts, last_sent_ts = active, now
            if not active:
                break
            now += timedelta(seconds=300)
        start_times = [start for start in start_times if start > now]


def _has_ended(alert, now) -> bool:
    return alert["ends_at"] is not None and alert["ends_at"] <= now


def format_significant(value: float | None) -> str:
    """Format a number with four significant digits."""
    if value is None or math.isnan(value):
        return "NaN"
    return f"{value:+}".replace("inf", "Inf") if math.isinf(value) else f"{value:.4g}"


def format_si(value: float | None) -> str:
    """Format a number with four significant digits and an SI prefix."""
    prefix = ""
    if value and math.isfinite(value):
        large_prefixes = list("kMGTPEZY")
        small_prefixes = list("munpfazy")
        while abs(value) >= 1000 and large_prefixes:
            value = value / 1000
            prefix = large_prefixes.pop(0)
        while abs(value) < 1 and small_prefixes:
            value = value * 1000
            prefix = small_prefixes.pop(0)
    return format_significant(value) + prefix


def summary(alert: dict) -> str | None:
    """Render an alert's summary template."""

    def render_placeholder(match: re.Match) -> str:
        label, value = match["label"], alert["value"]
        if label:
            is_known = label in (
                "alertname",
                "severity",
                "component",
                "job",
                "instance",
            )
            return (is_known and alert[label]) or ""
        if match["percent"]:
            return format_significant(None if value is None else value * 100) + "%"
        return format_si(value)

    expr_pattern = (
        r"\$labels\.(?P<label>\w+)|\$value *\| *humanize(?P<percent>Percentage)?"
    )
    template = alert["summary_tpl"]
    return template and re.sub(
        rf"\{{\{{ *(?:{expr_pattern}) *\}}\}}",
        render_placeholder,
        template,
        flags=re.ASCII,
    )
