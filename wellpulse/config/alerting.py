"""Load and validate alert rules and notification routes."""

import operator
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib.resources import files
from pathlib import Path

COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True, kw_only=True)
class Threshold:
    """A rule's threshold condition and hold duration. See ``alert_rules.toml`` for details."""

    rule_id: str
    comparison: str
    threshold: float
    hold_s: int
    decimals: int | None = None
    no_data: str = "ok"

    def __post_init__(self):
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"{self.rule_id}: comparison must be one of {', '.join(COMPARISONS)}"
            )
        if not isinstance(self.threshold, int | float) or not isinstance(
            self.decimals, int | None
        ):
            raise ValueError(f"{self.rule_id}: threshold and decimals must be numbers")
        if self.no_data not in ("ok", "alerting"):
            raise ValueError(f"{self.rule_id}: no_data must be 'ok' or 'alerting'")
        if not isinstance(self.hold_s, int) or self.hold_s < 0:
            raise ValueError(
                f"{self.rule_id}: hold_s must be whole seconds and not negative"
            )


@dataclass(frozen=True, kw_only=True)
class Rule(Threshold):
    """An alert rule on a built-in service signal."""

    alertname: str
    signal: str
    severity: str
    component: str
    summary: str
    description: str
    kpi: str | None = None


@dataclass(frozen=True)
class Route:
    """A notification route with defaults applied. See ``notification_routes.toml`` for details."""

    number: int
    receiver: str
    group_wait_s: int
    group_interval_s: int
    repeat_interval_s: int
    match: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (
            self.group_wait_s < 0
            or min(self.group_interval_s, self.repeat_interval_s) <= 0
        ):
            raise ValueError(
                f"Route {self.number}: wait must be 0 or more, intervals above 0"
            )


def load_rules(path: str | None = None) -> dict[str, Rule]:
    """Load rules from a TOML file or the bundled defaults, keyed by rule ID."""
    config = read_toml(path, "alert_rules.toml")
    return {
        rule_id: Rule(rule_id=rule_id, **fields) for rule_id, fields in config.items()
    }


def load_routes(
    path: str | None = None, default_file: str = "notification_routes.toml"
) -> list[Route]:
    """Load routes from ``path`` or the bundled file, numbered from 1 with the default last."""
    config = read_toml(path, default_file)
    overrides = [*config.get("route", []), {}]
    return [
        Route(i, **config["default"] | override)
        for i, override in enumerate(overrides, start=1)
    ]


def read_toml(path: str | None, default_file: str) -> dict:
    """Parse the TOML file at ``path``, or the bundled ``default_file`` if no path is given."""
    source = Path(path) if path else files(__package__) / default_file
    return tomllib.loads(source.read_text(encoding="utf-8"))
