"""Load and validate user-defined rules and panels on arbitrary metrics and labels."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields

from wellpulse.config.alerting import Route, Threshold, load_routes, read_toml

FUNCTIONS = ("latest", "rate", "mean", "percentile")
AGGREGATES = ("sum", "avg", "min", "max", "count")
LABEL_NAME = "[A-Za-z_][A-Za-z0-9_]*"


@dataclass(frozen=True, kw_only=True)
class MetricQuery:
    """A series selector and the computation to apply. See ``custom_panels.toml`` for details."""

    metric: str
    function: str
    window_s: int = 300
    aggregate: str = "sum"
    by: Sequence[str] = ()
    percentile: int | None = None
    equal: Mapping[str, str] = field(default_factory=dict)
    unequal: Mapping[str, str] = field(default_factory=dict)
    matching: Mapping[str, str] = field(default_factory=dict)
    not_matching: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        matchers = (self.equal, self.unequal, self.matching, self.not_matching)
        values = [
            self.metric,
            *(value for matcher in matchers for value in dict(matcher).values()),
        ]
        labels = [*self.by, *(name for matcher in matchers for name in matcher)]
        checks = {
            f"function must be one of {', '.join(FUNCTIONS)}": self.function
            in FUNCTIONS,
            f"aggregate must be one of {', '.join(AGGREGATES)}": self.aggregate
            in AGGREGATES,
            "window_s must be 1, 2, 3 or more": type(self.window_s) is int
            and self.window_s > 0,
            "the metric and the values of matchers must be text": set(map(type, values))
            == {str},
            "by must be a list": not isinstance(self.by, str),
            "a label's name is not valid": all(
                re.fullmatch(LABEL_NAME, name) for name in labels
            ),
            "the function percentile, and only it, needs a percentile from 1 to 100, and sums": (
                self.percentile in range(1, 101) and self.aggregate == "sum"
                if self.function == "percentile"
                else self.percentile is None
            ),
        }
        for error_message, is_valid in checks.items():
            if not is_valid:
                raise ValueError(error_message)
        for pattern in (*self.matching.values(), *self.not_matching.values()):
            re.compile(pattern)


@dataclass(frozen=True, kw_only=True)
class CustomRule(Threshold):
    """An alert rule on a metric query."""

    measure: MetricQuery


@dataclass(frozen=True, kw_only=True)
class CustomPanel:
    """A panel that charts a metric query, with one line per group."""

    name: str
    measure: MetricQuery
    legend: str = ""

    def __post_init__(self):
        if not isinstance(self.legend, str):
            raise ValueError("legend must be text")


def load_custom_rules(path: str | None = None) -> list[CustomRule]:
    """Load rules from a TOML file or the bundled examples. Validation errors name the rule."""
    config = read_toml(path, "custom_rules.toml")
    return _parse_entries(
        config, lambda name, **kwargs: CustomRule(rule_id=name, **kwargs)
    )


def load_custom_panels(path: str | None = None) -> list[CustomPanel]:
    """Load panels from a TOML file or the bundled examples. Validation errors name the panel."""
    return _parse_entries(read_toml(path, "custom_panels.toml"), CustomPanel)


def load_custom_routes(path: str | None = None) -> list[Route]:
    """Load notification routes for custom rules from a TOML file or the bundled examples."""
    return load_routes(path, "custom_routes.toml")


def _parse_entries(config: dict, factory: Callable) -> list:
    if not config:
        raise ValueError("The configuration is empty")
    parsed = []
    query_fields = {query_field.name for query_field in fields(MetricQuery)}
    for name, entry in config.items():
        try:
            query = MetricQuery(
                **{key: entry[key] for key in entry if key in query_fields}
            )
            kwargs = {key: entry[key] for key in entry if key not in query_fields}
            parsed.append(factory(name=name, measure=query, **kwargs))
        except (TypeError, ValueError, re.error) as error:
            raise ValueError(
                f"{name}: {str(error).removeprefix(f'{name}: ')}"
            ) from error
    return parsed
