"""Alert rule evaluation on the sample stream, and notifications from the alert stream.

Both use the maximum event time seen as their clock. Each micro-batch advances all pending periods
and timers, so targets that stop reporting and groups with no new alerts are still processed.
The clock does not advance when no rows arrive, so monitor the stream's progress externally.

Results are append-only. Late data retracts any earlier results that it changes.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from wellpulse.config.alerting import Route, Rule
from wellpulse.jobs.alerts import dispatch, evaluate_rules
from wellpulse.operators.spans import MIN_MICROS
from wellpulse.sources.store import Store
from wellpulse.streaming.runner import run_into_store


def monitor_alert_rules(
    samples: DataFrame,
    rules: Collection[Rule],
    output_dir: str,
    trigger_interval_s: int | None = None,
    routes: Sequence[Route] = (),
) -> Store:
    """Evaluate ``rules`` at every step up to the latest sample, and write ``STATE_CHANGES``.

    If ``routes`` is given, also record the resulting notifications.
    """

    def process_batch(store: Store, batch: DataFrame, _: int) -> None:
        evaluate_rules(store, batch, rules, routes, until=MIN_MICROS)

    return run_into_store(samples, output_dir, process_batch, trigger_interval_s)


def record_notifications(
    feed: DataFrame,
    routes: Sequence[Route],
    output_dir: str,
    trigger_interval_s: int | None = None,
) -> Store:
    """Record first, changed, repeat and resolved notifications as they become due."""
    return run_into_store(
        feed,
        output_dir,
        lambda store, batch, _: dispatch(store, batch, routes),
        trigger_interval_s,
    )
