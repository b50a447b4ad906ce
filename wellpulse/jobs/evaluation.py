"""State that all rule evaluators persist between runs: settings, progress and matches."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import micros_to_timestamp
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.holds import extend_open_runs, with_active_since
from wellpulse.operators.ranges import STEP_S
from wellpulse.operators.spans import EMPTY_SPAN, Span
from wellpulse.session import truncate_lineage
from wellpulse.sources.merges import (
    read_time_range,
    write_revisions,
    write_revisions_for_backlog,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

SETTINGS = Table("settings", "name string, digest string", ["name"], revisable=True)


@contextmanager
def changed_settings(store: Store, **settings: object) -> Iterator[set[str]]:
    """Yield the names of the settings that have changed since the last successful run."""
    digests = {
        name: sha256(repr(value).encode()).hexdigest()
        for name, value in settings.items()
    }
    stored_digests = dict(store.read(SETTINGS).collect()) if store.has(SETTINGS) else {}
    changed = {
        name for name, digest in digests.items() if stored_digests.get(name) != digest
    }
    yield changed
    if changed:
        digest_map = F.create_map(
            *(
                F.lit(part)
                for pair in (stored_digests | digests).items()
                for part in pair
            )
        )
        write_revisions(
            store,
            SETTINGS,
            _single_row_df(store).select(
                F.explode(digest_map).alias(*SETTINGS.columns)
            ),
        )


def progress_table(name: str) -> Table:
    """Define a progress table with one row per update of a job's processed time range."""
    return Table(
        name,
        "first timestamp, last timestamp",
        ("first", "last"),
        DayPartitioner("last"),
    )


def get_processed_span(store: Store, table: Table) -> Span:
    """Return the time range that the job has processed so far."""
    if not (latest_partition := store.partitions(table)[-1:]):
        return EMPTY_SPAN
    bounds = F.unix_micros(F.min("first")), F.unix_micros(F.max("last"))
    return Span(*store.read(table, latest_partition).agg(*bounds).first())


def record_progress(
    store: Store, table: Table, previous_span: Span, current_span: Span
) -> None:
    """Append the processed time range to the progress table if it has changed."""
    if current_span != previous_span:
        bounds = micros_to_timestamp(current_span.first).alias(
            "first"
        ), micros_to_timestamp(current_span.last).alias("last")
        store.append(table, _single_row_df(store).select(*bounds), rebalance=False)


def store_matches(
    store: Store, table: Table, matches: DataFrame, backlog: Backlog
) -> DataFrame:
    """Write the matches in ``backlog``, carrying ``active_since`` over from already active alerts.

    Returns the stored matches for the backlog and the step immediately before it.
    """
    keys = [name for name in table.key if name != "eval_ts"]
    extended_backlog = backlog.reaching_back(STEP_S)
    runs = with_active_since(
        truncate_lineage(backlog.covered(matches, "eval_ts")), keys
    )
    if store.has(table):
        open_runs = backlog.preceding(
            read_time_range(store, table, extended_backlog.span), "eval_ts", STEP_S
        )
        runs = extend_open_runs(runs, open_runs, keys)
    write_revisions_for_backlog(store, table, runs, backlog)
    return extended_backlog.covered(
        read_time_range(store, table, extended_backlog.span), "eval_ts"
    )


def _single_row_df(store: Store) -> DataFrame:
    return store.spark.range(1, numPartitions=1)
