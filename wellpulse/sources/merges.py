"""Strategies for merging a batch into a stored table by appending only new rows and revisions.

All of them are idempotent, so an interrupted job can safely be rerun.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wellpulse.functions.clock import floor_period_index
from wellpulse.operators.backlog import Backlog
from wellpulse.operators.rows import (
    matching,
    sort_and_deduplicate,
    partition_id_by_group,
    estimate_shuffle_partitions,
)
from wellpulse.operators.spans import Span, time_span
from wellpulse.session import truncate_lineage
from wellpulse.sources.store import DayPartitioner, Store, Table

# Relative tolerance for float sums, whose run-to-run variation should not count as a change.
FLOAT_TOLERANCE = 1e-12


def get_affected_partitions(
    store: Store, table: Table, rows: DataFrame
) -> list[str] | None:
    """Return the stored partitions ``rows`` map to, or None for an existing unpartitioned table."""
    if table.partition is None:
        return None if store.has(table) else []
    if stored := store.partitions(table):
        affected = {
            row[0] for row in rows.select(table.partition.value()).distinct().collect()
        }
        return [partition for partition in stored if partition in affected]
    return []


def get_overlapping_partitions(store: Store, table: Table, span: Span) -> list[str]:
    """Return the stored partitions of a time-partitioned table that overlap ``span``."""
    stored = store.partitions(table)
    return [
        name for name in stored if not table.partition.span(name).overlap(span).is_empty
    ]


def read_time_range(store: Store, table: Table, span: Span) -> DataFrame:
    """Read the rows of a time-partitioned table that fall within ``span``.

    A null timestamp is treated as a future time, so it matches every open-ended span.
    """
    return store.read(table, get_overlapping_partitions(store, table, span)).filter(
        _is_in_time_range(table, span)
    )


def read_matching(
    store: Store, table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows that match ``rows`` on ``keys``, which must determine the partition."""
    return matching(
        store.read(table, get_affected_partitions(store, table, rows)), rows, keys
    )


def filter_new_rows(
    store: Store, table: Table, rows: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the ``rows`` whose key is not yet in the table.

    ``like`` is an optional, cheaper DataFrame with the same timestamps, used for pruning.
    A duplicate has the same timestamp and partition as its original however late it arrives, so
    the pruned lookup is exact and needs neither a watermark nor growing executor state.
    """
    like = rows if like is None else like
    partitions = get_affected_partitions(store, table, like)
    if partitions == []:
        return rows
    stored = store.read(table, partitions).filter(
        _build_time_pruning_filter(table, like)
    )
    return matching(rows, stored, table.key, "left_anti")


def append_new(
    store: Store, table: Table, rows: DataFrame, cluster_by: Sequence[Column | str] = ()
) -> None:
    """Deduplicate ``rows`` and append the new ones. Rows with the same key must be identical.

    For a large load into a few time partitions, ``cluster_by`` can co-locate small groups of
    similar rows. These compress well, and the same task deduplicates and writes them.
    """
    # Repartition first, or each task would hold every row of its input files, however large.
    num_partitions = estimate_shuffle_partitions(rows)
    if not cluster_by:
        repartitioned = rows.to(table.written_schema).repartition(
            num_partitions, *table.key
        )
        store.append(
            table, filter_new_rows(store, table, repartitioned.distinct(), like=rows)
        )
        return
    partitioner = table.partition
    cluster_hash = F.xxhash64(*cluster_by)
    partition_id = partition_id_by_group(
        rows,
        F.zeroifnull(floor_period_index(partitioner.column, partitioner.seconds)),
        cluster_hash,
        num_partitions,
    )

    def cluster_and_deduplicate(new_rows: DataFrame) -> DataFrame:
        # Recompute the partition column to keep it out of the shuffle. Including the partition ID
        # in the sort order tells Spark that duplicates are already co-located.
        repartitioned = new_rows.repartitionById(
            num_partitions, partition_id
        ).withColumn(partitioner.name, partitioner.value())
        return sort_and_deduplicate(
            repartitioned,
            partitioner.name,
            *table.sort_by,
            cluster_hash,
            partitioner.column,
            partition_id,
        )

    store.append(
        table,
        filter_new_rows(store, table, rows),
        rebalance=False,
        arrange=cluster_and_deduplicate,
    )


@contextmanager
def taking_in(store: Store, ledger: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct ``rows`` not yet in ``ledger``, and append them if the block succeeds.

    Rows are marked as processed only after their outputs are stored, so a failure loses no data.
    """
    new_rows = truncate_lineage(
        filter_new_rows(store, ledger, rows.distinct(), like=rows)
    )
    yield new_rows
    store.append(ledger, new_rows)


def write_revisions(
    store: Store,
    table: Table,
    rows: DataFrame,
    partitions: Sequence[str] | None = None,
    scope_filter: Callable[[DataFrame], DataFrame] = lambda stored: stored,
) -> None:
    """Replace a revisable table's current contents with ``rows`` by appending only the changes.

    Rows outside ``partitions`` or excluded by ``scope_filter``, which selects by key, are kept.
    """
    if partitions == [] or not store.has(table):
        store.append(table, rows)
        return
    schema = StructType.fromDDL(table.schema)
    key_struct = F.struct(*table.key).alias("key")
    row_struct = F.struct(*schema.names)
    existing = scope_filter(store.latest(table, partitions)).select(
        key_struct,
        F.when(~F.col("retracted").eqNullSafe(True), row_struct).alias("old"),
        F.coalesce("revision", F.lit(0)).alias("last"),
    )
    presence_matches = F.col("old").isNull() == F.col("new").isNull()
    changes = (
        existing.join(
            rows.to(schema).select(key_struct, row_struct.alias("new")), "key", "full"
        )
        .filter(~reduce(and_, map(_is_unchanged, schema), presence_matches))
        .selectExpr(
            "last", "old", "posexplode(array_compact(array(old, new))) AS (nth, row)"
        )
        .selectExpr(
            "row.*",
            "last + nth + 1 AS revision",
            "if(nth = 0 AND old IS NOT NULL, true, NULL) AS retracted",
        )
    )
    store.append(table, changes)


def write_revisions_for_keys(
    store: Store,
    table: Table,
    rows: DataFrame,
    affected_rows: DataFrame,
    keys: Sequence[str],
) -> None:
    """Replace the current rows that match ``affected_rows`` on ``keys`` with ``rows``."""
    partitions = get_affected_partitions(store, table, affected_rows)
    write_revisions(
        store,
        table,
        rows,
        partitions,
        lambda stored: matching(stored, affected_rows, keys),
    )


def write_revisions_for_backlog(
    store: Store, table: Table, rows: DataFrame, backlog: Backlog
) -> None:
    """Replace a time-partitioned table's contents with ``rows`` for the times in ``backlog``.

    When input arrives in order, the table has no rows that recent and this is a plain append.
    """

    def filter_to_backlog(df: DataFrame) -> DataFrame:
        return backlog.covered(df, table.partition.column)

    write_revisions(
        store,
        table,
        filter_to_backlog(rows),
        get_overlapping_partitions(store, table, backlog.span),
        filter_to_backlog,
    )


def upsert(
    store: Store,
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] | None = None,
) -> None:
    """Upsert ``rows``, applying ``combine`` to their union with stored rows matching on ``keys``.

    ``keys`` defaults to the table's key. ``combine`` must be idempotent when rows are replayed.
    """
    keys, all_rows = keys or table.key, rows
    partitions, time_filter = get_affected_partitions(store, table, rows), F.lit(True)

    def filter_affected(stored: DataFrame) -> DataFrame:
        return matching(stored.filter(time_filter), rows, keys)

    if partitions != []:
        time_filter = _build_time_pruning_filter(table, rows)
        all_rows = rows.unionByName(
            filter_affected(store.read(table, partitions)).select(rows.columns)
        )
    write_revisions(store, table, combine(all_rows), partitions, filter_affected)


def upsert_totals(
    store: Store,
    table: Table,
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Add a micro-batch's ``rows`` to the stored totals, recording the last ``batch_id`` applied.

    Addition is not idempotent, so totals that already include this batch are skipped.
    """
    if store.has(table):
        stored = store.history(table, get_affected_partitions(store, table, rows))
        already_applied = stored.filter(F.col("batch_id") == batch_id)
        rows = truncate_lineage(matching(rows, already_applied, table.key, "left_anti"))
    upsert(
        store,
        table,
        rows,
        lambda all_rows: aggregate(all_rows).withColumn("batch_id", F.lit(batch_id)),
    )


def _is_in_time_range(table: Table, span: Span) -> Column:
    return span.covers(table.partition.column) | F.col(table.partition.column).isNull()


def _build_time_pruning_filter(table: Table, rows: DataFrame) -> Column:
    """Build a data-skipping filter on the time range of ``rows`` for a time-partitioned table."""
    if isinstance(table.partition, DayPartitioner):
        return _is_in_time_range(table, time_span(rows, table.partition.column))
    return F.lit(True)


def _is_unchanged(field: StructField) -> Column:
    old = F.col("old")[field.name]
    new = F.col("new")[field.name]
    if isinstance(field.dataType, DoubleType):
        is_close = F.abs(F.try_divide(old, new) - 1) < FLOAT_TOLERANCE
        return old.eqNullSafe(new) | is_close.eqNullSafe(True)
    return old.eqNullSafe(new)
