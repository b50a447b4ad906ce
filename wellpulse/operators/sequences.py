"""Skew-resistant running totals, lag and lead.

A window partitioned by key sends all of a key's rows to one task. Here the caller splits the sort
order into blocks, usually time periods. Rows are windowed per key and block, and only one summary
row per block is windowed per key, to carry values across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.operators.rows import union_by_name


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Sequence[str] | None = None,
    following: Sequence[str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` in ascending ``order_by``, in a single pass.

    Each entry in ``totals`` becomes a running total per key, up to and including the current row.
    ``previous`` and ``following`` each add a struct of that name with the ``order_by`` and listed
    columns of the adjacent row, or null if there is no such row.

    ``block`` must be non-decreasing in ``order_by``. Key matching is null-safe.
    """
    totals = totals or {}
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    # Values from other blocks are carried in a summary row, which sorts before the block's data rows.
    block_window = Window.partitionBy("_block", *keys).orderBy("_own", *order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    summary_exprs = {name: F.sum(F.sum(name)).over(preceding_window) for name in totals}
    output_exprs = {name: F.sum(name).over(running_window) for name in totals}
    if previous is not None:
        row = F.struct(*order_by, *previous)
        summary_exprs["previous"] = F.lag(F.max(row)).over(key_window)
        row_or_carryover = F.when(F.col("_own"), row).otherwise(F.col("previous"))
        output_exprs["previous"] = F.lag(row_or_carryover).over(block_window)
    if following is not None:
        row = F.struct(*order_by, *following)
        summary_exprs["following"] = F.lead(F.min(row)).over(key_window)
        next_block_first_row = F.first("following").over(running_window)
        output_exprs["following"] = F.coalesce(
            F.lead(row).over(block_window), next_block_first_row
        )

    data_rows = df.withColumns({"_block": block, "_own": F.lit(True), **totals})
    # Always false. Without the count, Spark would optimize away a ``distinct`` in ``df`` on this
    # branch only, and rescan the source instead of reusing that shuffle.
    is_data_row = (F.count("*") == 0).alias("_own")
    summaries = data_rows.groupBy(*keys, "_block").agg(
        is_data_row, *(expr.alias(name) for name, expr in summary_exprs.items())
    )
    return (
        union_by_name([data_rows, summaries])
        .withColumns(output_exprs)
        .filter("_own")
        .drop("_own", "_block")
    )
