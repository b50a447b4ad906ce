"""DataFrame helpers for deduplication, joins, unions, range expansion and partition sizing."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate
from operator import call

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXPANSION_CHUNK = 4_096
MIN_OUTPUTS_PER_TASK = 100_000
MAX_OUTPUTS_PER_TASK = 20_000_000
# This many rows with a dozen labels use about 150 MB in a hash table or a sort.
MAX_HELD_PER_TASK = 500_000


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per ``key``, assuming that rows with the same key are duplicates.

    Only the selected columns are shuffled, after map-side deduplication.
    """
    return df.select(key, *columns).distinct()


def sort_and_deduplicate(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Return the distinct rows, sorted by ``order_by`` within each partition.

    The sort also detects duplicates, which avoids holding the rows again in a hash table.
    """
    dedup_window = Window.partitionBy(*order_by, *df.columns).orderBy(F.lit(0))
    deduplicated = (
        df.withColumn("_nth", F.row_number().over(dedup_window))
        .filter("_nth = 1")
        .drop("_nth")
    )
    # As with ``distinct``, -0.0 is a duplicate of 0.0 and is normalized to it.
    return deduplicated.withColumns(
        {name: F.col(name) + 0 for name, dtype in df.dtypes if dtype == "double"}
    )


def count_distinct_keys(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Compute ``n``, the exact distinct count of the integer ``key``, grouped by ``columns``.

    Up to 64 adjacent keys are shuffled as a single bitmap, so sequential ids cost a fraction of
    what ``deduplicate_by_key`` does, and sparse ids cost no more.
    """
    group_columns = df.select(*columns).columns
    return (
        df.groupBy(*columns, F.shiftright(key, 6).alias("_word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS _bits"))
        .groupBy(*group_columns)
        .agg(F.sum(F.bit_count("_bits")).alias("n"))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Each task shuffles one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def matching(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``left`` with a null-safe semi join or anti join against ``right`` on ``keys``."""
    join_key = F.struct(*keys).alias("_key")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "_key", how)
        .drop("_key")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def build_and_union(builders: Iterable[Callable[[], DataFrame]]) -> DataFrame:
    """Build DataFrames in threads so that Spark analyzes them concurrently, then union them by name."""
    with ThreadPoolExecutor() as pool:
        return union_by_name(pool.map(call, builders))


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, dropping it if the range is empty.

    Long ranges are generated in chunks, so no range has to fit in a single array. If
    ``num_partitions`` is set, the chunks are repartitioned to spread long ranges across tasks.
    """
    chunk_starts = F.when(
        first <= last, F.sequence(first, last, F.lit(EXPANSION_CHUNK))
    )
    chunks = df.select("*", last.alias("_last"), F.explode(chunk_starts).alias("_from"))
    if num_partitions:
        chunks = chunks.repartition(num_partitions)
    chunk_values = F.sequence(
        "_from", F.least(F.col("_from") + (EXPANSION_CHUNK - 1), "_last")
    )
    return chunks.withColumn(name, F.explode(chunk_values)).drop("_from", "_last")


def estimate_explode_partitions(
    df: DataFrame, fanout: Column, max_per_partition: int = MAX_OUTPUTS_PER_TASK
) -> int:
    """Estimate the partitions needed to expand each row into ``fanout`` values.

    Runs a small aggregation. Spark sizes partitions by input, which is a poor guide when a row
    can expand a millionfold.
    """
    total_outputs = df.agg(F.sum(fanout)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        total_outputs // max_per_partition + 1,
        min(total_outputs // MIN_OUTPUTS_PER_TASK, parallelism),
    )


def estimate_shuffle_partitions(df: DataFrame, fanout: Column | int = 1) -> int:
    """Estimate the partitions needed to group or sort ``fanout`` values per row in memory.

    Runs a job to count the rows. Spark sizes partitions by compressed bytes, which underestimates
    rows with repetitive labels.
    """
    return estimate_explode_partitions(df, F.lit(fanout), MAX_HELD_PER_TASK)


def partition_id_by_group(
    df: DataFrame, group_key: Column, row_hash: Column, num_partitions: int
) -> Column:
    """Assign each row a partition id so that partitions are balanced and each holds few groups.

    Each group gets adjacent partitions in proportion to its row count, and ``row_hash`` selects
    one of them. Group counts are collected to the driver, so ``group_key`` must be non-null and
    have low cardinality, like the days in a store.
    """
    if num_partitions == 1:
        return F.lit(0)
    groups, group_sizes = zip(*df.groupBy(group_key).count().collect(), strict=True)

    def lookup_by_group(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(groups)), F.lit(list(values)))[group_key]

    row_offset = lookup_by_group(accumulate(group_sizes[:-1], initial=0)) + F.pmod(
        row_hash, lookup_by_group(group_sizes)
    )
    return (row_offset / sum(group_sizes) * num_partitions).cast("int")
