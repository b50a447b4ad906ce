"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from
its key whose shard is not full. No shard can exceed its capacity, and adding a shard or new rows
reassigns few existing rows.

Rows are hashed into rounds and assigned arc by arc within each round, so all rows in a *cell*, a
(round, arc) pair, see the same full shards. Spark counts the rows per cell; the number of cells is
independent of the data. Capacity is allocated from these counts, so each row then needs only its
rank within its cell. Large cells are ranked in hash-range subpartitions (*lanes*), which keeps task
size bounded regardless of hot keys or table size.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wellpulse.llm.arrays import mix
from wellpulse.llm.frames import (
    MAX_BROADCAST_ROWS,
    materialize_lookup,
    unique_column_name,
)


@dataclass(frozen=True)
class Ring:
    """A hash ring. Arc ``i`` ends at the virtual node ``points[i]``, owned by shard ``owners[i]``."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring of ``num_shards`` shards. Node positions are independent of other shards."""
        owners, nodes = np.divmod(np.arange(num_shards * virtual_nodes), virtual_nodes)
        points = mix(owners << 32 | nodes).view(np.int64)
        order = np.argsort(points)
        return cls(points[order], owners[order])

    def arc(self, key_hash: Column) -> Column:
        """Find the index of the arc containing a 64-bit hash using binary search."""
        points = F.from_json(F.lit(json.dumps(self.points.tolist())), "array<long>")
        strides = [2**bit for bit in reversed(range(len(self.points).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            is_before_key = F.get(points, index + stride - 1) < key_hash
            return F.when(is_before_key, index + stride).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance) % len(self.points)

    def fill(
        self, cell_counts: Iterable[tuple[int, int]], capacities: list[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Allocate cells to shards in order, yielding (cell, first rank, last rank, shard, first slot)."""
        owners = self.owners.tolist()
        loads = [0] * len(capacities)
        next_node = list(range(len(owners)))
        for cell, num_rows in cell_counts:
            arc, num_assigned = cell % len(owners), 0
            while num_assigned < num_rows:
                shard = owners[next_node[arc]]
                chunk_size = min(
                    num_rows - num_assigned, capacities[shard] - loads[shard]
                )
                if chunk_size:
                    yield cell, num_assigned, num_assigned + chunk_size - 1, shard, loads[
                        shard
                    ]
                    num_assigned += chunk_size
                    loads[shard] += chunk_size
                else:
                    next_node[arc] = next_node[(next_node[arc] + 1) % len(owners)]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
    num_rounds: int = 16,
    lane_rows: int = 100_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Shard capacity is ``1 + slack`` times the mean row count. With no slack, shard sizes differ by
    at most one; with slack, fewer rows overflow from the shard their key hashes to.

    Null keys are treated like any other key. Rows with the same key start at the same ring position,
    but a content hash determines their round and breaks ties, so results are deterministic.
    Duplicate rows each get a slot, and empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are overwritten; all others are preserved. ``lane_rows`` is the approximate
    maximum number of distinct rows sorted together and does not affect the result.
    """
    if min(num_shards, virtual_nodes, num_rounds, lane_rows) < 1 or slack < 0:
        raise ValueError("Counts must be positive, and slack not negative")
    ring = Ring.of(num_shards, virtual_nodes)
    hash_cols = (
        f.name for f in df.schema if isinstance(f.dataType, NumericType | StringType)
    )
    content_hash = F.xxhash64(
        F.lit(num_rounds), key, *(f"`{name.replace('`', '``')}`" for name in hash_cols)
    )
    cell_col, rank_col, allocation_col = (
        unique_column_name(df, name) for name in ("cell", "rank", "share")
    )
    df = df.withColumn(
        cell_col,
        F.pmod(content_hash, F.lit(num_rounds)) * len(ring.points)
        + ring.arc(F.xxhash64(key)),
    )

    counts = df.groupBy(cell_col).count().toArrow().sort_by(cell_col)
    cells, sizes = (column.to_pylist() for column in counts.columns)
    allocations = list(
        ring.fill(
            zip(cells, sizes, strict=True),
            _compute_shard_capacities(sum(sizes), num_shards, slack),
        )
    )
    columns = list(np.array(allocations, np.int64).reshape(-1, 5).T)
    table = pa.table(columns, ["cell", "first", "last", "shard", "slot"])
    plan = df.sparkSession.createDataFrame(table).select(
        F.struct("*").alias(allocation_col)
    )

    allocation = F.col(allocation_col)
    num_lanes = math.ceil(max(sizes, default=1) / lane_rows)
    return (
        _add_rank(df, rank_col, cell_col, content_hash, num_lanes)
        .join(
            F.broadcast(plan) if len(allocations) <= MAX_BROADCAST_ROWS else plan,
            (F.col(cell_col) == allocation.cell)
            & F.col(rank_col).between(allocation.first, allocation.last),
        )
        .withColumns(
            {
                "shard": allocation.shard.cast("int"),
                "slot": allocation.slot + F.col(rank_col) - allocation.first,
            }
        )
        .drop(cell_col, rank_col, allocation_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot."""
    part_col = unique_column_name(sharded_df, "part")
    (
        sharded_df.withColumn(part_col, F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", part_col)
        .sortWithinPartitions("shard", part_col, "slot")
        .write.partitionBy("shard", part_col)
        .parquet(path)
    )


def _add_rank(
    df: DataFrame, rank_col: str, cell_col: str, sort_hash: Column, num_lanes: int
) -> DataFrame:
    """Add each row's zero-based rank within its cell, ordered by a 64-bit hash.

    Each lane is a hash range, so the rank is the rank within the lane plus earlier lanes' row counts.
    """
    if num_lanes == 1:
        cell_window = Window.partitionBy(cell_col).orderBy(sort_hash)
        return df.withColumn(rank_col, F.row_number().over(cell_window) - 1)
    lane_col = unique_column_name(df, "lane")
    df = df.withColumn(
        lane_col, F.shiftright(sort_hash, 64 - (num_lanes - 1).bit_length())
    )
    offset = F.sum(F.count("*")).over(
        Window.partitionBy(cell_col).orderBy(lane_col)
    ) - F.count("*")
    offset_struct = F.struct(
        F.col(cell_col).alias("cell"),
        F.col(lane_col).alias("lane"),
        offset.alias("passed"),
    )
    offsets_df = materialize_lookup(
        df.groupBy(cell_col, lane_col)
        .agg(offset_struct.alias(rank_col))
        .select(rank_col)
    )
    offset_row = F.col(rank_col)
    lane_window = Window.partitionBy(cell_col, lane_col).orderBy(sort_hash)
    return (
        df.join(
            offsets_df,
            (F.col(cell_col) == offset_row.cell) & (F.col(lane_col) == offset_row.lane),
        )
        .withColumn(rank_col, offset_row.passed + F.row_number().over(lane_window) - 1)
        .drop(lane_col)
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]
