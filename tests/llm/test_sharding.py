"""Test shard balance, slot assignment and key reassignment on the consistent hash ring."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from wellpulse.llm.sharding import Ring, assign_shards, write_shards


def get_shard_assignments(df, *args, **kwargs):
    return {
        row.doc_id: row.shard for row in assign_shards(df, *args, **kwargs).collect()
    }


def test_shards_are_balanced_and_slots_contiguous_despite_hot_key(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, None)] * 5, *[(1, "again")] * 40]
    rows += [(7 if i % 2 else i, str(i)) for i in range(950)]
    docs_df = documents(spark, rows).withColumns(
        {"slot": F.lit("old"), "a.b": F.lit(1)}
    )
    sharded_rows = assign_shards(docs_df, 8).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {row.cell for row in sharded_rows} == {"theirs"}
    sizes = Counter(row.shard for row in sharded_rows)
    assert sorted(sizes.items()) == [(shard, 125 + (shard < 3)) for shard in range(8)]
    assert {(r.shard, r.slot) for r in sharded_rows} == {
        (s, i) for s in sizes for i in range(sizes[s])
    }
    assert Counter(assign_shards(docs_df.repartition(7), 8).collect()) == Counter(
        sharded_rows
    )


def test_splitting_hot_key_does_not_change_assignments(spark):
    rows = [(None if i % 3 else i, str(i % 2_900)) for i in range(3_000)]
    docs_df = documents(spark, rows).withColumns(
        {"lane": F.lit("theirs"), "rank": F.lit("theirs")}
    )
    sharded_df = assign_shards(docs_df, 8, lane_rows=10)
    assert Counter(sharded_df.collect()) == Counter(assign_shards(docs_df, 8).collect())
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]


def test_keys_map_to_next_node_clockwise_when_capacity_allows(spark):
    docs_df = (
        spark.range(2_000).toDF("doc_id").withColumn("position", F.xxhash64("doc_id"))
    )
    ring = Ring.of(5, 3)
    for row in assign_shards(docs_df, 5, slack=9, virtual_nodes=3).collect():
        assert row.shard == ring.owners[np.searchsorted(ring.points, row.position) % 15]


def test_bulk_assignment_matches_per_key_assignment():
    ring, capacities = Ring.of(4, 5), [30, 30, 29, 29]
    cell_counts = [(3, 50), (4, 1), (19, 7), (23, 20), (38, 40)]
    loads, expected = [0] * 4, []
    for cell, row_count in cell_counts:
        for rank in range(row_count):
            clockwise_shards = np.roll(ring.owners, -(cell % 20))
            shard = next(s for s in clockwise_shards if loads[s] < capacities[s])
            expected.append((cell, rank, shard, loads[shard]))
            loads[shard] += 1
    assert expected == [
        (cell, rank, shard, slot + rank - first_rank)
        for cell, first_rank, last_rank, shard, slot in ring.fill(
            cell_counts, capacities
        )
        for rank in range(first_rank, last_rank + 1)
    ]


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    baseline = get_shard_assignments(docs_df, 8)
    with_extra_shard = get_shard_assignments(docs_df, 9)
    with_extra_rows = get_shard_assignments(spark.range(20_200).toDF("doc_id"), 8)
    assert (
        np.mean([with_extra_shard[key] != shard for key, shard in baseline.items()])
        < 1.5 / 9
    )
    assert (
        np.mean([with_extra_rows[key] != shard for key, shard in baseline.items()])
        < 0.02
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_shards_are_written_in_parts_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2), str(tmp_path / "out"), 10
    )
    part_df = spark.read.parquet(str(tmp_path / "out" / "shard=1" / "part=2"))
    assert [row.slot for row in part_df.collect()] == [20, 21, 22, 23, 24]
