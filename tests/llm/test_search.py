"""Test M-tree top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from wellpulse.llm.mtree import LEAF, MAX_SCORE, MTree
from wellpulse.llm.search import QUERIES_PER_TRAVERSAL, build_index, search_top_k


def by_hand(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [(sum(a * b for a, b in zip(query, vector)), i) for i, vector in rows]
        top_k = sorted((-score, i) for score, i in scores if i != query_id)[:k]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def vectors(spark, rows, element_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")
    )


def test_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(spark):
    rng = random.Random(1)
    random_vectors = [
        [rng.randint(-4, 4) * rng.choice([1, 1, 30]) for _ in range(4)]
        for _ in range(400)
    ]
    all_vectors = [
        *random_vectors,
        *[[1, 2, 3, 4]] * 200,
        [0, 0, 0, 0],
        [],
        [5],
        [1, 1, 1, 1, 900],
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(all_vectors)), all_vectors, strict=True)
    )
    queries = [*rows[:-4:25], *rows[-4:]]
    invalid_rows = [(None, [9, 9]), (1_000, None), (1_001, [99, None])]
    index = build_index(
        vectors(spark, [*rows, *rows[:9], *invalid_rows]), shard_rows=200, page_size=4
    )
    result_df = search_top_k(
        index, vectors(spark, [*queries, queries[0], *invalid_rows]), 7, block_rows=12
    )
    assert sorted(map(tuple, result_df.collect())) == by_hand(rows, queries, 7)


def test_query_block_larger_than_traversal_batch_size(spark):
    points = np.random.default_rng(3).integers(
        -9, 10, size=(2 * QUERIES_PER_TRAVERSAL + 1, 3)
    )
    rows = list(enumerate(points.tolist()))
    result_df = search_top_k(
        build_index(vectors(spark, rows[::9])), vectors(spark, rows), 3
    )
    assert sorted(map(tuple, result_df.collect())) == by_hand(rows[::9], rows, 3)


def test_floats_with_fewer_candidates_than_k(spark):
    rows = [(1, [0.5, -1.0]), (2, [0.25, 2.0]), (3, [-8.0, 0.0])]
    vectors_df = vectors(
        spark, [*rows, (4, [math.nan, 1.0]), (5, [1.0, -math.inf])], "float"
    )
    result_rows = search_top_k(build_index(vectors_df), vectors_df).collect()
    assert sorted(map(tuple, result_rows)) == by_hand(rows, rows, 10)


def test_empty_index_or_queries(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert search_top_k(build_index(empty_df), single_row_df).collect() == []
    assert search_top_k(build_index(single_row_df), empty_df).collect() == []


def test_pruning_skips_most_computations_on_clustered_vectors():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4_000)]
    points += rng.normal(scale=0.05, size=points.shape)
    points = np.floor(1024 * points / np.linalg.norm(points, axis=1)[:, None]).astype(
        int
    )
    tree = MTree.build(np.arange(len(points)), points, page_size=16)
    assert sorted(tree.ids[tree.children == LEAF]) == list(range(len(points)))
    assert np.diff(tree.offsets).max() <= 16
    _, ids, _, num_computations = tree.search(points[:50], k=5)
    expected_ids = np.argsort(-(points[:50] @ points.T), axis=1, kind="stable")[:, :5]
    assert ids.reshape(50, 5).tolist() == expected_ids.tolist()
    assert num_computations < 0.1 * 50 * len(points)


@pytest.mark.parametrize(("size", "score"), [(2**31, 2**62 + 1), (2**40, MAX_SCORE)])
def test_large_scores_are_exact_or_clamped_to_max_score(size, score):
    points = np.array([[size, 1], [-size, 0]])
    _, ids, scores, _ = MTree.build(np.arange(2), points, page_size=4).search(
        points[:1], k=1
    )
    assert (ids.tolist(), scores.tolist()) == ([0], [score])
