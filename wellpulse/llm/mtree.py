"""An M-tree (Ciaccia, Patella and Zezula, 1997) for inner product search over one vector shard.

The tree is stored as a list of pages. An internal entry holds a routing vector, the covering radius
of its subtree and its distance to the parent routing vector. A leaf entry holds only a vector and
its parent distance.

The inner product is not a metric, so vectors are mapped onto a sphere by adding one coordinate.
On that sphere, a smaller distance to the query corresponds to a higher inner product.
"""

import math
from dataclasses import dataclass

import numpy as np

from wellpulse.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

LEAF = -1
# Bounds are widened by more than the floating-point error of distances on the unit sphere.
TOLERANCE = 1e-6
MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as flat entry arrays. Page 0 is the root; page ``p`` starts at ``offsets[p]``."""

    offsets: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load the tree top-down, assigning each vector to its nearest pivot (routing vector)."""
        points = vectors / _max_norm(vectors)
        points = np.column_stack([points, np.sqrt((1 - _norms(points) ** 2).clip(0))])
        pages = []
        queue = [(np.arange(len(ids)), np.zeros(len(ids)))]
        for members, parent_distances in queue:
            if len(members) <= page_size:
                leaf_radii = np.zeros(len(members))
                pages.append(
                    (members, leaf_radii, parent_distances, np.full(len(members), LEAF))
                )
                continue
            max_pivots = min(page_size, math.ceil(2 * len(members) / page_size))
            pivots, assignments, distances = _partition(points[members], max_pivots)
            groups = [
                np.flatnonzero(assignments == pivot) for pivot in range(len(pivots))
            ]
            radii = np.array([distances[group].max() for group in groups])
            children = len(queue) + np.arange(len(groups))
            pages.append((members[pivots], radii, parent_distances[pivots], children))
            queue.extend((members[group], distances[group]) for group in groups)
        row_idx, *columns = (
            np.concatenate(column) for column in zip(*pages, strict=True)
        )
        return cls(
            lengths_to_offsets([len(page[0]) for page in pages]),
            ids[row_idx],
            vectors[row_idx],
            *columns,
        )

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return the top-``k`` query indices, ids and scores, plus the number of scores computed.

        Each query has a priority queue of pages, ordered by distance lower bound, and a pruning
        bound, its k-th best distance so far. Each iteration visits one page for every active query.
        """
        dim = max(queries.shape[1], self.vectors.shape[1])
        queries, vectors = (
            _pad_vectors(matrix, dim) for matrix in (queries, self.vectors)
        )
        max_scores = _norms(queries) * _max_norm(vectors)
        all_query_idx = np.arange(len(queries))
        sizes = np.diff(self.offsets)
        queue = np.full((len(queries), len(sizes)), np.inf)
        queue[:, 0] = 0
        pivot_distances = np.zeros_like(queue)
        bounds = np.full(len(queries), 2 + TOLERANCE)
        top_k = [
            np.empty(0, dtype)
            for dtype in (int, int, np.result_type(queries, vectors), float)
        ]
        num_scored = 0
        while True:
            pages = queue.argmin(axis=1)
            active = np.flatnonzero(queue[all_query_idx, pages] <= bounds)
            if not len(active):
                return *top_k[:3], num_scored
            pages = pages[active]
            queue[active, pages] = np.inf
            entries, query_idx = concat_ranges(
                self.offsets[pages], sizes[pages]
            ), active.repeat(sizes[pages])

            # Prune entries before scoring by applying the triangle inequality to stored distances.
            query_to_pivot = pivot_distances[active, pages].repeat(sizes[pages])
            lower_bounds = (
                np.abs(query_to_pivot - self.parent_distances[entries])
                - self.radii[entries]
            )
            entries, query_idx = (
                entries[lower_bounds <= bounds[query_idx]],
                query_idx[lower_bounds <= bounds[query_idx]],
            )
            scores, cosines = _inner_products(
                queries[query_idx], vectors[entries], max_scores[query_idx]
            )
            distances = np.sqrt((2 - 2 * cosines).clip(0))
            num_scored += len(entries)

            ids, is_internal = self.ids[entries], self.children[entries] != LEAF
            child_idx = query_idx[is_internal], self.children[entries[is_internal]]
            queue[child_idx] = distances[is_internal] - self.radii[entries[is_internal]]
            pivot_distances[child_idx] = distances[is_internal]

            is_candidate = ~is_internal & (distances <= bounds[query_idx])
            if exclude_ids is not None:
                is_candidate &= ids != exclude_ids[query_idx]
            if is_candidate.any():
                candidates = (
                    column[is_candidate]
                    for column in (query_idx, ids, scores, distances)
                )
                top_k, is_kth = _select_top_k(k, *map(np.append, top_k, candidates))
                bounds[top_k[0][is_kth]] = top_k[3][is_kth] + TOLERANCE


def _select_top_k(
    k: int, query_idx, ids, scores, distances
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the columns of each query's top ``k`` rows and a mask of the rows ranked k-th."""
    order = np.lexsort((ids, -scores, query_idx))
    ranks = concat_ranges(1, find_runs(query_idx[order])[1])
    top_idx = order[ranks <= k]
    return [column[top_idx] for column in (query_idx, ids, scores, distances)], ranks[
        ranks <= k
    ] == k


def _inner_products(
    a: np.ndarray, b: np.ndarray, max_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise inner products, both raw and normalised by the upper bounds ``max_scores``."""
    divisors = np.where(max_scores > 0, max_scores, 1)
    if np.result_type(a, b).kind == "i" and max_scores.max(initial=0) > MAX_SCORE / 2:
        exact = (a.astype(object) * b).sum(axis=1)
        return (
            exact.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64),
            exact.astype(float) / divisors,
        )
    scores = np.einsum("ij,ij->i", a, b)
    return scores, scores / divisors


def _partition(
    points: np.ndarray, max_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pivots chosen by farthest-first traversal, and each point's pivot and distance to it."""
    pivots = [0]
    assignments = np.zeros(len(points), int)
    distances = _norms(points - points[0])
    if not distances.any():
        return np.arange(max_pivots), np.arange(len(points)) % max_pivots, distances
    while len(pivots) < max_pivots and distances.any():
        farthest = int(distances.argmax())
        new_distances = _norms(points - points[farthest])
        assignments[new_distances < distances] = len(pivots)
        distances = np.minimum(distances, new_distances)
        pivots.append(farthest)
    return np.array(pivots), assignments, distances


def _norms(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float, copy=False)
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _max_norm(vectors: np.ndarray) -> float:
    return _norms(vectors).max(initial=0) or 1.0


def _pad_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(vectors, [(0, 0), (0, dim - vectors.shape[1])])
