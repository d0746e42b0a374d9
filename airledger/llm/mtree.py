"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard's vectors, stored one page per row.

The inner product is not a metric, so each vector is augmented with a component that gives all
vectors the same norm, and queries are padded with 0 (Bachrach et al., 2014). This reduces maximum
inner product search to nearest-neighbour search. Distances are only used for pruning; scores are
exact integers.
"""

import heapq
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airledger.llm.batches import to_arrays, to_lists

PAGE_SCHEMA = (
    "page int, is_leaf boolean, targets array<bigint>, points array<double>, "
    "radii array<double>, parent_distances array<double>"
)

_NO_SCORE = np.iinfo(np.int64).min + 1

# Error bound, relative to the vector norms, for distances computed from differences of squares.
_ROUNDING_TOLERANCE = 1e-5


class Page(NamedTuple):
    """The entries of a tree node. Targets are vector ids in a leaf, and child page ids otherwise.

    An entry's subtree lies within the covering radius of its point. The parent distance is measured
    from that point to the point of the routing entry that references this page.
    """

    is_leaf: bool
    targets: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load integer vectors top-down, assigning each to its nearest pivot. Page 0 is the root."""
    squared_norms = _squared_norms(vectors.astype(float))
    points = np.column_stack((vectors, np.sqrt(squared_norms.max() - squared_norms)))
    rng = np.random.default_rng(0)
    pages = []
    queue = deque([(np.arange(len(ids)), np.zeros(points.shape[1]))])
    while queue:
        rows, parent = queue.popleft()
        if is_leaf := len(rows) <= page_size:
            targets, entries, radii = ids[rows], points[rows], np.zeros(len(rows))
        else:
            groups = [
                rows[group] for group in _split_by_pivots(points[rows], page_size, rng)
            ]
            targets = len(pages) + len(queue) + 1 + np.arange(len(groups))
            entries = np.array([_find_central_point(points[group]) for group in groups])
            radii = np.array(
                [
                    _euclidean_distances(points[g], e).max()
                    for g, e in zip(groups, entries)
                ]
            )
            queue.extend(zip(groups, entries))
        pages.append(
            Page(
                is_leaf, targets, entries, radii, _euclidean_distances(entries, parent)
            )
        )
    return pages


def pages_to_table(pages: list[Page]) -> pa.Table:
    """Convert pages to an Arrow table matching ``PAGE_SCHEMA``."""
    columns = {"page": np.arange(len(pages), dtype=np.int32)}
    columns["is_leaf"] = [page.is_leaf for page in pages]
    for name in Page._fields[1:]:
        values = [getattr(page, name).ravel() for page in pages]
        columns[name] = to_lists(values, values[0].dtype)
    return pa.table(columns)


def pages_from_table(table: pa.Table) -> list[Page]:
    """Rebuild the pages of one tree from an Arrow table whose rows may be in any order."""
    table = table.sort_by("page")
    fields = zip(
        table["is_leaf"].to_pylist(), *(to_arrays(table[n]) for n in Page._fields[1:])
    )
    pages = (Page(*values) for values in fields)
    return [
        page._replace(points=page.points.reshape(len(page.targets), -1))
        for page in pages
    ]


class TopKSearch:
    """Search one tree for the top ``k`` ``ids`` and ``scores`` of each query in a batch.

    The queries share a best-first traversal: the page nearest to any query is visited next. A query
    prunes an entry without computing its distance if the triangle inequality puts it beyond the
    query's current k-th neighbour. ``computed`` counts the distance computations.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.computed = 0
        self._query_ids = query_ids
        self._queries = queries.astype(float)
        query_squared_norms = _squared_norms(self._queries)
        self._square_sums = query_squared_norms + _squared_norms(pages[0].points)[0]
        self._reach = np.full(len(queries), np.inf)

        # Heap items: (lower bound, page id, radius, active queries, distances to routing point).
        heap = [(0.0, 0, np.inf, np.arange(len(queries)), np.sqrt(query_squared_norms))]
        while heap:
            _, page_id, radius, active, dist_to_parent = heapq.heappop(heap)
            in_range = dist_to_parent - radius <= self._reach[active]
            for child in self._read(
                pages[page_id], active[in_range], dist_to_parent[in_range]
            ):
                heapq.heappush(heap, child)

    def found(self) -> np.ndarray:
        """Return a boolean mask of the populated slots in ``ids`` and ``scores``."""
        return self.scores != _NO_SCORE

    def _read(
        self, page: Page, active: np.ndarray, dist_to_parent: np.ndarray
    ) -> list[tuple]:
        """Merge a leaf's vectors into the results, or return heap items for a page's children."""
        lower_bounds = (
            np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= self._reach[active, None]
        active = active[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        if not len(active):
            return []
        self.computed += len(active) * len(entries)
        scores = self._inner_products(active, page.points[entries, :-1])
        if page.is_leaf:
            self._offer(active, page.targets[entries], scores)
            return []

        children = []
        for entry, entry_scores in zip(entries, scores.T):
            distances = self._distances_at(active, entry_scores)
            radius = page.radii[entry]
            in_range = distances - radius <= self._reach[active]
            if in_range.any():
                bound = distances[in_range].min() - radius
                children.append(
                    (
                        bound,
                        page.targets[entry],
                        radius,
                        active[in_range],
                        distances[in_range],
                    )
                )
        return children

    def _inner_products(self, active: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        queries = self._queries[active]
        if self._square_sums[active].max() < 2**53:
            return (queries @ vectors.T).astype(np.int64)
        return queries.astype(np.int64) @ vectors.astype(np.int64).T

    def _distances_at(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._square_sums[active] - 2.0 * scores, 0))

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[active, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self.scores[active, -1]
        active = active[can_improve]
        scores = scores[can_improve]
        ids = np.hstack((self.ids[active], np.broadcast_to(ids, scores.shape)))
        scores = np.hstack((self.scores[active], scores))
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[active] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        filled = active[self.scores[active, -1] != _NO_SCORE]
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(self._square_sums[filled])
        self._reach[filled] = (
            self._distances_at(filled, self.scores[filled, -1]) + tolerance
        )


def _split_by_pivots(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Group row indices by nearest random pivot, splitting evenly if they all share one pivot."""
    n_pivots = min(page_size, 2 * len(points) // page_size)
    pivots = points[rng.choice(len(points), n_pivots, replace=False)]
    nearest = np.argmax(points @ pivots.T, axis=1)
    groups = [np.flatnonzero(nearest == pivot) for pivot in np.unique(nearest)]
    return groups if len(groups) > 1 else np.array_split(groups[0], n_pivots)


def _find_central_point(points: np.ndarray) -> np.ndarray:
    return points[np.argmax(points @ points.mean(axis=0))]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))
