"""Batched k-nearest-neighbor search using one vantage-point tree per shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adreport.llm.kernels.texts import lengths_to_offsets, ranges

_LEAF_VECTORS = 128
_MAX_RESULTS_PER_BATCH = 1 << 19
# Upper bounds on the floating-point error of a cosine and of a distance derived from it.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-5
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _SplitNode(NamedTuple):
    """An internal node that splits vectors at ``radius`` from the vantage point. Leaves are index arrays."""

    vantage: int
    radius: float
    inner: _SplitNode | np.ndarray
    outer: _SplitNode | np.ndarray


def _distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to Euclidean distances between unit vectors, a metric with the same neighbor order."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class Points:
    """Vectors scaled by powers of two, which preserves cosines and avoids overflow or underflow in norms."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]


def build_tree(points: Points, indices: np.ndarray) -> _SplitNode | np.ndarray:
    if len(indices) <= _LEAF_VECTORS:
        return indices
    # A vantage point near the boundary of the data gives a better split than a central one.
    unit_vectors = points.units[indices]
    vantage = indices[(unit_vectors @ unit_vectors[0]).argmin()]
    distances = _distance(unit_vectors @ points.units[vantage])
    order = np.argsort(distances, kind="stable")
    mid = len(indices) // 2
    inner = build_tree(points, indices[order[:mid]])
    outer = build_tree(points, indices[order[mid:]])
    return _SplitNode(vantage, distances[order[mid]], inner, outer)


class KnnSearch:
    """Tracks each query's top k points (``found``) and their ``cosines``, breaking ties by lower index."""

    def __init__(self, points: Points, queries: Points, k: int, relaxation: float):
        self._points = points
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self.found = np.full((len(queries.units), k), -1)
        self.cosines = np.full((len(queries.units), k), -np.inf)
        self.comparisons = 0

    def run(self, tree: _SplitNode | np.ndarray) -> KnnSearch:
        """Search the tree, visiting each query's own leaf first to set its search radius before pruning."""
        query_indices = np.arange(len(self.found))
        self._descend(
            tree, query_indices, np.zeros(len(query_indices)), own_leaves=True
        )
        self._descend(
            tree, query_indices, np.zeros(len(query_indices)), own_leaves=False
        )
        return self

    def _descend(
        self,
        node: _SplitNode | np.ndarray,
        active: np.ndarray,
        lower_bounds: np.ndarray,
        own_leaves: bool,
    ) -> None:
        """Search a subtree for the ``active`` queries.

        ``lower_bounds`` bound each query's distance to any point in the node, and are 0 on the path
        to the query's own leaf.
        """
        search_radii = (
            _distance(self.cosines[active, -1]) / self._relaxation
            + 2 * _DISTANCE_TOLERANCE
        )
        should_visit = lower_bounds <= (0 if own_leaves else search_radii)
        active = active[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if isinstance(node, np.ndarray):
            self._compare(node, active if own_leaves else active[lower_bounds > 0])
        elif len(active):
            margins = (
                _distance(
                    self._queries.units[active] @ self._points.units[node.vantage]
                )
                - node.radius
            )
            far_bounds = np.maximum(lower_bounds, np.abs(margins) + _DISTANCE_TOLERANCE)
            self._descend(
                node.inner,
                active,
                np.where(margins < 0, lower_bounds, far_bounds),
                own_leaves,
            )
            self._descend(
                node.outer,
                active,
                np.where(margins < 0, far_bounds, lower_bounds),
                own_leaves,
            )

    def _compare(self, leaf: np.ndarray, active: np.ndarray) -> None:
        self.comparisons += len(leaf) * len(active)
        approx_cosines = self._queries.units[active] @ self._points.units[leaf].T
        thresholds = self.cosines[active, -1]
        if len(leaf) > self._k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(approx_cosines, -self._k, axis=1)[:, -self._k]
            )
        rows, columns = np.nonzero(
            approx_cosines >= thresholds[:, None] - _COSINE_TOLERANCE
        )
        query_indices = active[rows]
        candidates = leaf[columns]

        # Matrix multiplication rounds differently by position, so rescore elementwise to preserve ties.
        dot_products = (
            self._queries.vectors[query_indices] * self._points.vectors[candidates]
        ).sum(axis=1)
        cosines = dot_products / (
            self._queries.norms[query_indices] * self._points.norms[candidates]
        )
        updated, n_candidates = np.unique(query_indices, return_counts=True)
        query_indices = np.append(np.repeat(updated, self._k), query_indices)
        candidates = np.append(self.found[updated], candidates)
        cosines = np.append(self.cosines[updated], cosines)
        order = np.lexsort((candidates, -cosines, query_indices))
        top_k = order[
            lengths_to_offsets(n_candidates + self._k)[:-1, None] + np.arange(self._k)
        ]
        self.found[updated], self.cosines[updated] = candidates[top_k], cosines[top_k]


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


class Shard:
    """A vantage-point tree over one shard. Vectors are deduplicated into points, indexed in id order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        vectors = _to_matrix(rows)
        vector_bytes = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
        _, first_rows, inverse = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        first_rows, row_to_point = np.unique(first_rows[inverse], return_inverse=True)
        point_indices, self._ids = np.unique(
            np.stack([row_to_point, rows["id"].to_numpy()]), axis=1
        )
        self._n_ids = np.bincount(point_indices)
        self._surplus = np.sort(np.unique(self._ids, return_counts=True)[1] - 1)
        self._points = Points(vectors[first_rows])
        self._tree = build_tree(self._points, np.arange(len(first_rows)))

    def depth(self, k: int) -> int:
        """Return how many points guarantee k distinct ids. This is k unless an id has multiple vectors."""
        return k + int(self._surplus[-k:].sum())

    def nearest(
        self, queries: Points, k: int, relaxation: float
    ) -> tuple[np.ndarray, ...]:
        """Return (query indices, ids, cosines) for candidates that include each query's k nearest ids."""
        search = KnnSearch(self._points, queries, self.depth(k), relaxation).run(
            self._tree
        )
        query_indices, ranks = np.nonzero(search.found >= 0)
        neighbors = search.found[query_indices, ranks]
        id_counts = np.minimum(
            self._n_ids[neighbors], np.minimum(self.depth(k) - ranks, k)
        )
        ids = self._ids[ranges(lengths_to_offsets(self._n_ids)[neighbors], id_counts)]
        return (
            np.repeat(query_indices, id_counts),
            ids,
            np.repeat(search.cosines[query_indices, ranks], id_counts),
        )


def _split_by_group(table: pa.Table) -> Iterator[pa.Table]:
    group_ids = table["group"].to_numpy()
    return (table.filter(group_ids == group_id) for group_id in np.unique(group_ids))


def _top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top k distinct ids by maximum score, excluding self-matches."""
    matches = pa.table([query_ids, ids, scores], schema=_RESULT_SCHEMA).filter(
        query_ids != ids
    )
    matches = matches.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    matches = matches.rename_columns({"score_max": "score"}).select(
        _RESULT_SCHEMA.names
    )
    matches = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    sorted_query_ids = matches["query_id"].to_numpy()
    return matches.filter(
        np.arange(len(sorted_query_ids))
        - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < k
    )


def search_tile(
    rows: pa.Table, queries: pa.Table, k: int, relaxation: float
) -> pa.Table:
    """Return the k nearest neighbors of each query. ``group`` identifies a row's shard or a query's block."""
    if not len(rows) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    shards = [Shard(group) for group in _split_by_group(rows)]
    # Fetch k + 1 neighbors because a query can match its own row.
    batch_size = max(
        1, _MAX_RESULTS_PER_BATCH // sum(shard.depth(k + 1) for shard in shards)
    )

    def search_batch(batch: pa.Table) -> pa.Table:
        points = Points(_to_matrix(batch))
        shard_results = (shard.nearest(points, k + 1, relaxation) for shard in shards)
        query_indices, ids, scores = map(np.concatenate, zip(*shard_results))
        return _top_k(batch["id"].to_numpy()[query_indices], ids, scores, k)

    return pa.concat_tables(
        search_batch(block.slice(start, batch_size))
        for block in _split_by_group(queries)
        for start in range(0, len(block), batch_size)
    )
