"""Exact k-NN search and voting by TF-IDF cosine similarity, using a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from adreport.llm.kernels.terms import vector_rows
from adreport.llm.kernels.texts import lengths_to_parent_indices, ranges

_BLOCK_ENTRIES = 64
# Avoids division by zero when weighting the vote of an identical example.
_DISTANCE_FLOOR = 0.1
_MAX_CACHED_VECTORS = 10_000
_EVIDENCE = pa.struct(
    {
        "example_id": pa.int64(),
        "similarity": pa.float64(),
        "votes": pa.int64(),
        "toxic_share": pa.float64(),
    }
)


def tfidf_unit_vector(
    terms: Sequence[int], counts: Sequence[int], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an L2-normalized sparse vector as (terms, weights), weighted by (1 + ln(count)) * IDF.

    The last entry of ``idf`` belongs to a placeholder term added once to every text. It represents
    out-of-vocabulary words, so texts with no informative terms match each other instead of nothing.
    """
    terms = np.array([*terms, len(idf) - 1])
    weights = (1 + np.log([*counts, 1])) * idf[terms]
    return terms, weights / np.sqrt(weights @ weights)


class BlockMaxIndex:
    """Inverted index whose posting lists are split into one segment per block of consecutive entries.

    The segments' maximum weights give an upper bound on the score of any entry in a block. A search scans
    blocks in descending order of bound and stops when the next bound is below the k-th best score.
    """

    def __init__(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]], n_terms: int):
        terms, weights = map(np.concatenate, zip(*vectors))
        order = np.argsort(terms, kind="stable")
        self._entries = lengths_to_parent_indices(
            [len(vector[0]) for vector in vectors]
        )[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._entries // _BLOCK_ENTRIES
        self._cut_starts = np.flatnonzero(np.diff(terms << 32 | blocks, prepend=-1))
        self._cut_lengths = np.diff(self._cut_starts, append=len(terms))
        self._cut_blocks = blocks[self._cut_starts]
        self._cut_maxima = np.maximum.reduceat(self._weights, self._cut_starts)
        self._first_cut = np.searchsorted(
            terms[self._cut_starts], np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k entries by dot product and their scores, breaking ties by lowest entry index."""
        n_segments = self._first_cut[terms + 1] - self._first_cut[terms]
        segments = ranges(self._first_cut[terms], n_segments)
        query_weights = np.repeat(weights, n_segments)
        bounds = np.bincount(
            self._cut_blocks[segments], query_weights * self._cut_maxima[segments]
        )
        block_order = np.argsort(-bounds)
        segment_ranks = np.argsort(block_order)[self._cut_blocks[segments]]

        neighbors = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_scanned = 0
        while n_scanned < len(bounds) and (
            len(neighbors) < k or bounds[block_order[n_scanned]] >= scores[-1]
        ):
            scan_end = 4 * n_scanned + 2
            mask = (segment_ranks >= n_scanned) & (segment_ranks < scan_end)
            lengths = self._cut_lengths[segments[mask]]
            postings = ranges(self._cut_starts[segments[mask]], lengths)
            entries, inverse = np.unique(self._entries[postings], return_inverse=True)
            products = np.bincount(
                inverse,
                np.repeat(query_weights[mask], lengths) * self._weights[postings],
            )
            neighbors = np.append(neighbors, entries)
            scores = np.append(scores, products)
            top_k = np.lexsort((neighbors, -scores))[:k]
            neighbors = neighbors[top_k]
            scores = scores[top_k]
            n_scanned = scan_end
        return neighbors, scores


class KnnClassifier:
    """Weighted k-NN classifier. Examples with identical vectors share an entry that votes with their mean label.

    Each entry is (terms, counts, smallest example id, example count, toxic example count).
    """

    def __init__(self, entries: Sequence[tuple], idf: np.ndarray, k: int):
        vectors = [
            tfidf_unit_vector(terms, counts, idf) for terms, counts, *_ in entries
        ]
        # Sort by highest-weighted term so similar entries share blocks, which tightens the bounds.
        order = sorted(
            range(len(entries)),
            key=lambda i: (vectors[i][0][vectors[i][1].argmax()], entries[i]),
        )
        self._ids, self._sizes, self._toxic = np.array(
            [entries[i][2:] for i in order], np.int64
        ).T
        self._index = BlockMaxIndex([vectors[i] for i in order], len(idf))
        self._idf, self._k = idf, k

    def vote(
        self, terms: tuple, counts: tuple, held_out_label: int | None
    ) -> tuple[float, list[tuple]]:
        """Return the weighted fraction of toxic votes among the k nearest examples, and the evidence.

        Votes are weighted by (similarity / distance) squared. If ``held_out_label`` is set, the text is
        itself a training example in the nearest entry, and is excluded from the vote (leave-one-out).
        """
        neighbors, similarities = self._index.nearest(
            *tfidf_unit_vector(terms, counts, self._idf), self._k + 1
        )
        sizes = self._sizes[neighbors]
        toxic_counts = self._toxic[neighbors]
        if held_out_label is not None:
            sizes[0], toxic_counts[0] = sizes[0] - 1, toxic_counts[0] - held_out_label
        votes = np.diff(np.minimum(np.cumsum(sizes), self._k), prepend=0)
        toxic_rates = toxic_counts / np.maximum(sizes, 1)
        weights = votes * (similarities / (1 + _DISTANCE_FLOOR - similarities)) ** 2
        columns = (
            column[votes > 0].tolist()
            for column in (self._ids[neighbors], similarities, votes, toxic_rates)
        )
        return (
            float(weights @ toxic_rates / weights.sum()) if votes.any() else 0.0
        ), list(zip(*columns))


def vote_rows(
    batches: Iterable[pa.RecordBatch], examples: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace ``terms`` and ``counts`` with ``vote`` and ``evidence``. Only training examples set ``toxic``."""
    cached_vote = None
    for batch in batches:
        cached_vote = cached_vote or lru_cache(_MAX_CACHED_VECTORS)(
            KnnClassifier(**examples.value).vote
        )
        vectors = (map(tuple, batch[name].to_pylist()) for name in ("terms", "counts"))
        results = list(map(cached_vote, *vectors, batch["toxic"].to_pylist()))
        votes = pa.array([score for score, _ in results], pa.float64())
        evidence = pa.array(
            [neighbors for _, neighbors in results], pa.list_(_EVIDENCE)
        )
        passthrough = batch.drop_columns(["terms", "counts"])
        yield passthrough.append_column("vote", votes).append_column(
            "evidence", evidence
        )


def compute_knn_votes(
    texts: Iterable[pa.Array], vocabulary: list[str], examples: Broadcast
) -> Iterator[pa.Array]:
    """Yield batches of k-NN votes, one vote per text, in input order."""
    batches = (
        pa.record_batch({"text": chunk, "toxic": pa.nulls(len(chunk), pa.int32())})
        for chunk in texts
    )
    for scored_batch in vote_rows(vector_rows(batches, vocabulary), examples):
        yield scored_batch["vote"]
