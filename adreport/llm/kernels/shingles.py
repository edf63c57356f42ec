"""Hashed word shingle sets and their PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adreport.llm.kernels.texts import (
    lengths_to_offsets,
    dictionary_encode_words,
    list_array,
    lengths_to_parent_indices,
    ranges,
    text_chunks,
)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the size of each set."""
    row_indices, codes, words = dictionary_encode_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )

    # Zero-pad short texts to the width of one shingle.
    n_words = np.bincount(row_indices, minlength=len(texts))
    offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], n_words)] = word_hashes[codes]
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA + padded[shift : shift + offsets[-1]]
        )

    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = _mix(rolling_hashes[ranges(offsets[:-1], counts)])
    set_indices = lengths_to_parent_indices(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (set_indices[1:] != set_indices[:-1])
    return hashes[is_first], np.bincount(set_indices[is_first], minlength=len(texts))


def _fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    spans = pairwise(lengths_to_offsets(sizes).tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in spans], pa.binary()
    )


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).

    Two sets are matched in the size band of the larger one; band b covers sizes of bit length b. Each
    band partitions the hash range into groups, and each group into ``parts``. A signature hashes a
    set's shingles in all but one part of a group, so it takes two differing shingles to change every
    signature of a group. There are more groups than the differences between two similar sets can
    change completely.

    The extra groups allow two optimizations. A set emits only the signatures that cover the most
    shingles, enough to guarantee a match with any similar set, which keeps empty and nearly empty
    signatures out of the join. It also emits a few more, so that similar sets share at least
    ``min_shared`` signatures and chance matches can be filtered out.
    """

    percent: int
    parts: int = 3

    @staticmethod
    def _band(sizes: np.ndarray) -> np.ndarray:
        return np.frexp(sizes)[1].astype(np.int64)

    def _max_difference(self, total_sizes: np.ndarray) -> np.ndarray:
        return total_sizes * (100 - self.percent) // (100 + self.percent)

    def _min_shared(self, bands: np.ndarray) -> np.ndarray:
        return 1 + self._max_difference(2 << bands) // 16

    def min_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures each set shares with any similar set."""
        return self._min_shared(self._band(sizes))

    def signatures(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (set indices, signatures) for every size band in which a set can have a match."""
        first_band = self._band(sizes)
        last_band = self._band(sizes * 100 // self.percent)
        set_indices, signatures = [], []
        for step in range(int((last_band - first_band).max(initial=0)) + 1):
            in_band = (sizes > 0) & (first_band + step <= last_band)
            result = self._in_bands(
                hashes[np.repeat(in_band, sizes)],
                sizes[in_band],
                first_band[in_band] + step,
            )
            set_indices.append(np.flatnonzero(in_band)[result[0]])
            signatures.append(result[1])
        return np.concatenate(set_indices), np.concatenate(signatures)

    def _in_bands(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_groups = (
            self._max_difference(2 << bands) + self._min_shared(bands)
        ) * 5 // 8 + 1
        n_parts = n_groups * self.parts
        part_offsets = lengths_to_offsets(n_parts)
        set_indices = lengths_to_parent_indices(n_parts)

        # Hashes are sorted within a set, so each part is contiguous and can be summed from prefix sums.
        part_indices = (hashes >> 33).astype(np.int64) * np.repeat(n_parts, sizes) >> 31
        counts = np.bincount(
            np.repeat(part_offsets[:-1], sizes) + part_indices,
            minlength=part_offsets[-1],
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        hash_sums = self._all_but_one(np.diff(prefix_sums[lengths_to_offsets(counts)]))
        coverage = self._all_but_one(counts)

        # One differing shingle changes all but one signature of a group; changing the last needs a second.
        cost = np.zeros(coverage.shape, np.int64)
        groups = np.arange(len(coverage))
        cost[groups, coverage.argmax(axis=1)] = 1
        cost[groups, self.parts - 1 - coverage[:, ::-1].argmin(axis=1)] = 1
        order = np.argsort((set_indices << 32) - coverage.ravel(), kind="stable")
        cumulative_cost = lengths_to_offsets(cost.ravel()[order])
        max_match_size = np.minimum(sizes * 100 // self.percent, (1 << bands) - 1)
        required_cost = self._max_difference(sizes + max_match_size) + self._min_shared(
            bands
        )
        selected = order[
            cumulative_cost[:-1]
            < (cumulative_cost[part_offsets[:-1]] + required_cost)[set_indices]
        ]

        set_indices = set_indices[selected]
        salts = (bands[set_indices] << 40) + selected - part_offsets[set_indices]
        return set_indices, _mix(
            hash_sums.ravel()[selected] + _mix(salts.astype(np.uint64))
        )

    def _all_but_one(self, per_part: np.ndarray) -> np.ndarray:
        by_group = per_part.reshape(-1, self.parts)
        return by_group.sum(axis=1, keepdims=True) - by_group


def profile_rows(
    batches: Iterable[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        hashes, sizes = shingle_sets(chunk["text"], width)
        columns = [
            chunk["doc_id"],
            _fingerprints(hashes, sizes),
            sizes,
            scheme.min_shared(sizes),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "fingerprint", "n_shingles", "min_shared"]
        )


def set_rows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        hashes, sizes = shingle_sets(chunk["text"], width)
        columns = [
            chunk["doc_id"],
            _fingerprints(hashes, sizes),
            list_array(hashes.view(np.int64), sizes),
        ]
        yield pa.record_batch(columns, names=["doc_id", "fingerprint", "shingles"])


def signature_rows(
    batches: Iterable[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and signature, with ``route`` as the shuffle key.

    The key is the signature itself for its first two occurrences in a chunk. Later occurrences are
    known to be shared, so they store the signature in ``known`` and use a salted key to avoid skew.
    """
    for chunk in text_chunks(batches):
        set_indices, signatures = scheme.signatures(*shingle_sets(chunk["text"], width))
        nodes = chunk["doc_id"].to_numpy()[set_indices]
        order = np.argsort(signatures)
        needs_salt = np.zeros(len(order), bool)
        needs_salt[order[2:]] = signatures[order[2:]] == signatures[order[:-2]]
        shuffle_keys = np.where(
            needs_salt, _mix(signatures + nodes.view(np.uint64)), signatures
        )
        known_shared = pa.array(signatures.view(np.int64), mask=~needs_salt)
        yield pa.record_batch(
            [shuffle_keys.view(np.int64), nodes, known_shared],
            names=["route", "node", "known"],
        )


def link_groups(queries: pa.Table, candidates: pa.Table, percent: int) -> pa.Table:
    """Return a minimal set of edges connecting the components that contain similar shingle sets.

    A query and a candidate are similar if their Jaccard similarity is at least ``percent`` percent.
    A query is skipped if it is already in the same component as every candidate.
    """
    edges: list[tuple[int, int]] = []
    if len(queries) and len(candidates):
        sets = candidates["shingles"].combine_chunks()
        shingles, sizes = (
            sets.flatten().to_numpy(),
            sets.value_lengths().to_numpy().astype(np.int64),
        )
        order = np.argsort(shingles)
        shingles, set_indices = shingles[order], lengths_to_parent_indices(sizes)[order]
        components = np.concatenate(
            [candidates["component"].to_numpy(), queries["component"].to_numpy()]
        )
        candidate_components = components[: len(candidates)]
        for i, query_shingles in enumerate(
            queries["shingles"].to_numpy(), len(candidates)
        ):
            is_disconnected = candidate_components != components[i]
            if is_disconnected.any():
                starts, ends = (
                    np.searchsorted(shingles, query_shingles, side)
                    for side in ("left", "right")
                )
                overlaps = np.bincount(
                    set_indices[ranges(starts, ends - starts)],
                    minlength=len(candidates),
                )
                is_similar = (
                    overlaps * (100 + percent)
                    >= (sizes + len(query_shingles)) * percent
                )
                matched_components = np.unique(
                    candidate_components[is_similar & is_disconnected]
                )
                edges += [
                    (component, components[i]) for component in matched_components
                ]
                components[np.isin(components, matched_components)] = components[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
