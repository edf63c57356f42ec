"""Helpers for splitting Arrow texts into flat word arrays and indexing flattened lists."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 3 << 20


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by ``text`` size to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_indices = lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # The worker process is reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_non_empty(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten string lists into (parent indices, strings), dropping empty strings."""
    values = lists.flatten()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    return lengths_to_parent_indices(lists.value_lengths().to_numpy())[
        is_non_empty
    ], values.filter(is_non_empty)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return (row index per word, code per word, dictionary)."""
    row_indices, words = flatten_non_empty(pc.ascii_split_whitespace(texts))
    encoded = words.dictionary_encode()
    return row_indices, encoded.indices.to_numpy(), encoded.dictionary
