"""Count terms in texts. A term is a lowercased alphanumeric token or its stem."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adreport.llm.kernels.texts import (
    lengths_to_offsets,
    dictionary_encode_words,
    flatten_non_empty,
    list_array,
    ranges,
    text_chunks,
)

# Stemming by truncation is language-independent and maps rare forms of a word to the same term.
STEM_LENGTH = 4
STEM_MARKER = "*"


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (word indices, terms), sorted by word index."""
    word_indices, tokens = flatten_non_empty(
        pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pN\pM]+")
    )
    has_stem = pc.utf8_length(tokens).to_numpy() >= STEM_LENGTH
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens.filter(has_stem), 0, STEM_LENGTH),
        STEM_MARKER,
        "",
    )
    word_indices = np.concatenate([word_indices, word_indices[has_stem]])
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], pa.concat_arrays([tokens, stems]).take(order)


def term_counts(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return (row indices, term ids, counts, vocabulary), sorted by row and term id.

    The vocabulary defaults to all terms in ``texts``.
    """
    row_indices, codes, words = dictionary_encode_words(texts.cast(pa.string()))
    word_indices, terms = _extract_terms(words)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    terms_per_word = np.bincount(word_indices[term_ids >= 0], minlength=len(words))
    matched_ids = term_ids[term_ids >= 0][
        ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    packed_keys, counts = np.unique(
        np.repeat(row_indices, terms_per_word[codes]) << 32 | matched_ids,
        return_counts=True,
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, vocabulary


def tally_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, over all texts and over toxic texts."""
    for chunk in text_chunks(batches):
        row_indices, term_ids, _, terms = term_counts(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy()[row_indices] > 0
        doc_freqs = (
            np.bincount(ids, minlength=len(terms))
            for ids in (term_ids, term_ids[is_toxic])
        )
        yield pa.record_batch([terms, *doc_freqs], names=["term", "n_texts", "n_toxic"])


def vector_rows(
    batches: Iterable[pa.RecordBatch], vocabulary: list[str]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a sparse vector: vocabulary indices in ``terms`` and their ``counts``."""
    vocabulary_array = pa.array(vocabulary, pa.string())
    for chunk in text_chunks(batches):
        row_indices, term_ids, counts, _ = term_counts(chunk["text"], vocabulary_array)
        lengths = np.bincount(row_indices, minlength=len(chunk))
        vectors = chunk.drop_columns("text").append_column(
            "terms", list_array(term_ids, lengths)
        )
        yield vectors.append_column("counts", list_array(counts, lengths))
