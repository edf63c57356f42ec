"""Batch tokenization that runs the merge algorithm only for uncached pre-tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast, TaskContext

from adreport.llm.kernels.texts import lengths_to_offsets, ranges, text_chunks

ID_TYPE = np.dtype("<u4")
_SPACE_MARK = "▁"
# U+3000 is the highest whitespace code point. U+180E was whitespace in older Unicode versions.
_SPACES = {*filter(str.isspace, map(chr, range(0x3001))), "\u180e", _SPACE_MARK}
_MAX_REMEMBERED_TOKENS = 2_000_000
_PRE_TOKENS_PER_CALL = 2_000


class SentencePieceModel:
    """A SentencePiece model. Pre-tokens include the dummy prefix space that it adds to each text."""

    lead, marks = " ", ""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def vocabulary(self) -> list[str]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return [piece.replace(_SPACE_MARK, " ") for piece in pieces]

    def splits_at_spaces(self) -> bool:
        """Check that normalization is a no-op and no piece spans a word and the following space."""
        probe = "  a  " + "".join(map(chr, range(1, 0xD800))) + " "
        is_unchanged = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        return is_unchanged and not any(
            re.search("[^ ] ", piece) for piece in self.vocabulary()
        )

    def merge(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            self._model.encode([text[1:] for text in pre_tokens], num_threads=1)
        )


class HuggingFaceModel:
    """A ``tokenizers`` model. Splitting before ``marks`` reduces the number of distinct pre-tokens."""

    lead, marks = "", "\n.,:;!?"

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._token_bytes = self._bytes_per_token() if self.splits_at_spaces() else None

    def vocabulary(self) -> list[str]:
        ids = range(self._model.get_vocab_size())
        return [
            self._model.decode([token_id], skip_special_tokens=False)
            for token_id in ids
        ]

    def splits_at_spaces(self) -> bool:
        """Check that this is plain byte-level BPE with the default regex, which splits words at spaces."""
        model = self._model.model
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and isinstance(model, tokenizers.models.BPE)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or self._model.normalizer)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or {" ", *self.marks} & {*token.content}
                for token in added_tokens
            )
        )

    def _bytes_per_token(self) -> np.ndarray:
        tokens = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        sizes = np.fromiter(map(len, tokens), np.int64)
        for token_id, added_token in self._model.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return _flatten_ids([encoding.ids for encoding in encodings])

    def merge(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each pre-token.

        The overhead per input is about the cost of encoding a word, so pre-tokens are concatenated
        where that is safe and their boundaries are recovered from byte offsets.
        """
        if self._token_bytes is None:
            return self._encode(pre_tokens)
        pairs = enumerate(pairwise(pre_tokens), 1)
        split_indices = [
            i
            for i, (previous, current) in pairs
            if previous[-1] in _SPACES or current[0] != " "
        ]
        spans = pairwise([0, *split_indices, len(pre_tokens)])
        ids, _ = self._encode(["".join(pre_tokens[start:end]) for start, end in spans])
        byte_offsets = lengths_to_offsets([len(text.encode()) for text in pre_tokens])
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets)
        )


_MODELS = {".model": SentencePieceModel, ".json": HuggingFaceModel}


def _flatten_ids(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), ID_TYPE), np.fromiter(
        map(len, lists), np.int64
    )


def prove_shortcuts(suffix: str, content: bytes) -> dict:
    """Check which fast paths are safe for a tokenizer file and return serializable ``Encoder`` arguments.

    A vocabulary entry does not always encode to a single token: it may be unreachable by merges or be
    a control symbol. Each entry is therefore encoded, and ``whole_tokens`` keeps those that yield one id.
    """
    if suffix not in _MODELS:
        raise ValueError(f"a tokenizer file must end in {' or '.join(_MODELS)}")
    model = _MODELS[suffix](content)
    candidates = [
        text for text in model.vocabulary() if text and text.startswith(model.lead)
    ]
    ids, lengths = model.merge(candidates)
    return {
        "suffix": suffix,
        "content": content,
        "splits": model.splits_at_spaces(),
        "whole_tokens": pa.array(candidates, pa.large_string()).filter(lengths == 1),
        "whole_ids": ids[lengths_to_offsets(lengths)[:-1][lengths == 1]],
    }


def _word_ends(data: np.ndarray, text_offsets: np.ndarray, marks: str) -> np.ndarray:
    """Return the byte offsets of spaces and ``marks`` that end a word, excluding each text's last byte.

    Whitespace ends a word after non-whitespace; punctuation does so only after a lowercase ASCII letter.
    """
    is_end = np.append(data == ord(" "), False)
    is_end[1:] &= data > ord(" ")
    for mark in marks:
        before_mark = np.flatnonzero(data[1:] == ord(mark))
        is_letter = (data[before_mark] >= ord("a")) & (data[before_mark] <= ord("z"))
        is_end[before_mark + 1] = (
            data[before_mark] > ord(" ") if mark.isspace() else is_letter
        )
    is_end[text_offsets - 1] = is_end[0] = False
    ends = np.flatnonzero(is_end)
    after_non_ascii = np.flatnonzero(data[ends - 1] > 0x7F)
    last_bytes = sum(
        data[np.maximum(ends[after_non_ascii] - n - 1, 0)].astype(np.int64) << 8 * n
        for n in range(3)
    )
    spaces = [int.from_bytes(space.encode()) for space in _SPACES]
    return np.delete(
        ends,
        after_non_ascii[
            np.isin(last_bytes, spaces) | np.isin(last_bytes & 0xFFFF, spaces)
        ],
    )


class Encoder:
    """Encodes texts using a pre-token cache that is seeded with ``whole_tokens`` and extended on misses."""

    def __init__(
        self,
        suffix: str,
        content: bytes,
        splits: bool,
        whole_tokens: pa.Array,
        whole_ids: np.ndarray,
    ):
        self._model = _MODELS[suffix](content)
        self._splits = splits
        self._whole_tokens = whole_tokens
        self._whole_ids = whole_ids
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = self._whole_tokens, self._whole_ids
        self._lengths = np.ones(len(self._ids), np.int64)

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a view of the text buffer, and each text's offsets into them."""
        texts = texts.cast(pa.string())
        texts = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", self._model.lead), texts, ""
        )
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = texts.buffers()[2]
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits and text_offsets[-1]:
            data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
            is_boundary[_word_ends(data, text_offsets, self._model.marks)] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        )
        return pre_tokens, np.searchsorted(boundaries, text_offsets)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new pre-tokens and return (cache index per pre-token, per-text offsets)."""
        if len(self._ids) > _MAX_REMEMBERED_TOKENS:
            self._forget()
        pre_tokens, offsets = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._known).fill_null(-1).to_numpy().copy()
        )

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(misses)) + len(self._known)
        self._known = pa.concat_arrays([self._known, misses])
        batches = (
            misses.slice(start, _PRE_TOKENS_PER_CALL)
            for start in range(0, len(misses), _PRE_TOKENS_PER_CALL)
        )
        merged = [
            self._model.merge(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in merged)])
        self._lengths = np.concatenate(
            [self._lengths, *(lengths for _, lengths in merged)]
        )
        return cache_indices[encoded.indices.to_numpy()], offsets

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and its number of ``whole_tokens`` hits."""
        cache_indices, offsets = self._look_up(texts)
        is_whole = cache_indices < len(self._whole_tokens)
        return np.diff(
            lengths_to_offsets(self._lengths[cache_indices])[offsets]
        ), np.diff(lengths_to_offsets(is_whole)[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        cache_indices, offsets = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        return (
            self._ids[
                ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
            ],
            lengths_to_offsets(lengths)[offsets],
        )


def count_rows(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in text_chunks(batches):
        encoder = encoder or Encoder(**tokenizer.value)
        n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
        columns = [chunk["doc_id"], n_bytes, *encoder.count(chunk["text"])]
        yield pa.record_batch(
            columns, names=["doc_id", "n_bytes", "n_tokens", "n_whole_tokens"]
        )


def id_rows(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its token ``ids``, terminated by ``end_id``.

    ``before`` is the row's token offset within this task. ``part`` identifies each run of consecutive
    rows with the same ``origin`` and is unique across tasks.
    """
    encoder = None
    n_emitted = 0
    part_id = TaskContext.get().partitionId() << 32
    last_origin = ""
    for chunk in text_chunks(batches):
        encoder = encoder or Encoder(**tokenizer.value)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
        packed = pa.Array.from_buffers(pa.large_binary(), len(chunk), buffers).cast(
            pa.binary()
        )
        origins = np.array(
            [last_origin, *chunk["origin"].to_numpy(zero_copy_only=False)], object
        )
        part_ids = part_id + np.cumsum(origins[1:] != origins[:-1])
        columns = [
            chunk["doc_id"],
            chunk["origin"],
            part_ids,
            n_emitted + offsets[:-1],
            np.diff(offsets),
            packed,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "origin", "part", "before", "doc_tokens", "ids"]
        )
        n_emitted = n_emitted + len(ids)
        part_id = part_ids[-1]
        last_origin = origins[-1]
