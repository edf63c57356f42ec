"""Exact token counts, with a fast path for single-token words."""

from __future__ import annotations

import os
from functools import cache, partial
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from adreport.llm.frames import select_doc_text
from adreport.llm.kernels.tokenizing import count_rows, prove_shortcuts

_cached_prove_shortcuts = cache(prove_shortcuts)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR env variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a tokenizer and its verified fast-path entries. The size is bounded by the vocabulary."""
    path = Path(path)
    return spark.sparkContext.broadcast(
        _cached_prove_shortcuts(path.suffix, path.read_bytes())
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (fast-path tokens) per document.

    Counts match the tokenizer's native library, ``sentencepiece`` for .model and ``tokenizers`` for .json,
    without added special tokens. Before the job starts, each vocabulary entry is encoded in isolation to
    verify which ones yield a single token. Tasks split texts into pre-tokens at word boundaries, count
    verified ones as 1, and run the merges once for each remaining distinct pre-token. Texts are left unsplit
    if splitting cannot be shown to be safe for the model. No shuffle is required.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have no tokens,
    long texts are not truncated, and empty input returns no rows.
    """
    count_fn = partial(
        count_rows, tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    )
    schema = "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"
    return select_doc_text(docs, id_col, text_col).mapInArrow(count_fn, schema)
