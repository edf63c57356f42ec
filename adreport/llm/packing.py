"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

Token ids are stored as bytes: little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.llm.frames import broadcast_if_small, select_doc_text
from adreport.llm.kernels.tokenizing import ID_TYPE, id_rows
from adreport.llm.tokens import broadcast_tokenizer

_ID_BYTES = ID_TYPE.itemsize


def _file_split_key() -> Column:
    """Build a string sort key that orders file splits by path length, path and byte offset."""
    path = F.input_file_name()
    return F.format_string(
        "%06d %s %020d", F.length(path), path, F.input_file_block_start()
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    in_file_order: bool = False,
) -> DataFrame:
    """Pack documents into fixed-length sequences and return one row per document segment.

    A segment covers ``length`` of a document's ``doc_tokens`` tokens, beginning at ``start``. It holds their
    ``ids`` and is located at ``offset`` in sequence ``sequence_id``. All sequences but the last are full.

    The first pass tokenizes each partition once and materializes the ids with a running token count, so
    they are stable across retries. The second pass converts those offsets to global ones using a prefix sum
    of the partition totals, then splits at sequence boundaries. Only one row per partition or file split is
    shuffled.

    Documents follow the input's partition order. Spark assigns the largest files to partitions first, so
    pass ``in_file_order`` for a table read directly from files: it is then packed in write order, and the
    sequences do not depend on cluster size.

    Every document ends with ``end_id``, so a null or empty text yields only that token. Long documents span
    multiple sequences. Duplicate rows and null ids are packed normally, and empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenize = partial(
        id_rows,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        end_id=end_id,
    )
    schema = "doc_id long, origin string, part long, before long, doc_tokens long, ids binary"
    split_key = _file_split_key() if in_file_order else F.lit("")
    texts = select_doc_text(docs, id_col, text_col).withColumn("origin", split_key)
    tokens = materialize(texts.mapInArrow(tokenize, schema))

    partition_totals = tokens.groupBy("origin", "part").agg(
        F.sum("doc_tokens").alias("total"), F.min("before").alias("first")
    )
    base_offset = (
        F.sum("total").over(Window.orderBy("origin", "part"))
        - F.col("total")
        - F.col("first")
    )
    offsets = broadcast_if_small(
        materialize(partition_totals.select("part", base_offset.alias("base"))),
        row_bytes=24,
    )

    seq_len = sequence_tokens
    segments = (
        tokens.join(offsets, "part")
        .withColumn("at", F.col("base") + F.col("before"))
        .withColumn(
            "sequence_id",
            F.expr(
                f"explode(sequence(at DIV {seq_len}, (at + doc_tokens - 1) DIV {seq_len}))"
            ),
        )
        .withColumn("lead", F.col("at") - F.col("sequence_id") * seq_len)
        .withColumns(
            {
                "start": F.expr("greatest(-lead, 0)"),
                "offset": F.expr("greatest(lead, 0)"),
            }
        )
        .withColumn("length", F.expr(f"least(doc_tokens - start, {seq_len} - offset)"))
    )
    ids = F.expr(
        f"substring(ids, start * {_ID_BYTES} + 1, length * {_ID_BYTES}) AS ids"
    )
    return segments.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids
    )


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` (excluding padding) and ``boundaries``."""
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_tokens * _ID_BYTES, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )
