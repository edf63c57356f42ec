"""Detect and redact credentials in text.

Three kinds are detected by pattern matching: ``assign`` (a name such as password with its value),
``access`` (cloud access key ids) and ``hex`` (long hexadecimal strings). A lexer then parses assignments
into name-literal pairs and applies constant propagation. A ``literal`` that is assigned to a sensitive name,
or that is ``propagated`` to one through other names, is scored by that name and by its apparent randomness.
Both scanning and redaction run row by row, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from adreport.llm.frames import limit_arrow_batch_size, select_doc_text
from adreport.llm.kernels.lexing import SPANS, redact_texts, scan_texts


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scan each document for secrets and return its ``doc_id`` and ``spans``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``name`` and a ``score``. An
    ``assign`` span starts at the name; in every span the secret itself starts at ``value_start``. Spans are
    sorted by start and then kind, and may overlap.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have no spans,
    long texts are not truncated, and empty input returns no rows.
    """
    scan_udf = F.arrow_udf(scan_texts, from_arrow_type(SPANS))
    return select_doc_text(docs, id_col, text_col).select(
        "doc_id", scan_udf("text").alias("spans")
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", text_col: str = "text"
) -> DataFrame:
    """Redact secrets, merging overlapping spans. All rows and columns are kept, and null text stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return redact_texts(texts, replacement)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(text_col, redact(F.make_valid_utf8(text_col)))
