"""Secret scanning and redaction tests. All credentials are synthetic test data."""

import random
import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest

from adreport.llm import queries
from adreport.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
ADVERSARIAL_FRAGMENTS = [
    *(
        "a",
        "a=",
        'a="',
        "a = a + a\n",
        "pwd = a\n",
        "-",
        "<a>",
        "a: ",
        "a='''x\\",
        "${",
    ),
    *("--a ", "set", "setA(", 'a=get("a",', "name: a ", "key.", "ENV ", "a=f("),
]


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scans_and_redacts_edge_case_documents(spark):
    secret = "0123456789abcdef01234567"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f'{LONG_TEXT} token = "{secret}" end'),
        (8, secret),
    ]
    docs_df = documents(spark, rows)
    actual = [
        (row.doc_id, [span.kind for span in row.spans])
        for row in scan_secrets(docs_df).collect()
    ]
    assert actual == [(doc_id, []) for doc_id, *_ in EDGE_CASE_DOCUMENTS] + [
        (7, ["assign", "hex"]),
        (8, ["hex"]),
    ]
    redacted_rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f'{LONG_TEXT} token = "[REDACTED]" end'),
        (8, "[REDACTED]"),
    ]
    assert (
        redact_secrets(docs_df).collect() == documents(spark, redacted_rows).collect()
    )
    assert scan_secrets(redact_secrets(docs_df)).filter("size(spans) > 0").isEmpty()
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_reports_full_assignment_span_and_redacts_only_value(spark, tmp_path):
    docs_df = documents(
        spark, [(1, '😀 Token = "0123456789abcdef01234567" passwd=short')]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:35,hex:11:35",
    )
    assert row.base_sha256 == sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert (
        redact_secrets(docs_df).first().text == '😀 Token = "[REDACTED]" passwd=short'
    )


def test_span_digests_match_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
