"""Corpus pipeline tests. The toxic words and the credential are synthetic test data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adreport.llm.queries import PACKING_TOKENIZER
from adreport.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_words


def write_corpus(spark, corpus_dir, rows, labels):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rng = random.Random(1)
    texts = {
        n: " ".join(generate_words(rng, 80, 500)) + " grulk snarf" * (n % 5 == 0)
        for n in range(100, 250)
    }
    texts |= {
        301: texts[101],
        302: f"{texts[102]} more",
        303: "log in with password=made-up-1234 today",
    }
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, text, "en", f"source{n % 3}") for n, text in texts.items()),
    ]
    docs_df = source_df = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(100, 200)]
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in output) for output in stage_outputs[:4]
    )

    assert Counter(row[0] for row in rows) - non_toxic == Counter(range(100, 250, 5))
    assert non_toxic - deduplicated == Counter([5, 301, 302])
    redacted_texts = {row.doc_id: row.text for row in stage_outputs[2]}
    assert (
        redacted == deduplicated
        and redacted_texts[303] == "log in with password=[REDACTED] today"
    )
    assert all(
        row.n_chars == (row.text and len(row.text) or row.n_chars)
        for row in stage_outputs[2]
    )
    assert set(mixed) <= set(redacted_texts) and max(mixed.values()) == 2

    tokenizer = Tokenizer.from_file(str(tokenizer_path(PACKING_TOKENIZER)))
    packed_ids = defaultdict(list)
    pieces = sorted(
        stage_outputs[4], key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for piece in pieces:
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed_ids == {
        n: [*tokenizer.encode(redacted_texts[n]).ids, 0] * count
        for n, count in mixed.items()
    }
    files = sorted(tmp_path.glob("source_mixing/part-*"))
    mixed_order = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        len(files) > 2
        and [piece.doc_id for piece in pieces if piece.start == 0] == mixed_order
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces_df.columns and pieces_df.isEmpty()


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_corpus(spark, tmp_path, [(1, "one"), (2, "two")], [])
    call_counts = Counter()

    def filter_stage(spark, docs_df, sf_dir):
        call_counts["first"] += 1
        return docs_df.filter("doc_id = 2")

    def fail_once_stage(spark, docs_df, sf_dir):
        call_counts["second"] += 1
        return docs_df.filter(
            F.assert_true(F.lit(call_counts["second"] > 1), "broke off").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="broke off"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert [row.text for row in resumed_df.collect()] == ["two"]
    assert call_counts == {"first": 1, "second": 2}
