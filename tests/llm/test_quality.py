import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adreport.llm import queries
from adreport.llm.definitions import QUALITY_COUNTS_SQL
from adreport.llm.frames import MAX_BROADCAST_BYTES
from adreport.llm.quality import QualityRules, jensen_shannon_distance, judge_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_runs_without_python,
    run_document_sql,
    documents,
    read_table_rows,
)


def distribution_distance(left, right):
    left, right = (
        [count / sum(counts) for count in counts] for counts in (left, right)
    )
    terms = (
        p * math.log2(2 * p / (p + q))
        for pair in zip(left, right)
        for p, q in (pair, pair[::-1])
        if p
    )
    return math.sqrt(sum(terms) / 2)


def test_jensen_shannon_distance_on_known_distributions(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.2, 0.8, 0.0], [0.6, 0.4, 0.0]),
        ([1.0], None),
    ]
    pairs_df = spark.createDataFrame(pairs, "p array<double>, q array<double>")
    actual = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(F.col("p"), F.col("q"))
        ).collect()
    ]
    assert actual == [0, 1, pytest.approx(distribution_distance(*pairs[2])), None]


def test_counts_match_reference_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab#  \n\r", k=rng.randrange(200))) for _ in range(300)
    ]
    texts += [
        "x " * 70_000,
        "x x x",
        "x x x x",
        *(text for _, text, *_ in EDGE_CASE_DOCUMENTS),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    columns, expected = run_document_sql(tmp_path, QUALITY_COUNTS_SQL)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1], None, None)]
    actual = judge_quality(documents(spark, rows)).select(*columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, expected[0], (None, *expected[1][1:])]
    )


def test_quality_baseline_is_per_language_and_not_skewed_by_duplicates(spark, settings):
    settings({MAX_BROADCAST_BYTES: 0})
    rng = random.Random(2)

    def generate_text(common_words, num_words=120):
        rare_words = (
            "".join(rng.choices("bcdfghklm", k=6)) for _ in range(num_words // 2)
        )
        return " ".join(f"{rng.choice(common_words)} {word}" for word in rare_words)

    english = ["the", "of", "and"]
    german = ["der", "und", "die"]
    rows = [(n, generate_text(english), "en", None) for n in range(60)]
    rows += [(n, generate_text(german), "de", None) for n in range(60, 120)]
    rows += [
        (-1, generate_text(german), "en", None),
        (-2, generate_text(english).upper(), "en", None),
    ]
    rows += [
        (-3, generate_text(german), "rare", None),
        (-4, generate_text(english, 10), "en", None),
    ]
    low_quality_text = generate_text(["###", "$$$"])
    rows += [(n, low_quality_text, "de", None) for n in range(1000, 1300)]
    results = {
        row.doc_id: row
        for row in judge_quality(
            documents(spark, rows), QualityRules(common_words=3)
        ).collect()
    }
    assert {doc_id for doc_id, row in results.items() if row.kept} == {*range(120), -3}
    assert results[-3].char_distance is None and not results[-1].base_failed

    def build_histogram(words):
        return [
            *(words.count(word) for word in english),
            sum(word not in english for word in words),
        ]

    baseline = build_histogram(
        [word for _, text, lang, _ in rows if lang == "en" for word in text.split()]
    )
    assert results[0].word_distance == pytest.approx(
        distribution_distance(build_histogram(rows[0][1].split()), baseline)
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, [])).isEmpty()


def test_quality_results_match_labels_on_sample_data(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_runs_without_python(quality_df)
    columns, expected = run_document_sql(sample_dir, QUALITY_COUNTS_SQL)
    rows = quality_df.collect()
    assert sorted(tuple(row[name] for name in columns) for row in rows) == expected
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0
