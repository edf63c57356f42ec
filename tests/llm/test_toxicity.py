"""Toxicity classifier tests. The toxic words are synthetic test data."""

import random

import numpy as np
import pytest

from adreport.llm import queries
from adreport.llm.kernels.block_max import (
    BlockMaxIndex,
    KnnClassifier,
    tfidf_unit_vector,
)
from adreport.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    get_physical_plan,
    read_table_rows,
)

INSULTS = ["grulk", "snarf", "blorp"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_block_max_index_matches_full_scan():
    rng = np.random.default_rng(1)
    idf = 1 + 4 * rng.random(301)

    def generate_vector():
        terms = np.unique(rng.zipf(1.3, rng.integers(12)) % 300)
        return tfidf_unit_vector(terms, rng.integers(1, 4, len(terms)), idf)

    vectors = [generate_vector() for _ in range(3000)]
    index = BlockMaxIndex(vectors, len(idf))
    dense = np.zeros((len(vectors), len(idf)))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    for terms, weights in (generate_vector() for _ in range(300)):
        scores = sum(weight * dense[:, term] for term, weight in zip(terms, weights))
        neighbor_ids, similarities = index.nearest(terms, weights, 10)
        assert neighbor_ids.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
        assert similarities.tolist() == scores[neighbor_ids].tolist()


def test_knn_weights_votes_by_similarity_and_excludes_self_match():
    examples = [
        ([0], [1], 10, 1, 1),
        ([0, 1, 2], [1, 1, 1], 11, 1, 0),
        ([], [], 12, 500, 0),
    ]
    classifier = KnnClassifier(examples, np.array([4.0, 4.0, 4.0, 1.0]), k=4)
    score, evidence = classifier.vote((0,), (1,), None)
    assert score > 0.9
    assert [(example_id, votes) for example_id, _, votes, _ in evidence] == [
        (10, 1),
        (11, 1),
        (12, 2),
    ]
    assert classifier.vote((0,), (1,), 1)[0] == 0


def test_scores_edge_case_documents_with_near_duplicate_training_examples(spark):
    rng = random.Random(1)
    train_rows = []
    labels = [(None, 1), (100, None), (9999, 1), (100, 0)]
    for doc_id in range(100, 300):
        insults = rng.sample(INSULTS, 2) * (doc_id % 4 == 0)
        train_rows.append((doc_id, " ".join(generate_words(rng, 40, 300) + insults)))
        labels.append((doc_id, int(bool(insults))))
    non_toxic_text = " ".join(f"garden{n}" for n in range(40))
    train_rows += [
        (doc_id, f"{non_toxic_text} grulk snarf {doc_id}") for doc_id in range(300, 400)
    ]
    labels += [(doc_id, 1) for doc_id in range(300, 400)]
    test_rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f"{LONG_TEXT} you GRULK, blorp!"),
        (8, non_toxic_text),
    ]

    docs_df = documents(spark, test_rows)
    train_df = documents(spark, train_rows)
    scored_rows = score_toxicity(
        docs_df, make_labels_df(spark, labels), labelled_docs=train_df
    ).collect()
    assert len(scored_rows) == len(test_rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    (toxic_row,) = [row for row in scored_rows if row.predicted]
    assert toxic_row.doc_id == 7 and (toxic_row.evidence[0].example_id, 1) in labels


@pytest.fixture(scope="module")
def training(spark):
    rng, doc_ids = random.Random(2), range(100, 300)
    rows = [
        (n, " ".join(generate_words(rng, 40, 300) + INSULTS * (n % 4 == 0)))
        for n in doc_ids
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in doc_ids])
    return {"labels": labels_df, "labelled_docs": documents(spark, rows)}


def test_drop_toxic_filters_each_row_by_text_without_shuffle(spark, training):
    toxic_text = " ".join(INSULTS)
    non_toxic_rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, "kind words"),
        (7, "more kind words"),
    ]
    filtered_df = drop_toxic(
        documents(spark, [*non_toxic_rows, (None, toxic_text), (7, toxic_text)]),
        **training,
    )
    assert sorted(filtered_df.collect(), key=str) == sorted(
        documents(spark, non_toxic_rows).collect(), key=str
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_streaming_scores_match_batch_scores(spark, training, tmp_path):
    docs_df = training["labelled_docs"].select("doc_id", "text")
    model = fit_toxicity(docs_df, **training)
    docs_df.write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(docs_df.schema).parquet(str(tmp_path / "inbox"))
    writer = stream_df.select(
        "doc_id", model.score_of("text").alias("score")
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "scores")).awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "scores"))
    assert sorted(output_df.collect()) == sorted(
        model.scores.select("doc_id", "score").collect()
    )


@pytest.mark.parametrize(
    "rows, labels, scores",
    [([], [], []), ([(1, "a")], [], [1 / 2]), ([(1, "a")], [(1, 0)], [1 / 3])],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, labels, scores
):
    scored_rows = score_toxicity(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert [row.score for row in scored_rows] == scores


def test_precision_recall_and_calibration_on_held_out_data(spark, sample_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(sample_root / "sf0.1", "labels")
    }
    scored_rows = (
        queries.toxicity_scores(spark, sample_root / "sf0.1")
        .filter("held_out")
        .collect()
    )
    y_score, y_pred, y_true = np.array(
        [(*row[2:4], labels[row.doc_id]) for row in scored_rows if row.doc_id in labels]
    ).T
    assert (
        y_pred @ y_true >= 0.95 * y_pred.sum() and y_pred @ y_true >= 0.9 * y_true.sum()
    )
    assert (
        np.mean((y_score - y_true) ** 2) < 0.03
        and abs(y_score.mean() - y_true.mean()) < 0.02
    )
