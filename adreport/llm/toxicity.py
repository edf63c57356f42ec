"""Toxicity scoring by k-nearest-neighbor voting, with the nearest labelled examples returned as evidence.

Over the full vocabulary, similarity is dominated by topic, since abusive language is a small part of a
text. The TF-IDF vectors are therefore restricted to terms associated with the label. The search is exact
within that feature space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.llm.frames import clean_text, select_doc_text
from adreport.llm.jaccard import shingle_sets
from adreport.llm.kernels.block_max import compute_knn_votes, vote_rows
from adreport.llm.kernels.terms import STEM_LENGTH, STEM_MARKER, tally_rows, vector_rows

_EVIDENCE = "array<struct<example_id: long, similarity: double, votes: long, toxic_share: double>>"
_SKETCH_SHINGLES = 16
_SKETCH_WIDTH = 3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for the toxicity classifier.

    Model size is bounded by ``max_examples`` (labelled rows, sampled by id hash) and ``max_terms``. If the
    example vectors have more than ``max_postings`` terms in total, fitting fails instead of broadcasting
    them. A term must be at least ``min_lift`` times as frequent in toxic examples as in non-toxic ones.
    """

    neighbors: int = 9
    max_examples: int = 30_000
    max_terms: int = 4096
    min_lift: float = 4.0
    max_postings: int = 4_000_000
    threshold: float = 0.7


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Take a bounded sample of labelled texts, dropping near-duplicates of earlier texts with the same label.

    Duplicates are not independent evidence: one heavily duplicated toxic page would make all its words look
    toxic.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        F.col("doc_id").cast("long")
    )
    labels = labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    ).toDF("doc_id", "toxic")
    sample = materialize(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sample), "doc_id")
    labelled = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    sketch = F.explode(F.slice("shingles", 1, _SKETCH_SHINGLES)).alias("shingle")
    sketches = (
        shingle_sets(labelled, _SKETCH_WIDTH)
        .select("doc_id", sketch)
        .join(F.broadcast(sample), "doc_id")
    )
    is_seen = F.min("doc_id").over(Window.partitionBy("shingle", "toxic")) < F.col(
        "doc_id"
    )
    overlap = (
        sketches.select("doc_id", is_seen.cast("int").alias("seen"))
        .groupBy("doc_id")
        .avg("seen")
    )
    duplicates = materialize(overlap.filter(F.col("avg(seen)") > 0.5).select("doc_id"))
    return labelled.join(F.broadcast(duplicates), "doc_id", "left_anti")


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, settings: ToxicitySettings
) -> list[str]:
    """Select terms that have high lift in toxic texts and are significant under a G-test.

    The significance threshold grows with the sample size to account for multiple testing. Significance alone
    is not enough: in a large sample, even weakly associated common words pass the test.

    A word is dropped if its stem has a higher G statistic. Being rarer, the word would outweigh the stem and
    reduce a text's similarity to examples that use another form of the word.
    """

    def g_test_term(observed: Column, row_total: Column, class_total: int) -> Column:
        expected = row_total * (class_total / n_examples)
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    term_counts = examples.mapInArrow(
        tally_rows, "term string, n_texts long, n_toxic long"
    )
    term_counts = term_counts.groupBy("term").agg(
        F.sum("n_texts").alias("texts"), F.sum("n_toxic").alias("toxic")
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    n_clean = n_examples - n_toxic
    g_statistic = 2 * (
        g_test_term(toxic_freq, doc_freq, n_toxic)
        + g_test_term(doc_freq - toxic_freq, doc_freq, n_clean)
        + g_test_term(n_toxic - toxic_freq, n_examples - doc_freq, n_toxic)
        + g_test_term(n_clean - doc_freq + toxic_freq, n_examples - doc_freq, n_clean)
    )
    high_lift = term_counts.filter(
        toxic_freq * n_clean >= settings.min_lift * (doc_freq - toxic_freq) * n_toxic
    )
    selected = high_lift.withColumn("statistic", g_statistic).filter(
        g_statistic >= 2 * math.log(n_examples) + 5
    )
    stem_statistic = F.when(
        F.col("term").endswith(STEM_MARKER), F.col("statistic")
    ).otherwise(0.0)
    stem_window = Window.partitionBy(F.substring("term", 1, STEM_LENGTH))
    selected = selected.withColumn(
        "of_stem", F.max(stem_statistic).over(stem_window)
    ).filter("statistic >= of_stem")
    return [
        row.term
        for row in selected.orderBy(F.desc("statistic"), "term").take(
            settings.max_terms
        )
    ]


def _vectorize_texts(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    schema = "doc_id long, toxic int, terms array<long>, counts array<long>"
    vectorize = partial(vector_rows, vocabulary=vocabulary)
    return materialize(
        texts.select("doc_id", "toxic", "text").mapInArrow(vectorize, schema)
    )


def _idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Compute smoothed IDF over all documents, with a final entry for a term present in every document."""
    n_docs = vectors.count()
    doc_freqs = np.append(np.zeros(n_terms), n_docs)
    for term, count in (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term] = count
    return np.log((1 + n_docs) / (1 + doc_freqs)) + 1


def _entries(vectors: DataFrame, max_postings: int) -> list[tuple]:
    entries = vectors.groupBy("terms", "counts").agg(
        F.min("doc_id"), F.count("*"), F.sum("toxic")
    )
    if entries.agg(F.sum(F.size("terms"))).first()[0] > max_postings:
        raise ValueError(
            "the examples exceed max_postings: raise it, or lower max_examples or max_terms"
        )
    return [tuple(row) for row in entries.collect()]


def _fit_platt_scaling(
    votes: DataFrame, n_examples: int, n_toxic: int
) -> tuple[float, float]:
    """Fit Platt scaling to the examples' leave-one-out votes and return the slope and intercept."""
    bins = votes.groupBy(F.round("vote", 3).alias("vote")).agg(
        F.count("*"), F.sum("toxic")
    )
    vote, count, toxic_count = np.array(sorted(bins.collect()), float).T
    target = toxic_count * (n_toxic + 1) / (n_toxic + 2) + (count - toxic_count) / (
        n_examples - n_toxic + 2
    )
    features = np.stack([vote, np.ones_like(vote)], axis=1)
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        prob = 1 / (1 + np.exp(-features @ coefs))
        hessian = features.T * (count * prob * (1 - prob)) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (target - count * prob))
        coefs += step / max(1.0, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model returned by ``fit_toxicity``.

    ``scores`` holds the ``doc_id``, ``score`` and ``evidence`` of the documents used for fitting, reusing
    the term counts computed for the IDF. ``score_of`` scores any text column row by row, so it can filter a
    batch or streaming DataFrame without a shuffle.
    """

    scores: DataFrame
    score_of: Callable[[str], Column]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    labelled_docs: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Index the labelled examples, weight their terms by the IDF over all ``docs``, and calibrate the votes.

    ``labels`` has ``doc_id`` and ``toxic`` columns and refers to ``labelled_docs`` if given, otherwise to
    ``docs``. Null labels are ignored, and conflicting labels resolve to toxic. If either class is missing,
    every score is the examples' smoothed toxic rate, or 0.5 if there are no examples.
    """
    texts = select_doc_text(docs, id_col, text_col)
    training_texts = (
        texts
        if labelled_docs is None
        else select_doc_text(labelled_docs, id_col, text_col)
    )
    examples = _sample_examples(training_texts, labels, settings.max_examples)
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if n_toxic in (0, n_examples):
        prior = F.lit((n_toxic + 1) / (n_examples + 2))
        scores = texts.select(
            "doc_id", prior.alias("score"), F.array().cast(_EVIDENCE).alias("evidence")
        )
        return ToxicityModel(scores, lambda column: prior)

    vocabulary = _select_discriminative_terms(examples, n_examples, n_toxic, settings)
    example_vectors = _vectorize_texts(examples, vocabulary)
    vectors = _vectorize_texts(
        texts.withColumn("toxic", F.lit(None).cast("int")), vocabulary
    )
    entries = _entries(example_vectors, settings.max_postings)
    idf = _idf(vectors, len(vocabulary))
    index_data = {"entries": entries, "idf": idf, "k": settings.neighbors}
    index_broadcast = docs.sparkSession.sparkContext.broadcast(index_data)
    vote_fn = partial(vote_rows, examples=index_broadcast)
    schema = f"doc_id long, toxic int, vote double, evidence {_EVIDENCE}"
    slope, intercept = _fit_platt_scaling(
        example_vectors.mapInArrow(vote_fn, schema), n_examples, n_toxic
    )

    def calibrate(vote_share: Column) -> Column:
        return 1 / (1 + F.exp(-slope * vote_share - intercept))

    @F.arrow_udf("double")
    def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return compute_knn_votes(batches, vocabulary, index_broadcast)

    score = calibrate(F.col("vote")).alias("score")
    scores = vectors.mapInArrow(vote_fn, schema).select("doc_id", score, "evidence")
    return ToxicityModel(
        scores, lambda column: calibrate(compute_votes(clean_text(column)))
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    labelled_docs: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (toxicity probability), ``predicted`` and ``evidence`` (nearest first).

    Labels are handled as in ``fit_toxicity``. A score depends only on the text. Equidistant examples with
    the same terms vote with their mean label.

    Returns one row per input row, including duplicates and null ids. A null or empty text scores the same as
    any text without discriminative terms, and long texts are not truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    scores = fit_toxicity(
        docs, labels, settings, labelled_docs, id_col, text_col
    ).scores
    predicted = (F.col("score") >= settings.threshold).cast("int")
    return scores.select("doc_id", "score", predicted.alias("predicted"), "evidence")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    labelled_docs: DataFrame | None = None,
) -> DataFrame:
    """Filter out rows whose ``text`` is predicted to be toxic, preserving all columns.

    Each row is scored within its partition using its own text, even if its id is null or duplicated. The
    documents are therefore not shuffled, regardless of how many are toxic.
    """
    model = fit_toxicity(docs, labels, settings, labelled_docs)
    return docs.filter(model.score_of("text") < settings.threshold)
