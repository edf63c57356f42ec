import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adreport.llm import jaccard, queries
from adreport.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from adreport.llm.frames import MAX_BROADCAST_BYTES
from adreport.llm.kernels.shingles import PartEnum, shingle_sets, signature_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    run_document_sql,
    documents,
    generate_words,
    collect_tuples,
)


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_linked_pairs(sets, percent):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def brute_force_clusters(texts, width, percent):
    sets = [make_shingles(text, width) for text in texts]
    components = list(range(len(texts)))
    for a, b in find_linked_pairs(sets, percent):
        min_label, max_label = sorted((components[a], components[b]))
        components = [
            min_label if label == max_label else label for label in components
        ]
    return [(n, len(sets[n]), components[n]) for n in range(len(texts))]


def generate_variants(rng, num_words, num_variants, max_edits):
    """Generate text variants by cumulative random edits, so many pairs fall near any similarity threshold."""
    texts = [generate_words(rng, num_words)]
    for _ in range(num_variants):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "percent, parts", [(80, 3), (80, 5), (40, 3), (95, 2), (100, 3)]
)
def test_similar_sets_always_share_enough_signatures(percent, parts):
    rng = random.Random(percent)
    scheme = PartEnum(percent, parts)
    for size in [*range(1, 40), 60, 64, 70, 110, 128, 140, 250, 520]:
        texts = generate_variants(rng, size, 25, 1 + size * (100 - percent) // 80)
        doc_indices, signatures = scheme.signatures(*shingle_sets(pa.array(texts), 1))
        doc_signatures = [set(signatures[doc_indices == n]) for n in range(len(texts))]
        sets = [make_shingles(text, 1) for text in texts]
        for a, b in find_linked_pairs(sets, percent):
            assert (
                len(doc_signatures[a] & doc_signatures[b])
                >= scheme.min_shared(np.array([len(sets[a]), len(sets[b])])).max()
            )


def test_hot_signature_is_spread_across_routes():
    batch = pa.record_batch(
        [list(range(500)), ["one text that many rows have"] * 500], ["doc_id", "text"]
    )
    (rows,) = signature_rows([batch], 5, PartEnum(80))
    assert np.unique(rows["route"].to_numpy(), return_counts=True)[1].max() == 2


def test_groups_match_brute_force_with_skewed_buckets(spark, settings, monkeypatch):
    settings({MAX_BROADCAST_BYTES: 0})
    monkeypatch.setattr(jaccard, "_SLICE_SETS", 8)
    rng = random.Random(1)
    shared_prefix = " ".join(generate_words(rng, 60))
    texts = [
        f"{shared_prefix} {' '.join(generate_words(rng, rng.randint(4, 30)))}"
        for _ in range(80)
    ]
    texts += generate_variants(rng, 50, 120, 14) + generate_variants(rng, 9, 40, 3)
    texts += [" ".join(rng.sample("abcdefghijklmnopqrst", 13)) for _ in range(100)]
    rng.shuffle(texts)
    groups_df = jaccard.similar_groups(
        documents(spark, list(enumerate(texts))), width=1
    )
    assert collect_tuples(groups_df) == brute_force_clusters(texts, 1, 80)


def test_groups_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f"{LONG_TEXT} and an ending"),
        (8, "THE  same\nrow twice"),
        (9, "École"),
        (10, "école"),
        (11, "a b c d e f g h"),
        (12, "a b c d e f g h i"),
        (12, "the same row twice"),
    ]
    assert collect_tuples(jaccard.similar_groups(documents(spark, rows))) == [
        (-6, 1, -6),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 119_996, 4),
        (5, 1, 5),
        (7, 119_999, 4),
        (8, 1, 5),
        (9, 1, 9),
        (10, 1, 10),
        (11, 4, 11),
        (12, 5, 11),
    ]


def test_deduplication_preserves_columns_on_empty_input(spark):
    docs_df = documents(spark, [])
    deduplicated_df = jaccard.drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns and deduplicated_df.isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_copy_groups(spark, sample_dir)
    assert (groups_df.columns, collect_tuples(groups_df)) == run_document_sql(
        sample_dir, NEAR_DUPLICATE_GROUPS_SQL
    )
