import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adreport.llm import queries
from adreport.llm.frames import MAX_BROADCAST_BYTES
from adreport.llm.mixing import (
    MixSettings,
    mix_sources,
    named_weights,
    permute_index,
    cyclic_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_runs_without_python,
    documents,
    get_physical_plan,
    read_table_rows,
    collect_tuples,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text):
    return len(re.findall(WORD_PATTERN, text or ""))


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        tokens_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if tokens_per_weight * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: tokens_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_on_target(usage_rows, input_rows):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += count_words(text)
    targets = compute_redistributed_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in usage_rows) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in input_rows
    )
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 2) * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_permute_index_is_a_permutation_for_every_size(spark):
    indices_df = spark.range(1, 70).select(
        F.col("id").alias("n"), F.expr("explode(sequence(0, id - 1)) AS index")
    )
    permuted = collect_tuples(
        indices_df.select(
            "n", "index", permute_index(F.col("index"), F.col("n"), F.lit(3))
        )
    )
    assert sorted((n, new_index) for n, _, new_index in permuted) == [
        (n, index) for n, index, _ in permuted
    ]
    assert sum(index == new_index for _, index, new_index in permuted) < 150


def test_sources_meet_targets_on_sample_data(spark, sample_dir):
    usage_df = queries.source_mix(spark, sample_dir)
    assert_runs_without_python(usage_df)
    assert not re.search(r"BroadcastHashJoin .*block#", get_physical_plan(usage_df))
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_on_target(usage_df.collect(), rows)


def test_mixes_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (9, None, "en", "empty source")]
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, queries.TRAINING_MIX)
    assert_on_target(
        mix.usage().collect(),
        [(doc_id, text, source) for doc_id, text, _, source in rows],
    )
    mixed_df = mix.whole_documents(docs_df)
    counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        mixed_df.columns == docs_df.columns
        and counts.pop(4) in (1, 2)
        and counts == {5: 4, -6: 2}
    )


def test_block_tokens_match_piece_ranges(spark):
    numbered_rows = [
        (n, " ".join(f"{n}.{k}" for k in range(n)), "en", "ab"[n % 2])
        for n in range(10, 90)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *numbered_rows]
    docs_df = documents(spark, rows)
    words_by_id = {n: re.findall(WORD_PATTERN, text or "") for n, text, *_ in rows}
    mix = mix_sources(
        docs_df, MixSettings(cyclic_weights([3, 1]), 1.5, block_tokens=64)
    )
    expected = {}
    for piece in sorted(mix.pieces.collect(), key=lambda piece: piece.offset):
        piece_words = words_by_id[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        expected.setdefault((piece.shard, piece.position), []).extend(piece_words)
    blocks_df = mix.blocks(docs_df)
    assert_runs_without_python(blocks_df)
    assert {
        (row.shard, row.position): row.tokens for row in blocks_df.collect()
    } == expected


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, []), MixSettings(cyclic_weights([1])))
        .usage()
        .isEmpty()
    )


def test_shards_are_full_mixed_and_independent_of_partitioning(spark, settings):
    docs_df = documents(
        spark, [(n, "word " * (n % 23), "en", "abc"[n % 3]) for n in range(1500)]
    )
    mix_settings = MixSettings(
        named_weights({"a": 3, "b": 1}), scale=0.8, block_tokens=8, shard_blocks=200
    )
    pieces = mix_sources(docs_df, mix_settings).pieces.collect()
    settings({MAX_BROADCAST_BYTES: 0, "spark.sql.shuffle.partitions": 3})
    assert sorted(
        mix_sources(docs_df.repartition(5), mix_settings).pieces.collect()
    ) == sorted(pieces)

    block_lengths = Counter()
    for piece in pieces:
        block_lengths[piece.shard, piece.position, piece.number] += piece.length
    assert sum(length != 8 for length in block_lengths.values()) <= 3
    for shard in range(len(block_lengths) // 200):
        source_counts = Counter(
            source_index
            for block_shard, _, source_index in block_lengths
            if block_shard == shard
        )
        assert (
            source_counts[0] + source_counts[1] == 200 and 125 < source_counts[0] < 175
        )
    first_repeat_shard = min(piece.shard for piece in pieces if piece["pass"] == 1)
    assert first_repeat_shard >= max(
        piece.shard for piece in pieces if (piece.number, piece["pass"]) == (0, 0)
    )
