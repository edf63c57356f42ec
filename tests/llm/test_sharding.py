import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adreport.llm import queries
from adreport.llm.sharding import (
    assign_shards,
    equal_shards,
    shard_moves,
    shard_of,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    collect_tuples,
)


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = sorted(
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(40_000)
        .groupBy(shard_of(F.col("id"), {3: 1, 10: 2, 11: 5}).alias("shard"))
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {3: 5000, 10: 10_000, 11: 25_000}, rel=0.05
    )


def test_resharding_minimizes_data_movement(spark):
    def collect_moves(new_weights):
        return shard_moves(
            spark.range(9000), equal_shards(8), new_weights, "id"
        ).collect()

    scale_out_moves = collect_moves(equal_shards(9))
    assert {row.to_shard for row in scale_out_moves} == {8} and 900 < len(
        scale_out_moves
    ) < 1100
    assert {row.from_shard for row in collect_moves(equal_shards(7))} == {7}
    assert {row.to_shard for row in collect_moves(equal_shards(8) | {2: 3.0})} == {2}


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(F.col("id"), weights)


def test_round_trip_preserves_edge_case_documents(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    write_shards(
        assign_shards(docs_df.withColumn("shard", F.lit("old")), equal_shards(3)),
        f"{tmp_path}/shards",
        2,
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_tuples(written_df.select(*docs_df.columns)) == collect_tuples(
        docs_df
    )
    assert_contiguous_slots(written_df.select("shard", "slot").collect())
    assert assign_shards(documents(spark, []), equal_shards(3)).isEmpty()


def test_shard_assignments_on_sample_data(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in contents.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
