import pyarrow as pa

from adreport.llm.frames import MAX_BROADCAST_BYTES, broadcast_if_small, select_doc_text
from adreport.llm.kernels.texts import CHUNK_BYTES
from tests.llm.corpus import get_physical_plan


def test_select_doc_text_limits_arrow_batch_size(spark):
    docs = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )

    def get_batch_sizes(batches):
        return (pa.record_batch([[batch.nbytes]], ["size"]) for batch in batches)

    batch_sizes = (
        select_doc_text(docs, "doc_id", "text")
        .mapInArrow(get_batch_sizes, "size long")
        .collect()
    )
    assert max(batch_sizes).size < 1.1 * CHUNK_BYTES


def test_broadcasts_only_tables_within_size_threshold(spark, settings):
    settings({MAX_BROADCAST_BYTES: 800})
    small_join, large_join = (
        spark.range(50).join(broadcast_if_small(spark.range(n), 8), "id")
        for n in (100, 101)
    )
    assert "Broadcast" in get_physical_plan(
        small_join
    ) and "Broadcast" not in get_physical_plan(large_join)
