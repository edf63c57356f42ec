"""Tasks reading a growing table must not buffer all scanned rows or all keys of a large batch."""

import pytest

from adreport.folders import materialize
from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.layout import Layout
from adreport.sinks.warehouse import Warehouse
from tests.support.tables import collect_tuples


@pytest.fixture
def table(spark, output_dir):
    """Return a table with IDs 0 to 3 written at version 1 and IDs 2 to 5 upserted at version 2."""
    warehouse = Warehouse(spark, output_dir)
    table = PartitionedTable(
        warehouse, "items", Layout(hashed=["id"], keys=["id"], order=["version"])
    )
    for version, ids_df in enumerate([spark.range(0, 4), spark.range(2, 6)], 1):
        warehouse.commit(table.merge(ids_df.selectExpr("id", f"{version} AS version")))
    return table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("end", "is_broadcast"), [(10, True), (300_000, False)])
def test_keys_are_broadcast_only_for_small_batches(
    spark, table, plan_of, end, is_broadcast
):
    related_df = table.related(materialize(spark.range(1, end)), ["id"])
    assert collect_tuples(related_df, "id", "version") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert ("BroadcastExchange" in plan_of(related_df)) == is_broadcast


def test_large_batch_with_few_distinct_keys_uses_broadcast(spark, table, plan_of):
    related_df = table.related(
        materialize(spark.range(300_000).selectExpr("id % 3 AS id")), ["id"]
    )
    assert collect_tuples(related_df, "id", "version") == [(0, 1), (1, 1), (2, 2)]
    assert "BroadcastExchange" in plan_of(related_df)


def test_stored_versions_are_sorted_only_after_shuffle(spark, table, plan_of):
    for df in (table.warehouse.read("items"), table.related(spark.range(6), ["id"])):
        assert "Sort" not in plan_of(df).partition("Exchange")[2]
        assert collect_tuples(df, "id", "version") == [
            (0, 1),
            (1, 1),
            (2, 2),
            (3, 2),
            (4, 2),
            (5, 2),
        ]


@pytest.mark.parametrize(
    ("partitions", "join"), [(8, "ShuffledHashJoin"), (2, "SortMergeJoin")]
)
def test_sort_merge_join_only_when_partition_has_too_many_keys(
    spark, table, plan_of, settings, partitions, join
):
    settings({"spark.sql.shuffle.partitions": partitions})
    related_df = table.related(materialize(spark.range(1, 300_000)), ["id"])
    assert collect_tuples(related_df, "id", "version") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert join in plan_of(related_df)
