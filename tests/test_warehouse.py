from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from adreport.folders import materialize, new_work_folder, scratch_scope
from adreport.sinks.warehouse import TableChange, Warehouse, append, replace
from tests.support.tables import collect_tuples


def ids(warehouse, table):
    return [row_id for (row_id,) in collect_tuples(warehouse.read(table), "id")]


def test_failed_commit_leaves_all_tables_unchanged(spark, output_dir):
    Warehouse(spark, output_dir).commit(
        replace("a", spark.range(1)), replace("b", spark.range(1))
    )
    failing_df = spark.range(5).filter(
        F.assert_true(F.col("id") < 4, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        Warehouse(spark, output_dir).commit(
            replace("a", spark.range(5)), replace("b", failing_df)
        )
    warehouse = Warehouse(spark, output_dir)
    assert ids(warehouse, "a") == ids(warehouse, "b") == [0]
    assert warehouse.unused_folders() and not set(warehouse.unused_folders()) & set(
        warehouse.folders("a")
    )


def test_table_can_be_overwritten_by_query_that_reads_it(spark, output_dir):
    warehouse = Warehouse(spark, output_dir).commit(replace("a", spark.range(2)))
    warehouse.commit(replace("a", warehouse.read("a").selectExpr("id + 10 AS id")))
    assert ids(Warehouse(spark, output_dir), "a") == [10, 11]


def test_table_is_readable_after_deleting_old_commit_files(spark, output_dir):
    Warehouse(spark, output_dir).commit(replace("a", spark.range(1))).commit(
        replace("a", spark.range(2))
    )
    Path(output_dir, "commits", "00000001.json").unlink()
    assert ids(Warehouse(spark, output_dir), "a") == [0, 1]


def test_concurrent_commit_is_rejected(spark, output_dir):
    first_writer = Warehouse(spark, output_dir)
    second_writer = Warehouse(spark, output_dir)
    first_writer.commit(replace("a", spark.range(1)))
    with pytest.raises(FileExistsError):
        second_writer.commit(replace("a", spark.range(2)))
    assert ids(Warehouse(spark, output_dir), "a") == [0]


def test_partition_overwrite_can_leave_partitions_empty(spark, output_dir):
    df = spark.range(3).selectExpr("id", "id * 11 AS part")
    warehouse = Warehouse(spark, output_dir).commit(replace("a", df, ["part"]))
    warehouse.commit(
        TableChange("a", df.filter("id = 0"), ["part=0", "part=1", "part=22"], ["part"])
    )
    assert ids(warehouse, "a") == [0, 1]
    warehouse.commit(
        TableChange("a", df.filter("false"), ["part=0", "part=11"], ["part"])
    )
    assert ids(warehouse, "a") == [] and warehouse.read("a").dtypes == df.dtypes


def test_compaction_preserves_all_appended_rows(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    for start in range(3):
        warehouse.commit(append("a", spark.range(start, start + 2)))
    warehouse.commit(warehouse.compaction("a"))
    assert (
        ids(warehouse, "a") == [0, 1, 1, 2, 2, 3] and len(warehouse.folders("a")) == 1
    )


@pytest.mark.parametrize("tables", [["a", "a"], ["../a"]])
def test_duplicate_or_unsafe_table_names_are_rejected(spark, tables):
    with pytest.raises(ValueError):
        Warehouse(spark).write(*(replace(table, spark.range(1)) for table in tables))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = [
            Path(urlsplit(file).path) for file in materialize(unscoped_df).inputFiles()
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files) and unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "scratch")
