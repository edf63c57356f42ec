"""Test that jobs select report rows by key and minimize shuffles of the wide stats column."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from adreport.operators import picking
from adreport.plans import incremental, merge, refresh, table_quality
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT
from tests.support.probes import make_file_write_probe
from tests.support.tables import (
    make_log_row,
    make_report_log_row,
    page,
    run,
    make_api_report_record,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def wide_steps(monkeypatch, settings):
    """Return a function that counts write plan operators of a given type that read stats, with auto-broadcast off."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 1_000,
        }
    )
    plans = []

    def capture_plan(write_method):
        def wrapper(writer, *args, **kwargs):
            explain = writer._spark._jvm.PythonSQLUtils.explainString
            plans.append(explain(writer._df._jdf.queryExecution(), "formatted"))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return lambda operator: len(
        re.findall(rf"\) {operator}\nInput.*(?:stats|report_record)#", "".join(plans))
    )


@pytest.fixture
def restated(tmp_path):
    """Write one restated daily ad report: logged once by run 1, twice by run 2, and updated in a landed page."""
    original_row = make_report_log_row(
        "d1", "2025-03-01", {"SPEND": 1}, entity_type="AD"
    )
    restated_row = make_report_log_row(
        "d1", "2025-03-01", {"SPEND": 2}, entity_type="AD", run_id=2
    )
    return write_tables(
        tmp_path / "data",
        sync_runs=[run(1), run(2, "2025-06-02")],
        ad_records=[make_log_row(id="d1", run_id=2)],
        ad_report_records=[original_row, restated_row, restated_row],
        landed_pages=[
            page(
                AD_REPORT.name,
                {"rows": [make_api_report_record("d1", "2025-03-01", {"SPEND": 3})]},
            )
        ],
    )


@pytest.mark.parametrize(("max_masks", "scans"), [(1_000, 1), (0, 2)])
def test_filter_by_row_address_returns_exactly_the_selected_rows(
    spark, tmp_path, monkeypatch, settings, max_masks, scans
):
    monkeypatch.setattr(picking, "MAX_BROADCAST_MASKS", max_masks)
    settings({"spark.sql.files.maxPartitionBytes": "32k"})
    numbers_df = spark.range(30_000, numPartitions=2).selectExpr("id DIV 2 AS number")
    numbers_df.write.option("parquet.block.size", 8_192).parquet(
        path := str(tmp_path / "numbers")
    )
    scan_df = spark.read.parquet(path).filter("number > 99")
    df = picking.with_row_address(scan_df if scans == 1 else scan_df.union(scan_df))
    filtered_df = picking.filter_by_row_address(
        df, df.filter("number % 7 < 3").dropDuplicates(["number"])
    )
    assert collect_tuples(filtered_df, "*") == [
        (number,) for number in range(100, 15_000) if number % 7 < 3
    ]


def test_upsert_shuffles_stats_only_for_landed_rows(
    spark, restated, wide_steps, tmp_path
):
    merge.upsert_landed_reports(spark, restated).write.parquet(
        path := str(tmp_path / "merged")
    )
    assert collect_tuples(spark.read.parquet(path), "spend", "action") == [
        (3, "replaced")
    ]
    assert wide_steps("Exchange") == 2


def test_window_refresh_shuffles_stats_once(spark, restated, wide_steps):
    tables = Tables(spark, restated)
    warehouse = Warehouse(spark)
    for run_count in (1, 2):
        runs_df = tables.runs().filter(F.col("run_id") <= run_count)
        refreshed_df = refresh.refresh_windows(
            warehouse, AD_REPORT, tables.log(AD_REPORT), runs_df
        )
        assert collect_tuples(refreshed_df, "spend") == [(run_count,)]
        assert (wide_steps("Exchange"), wide_steps("Sort")) == (run_count, 0)


def test_compaction_shuffles_once_without_pre_shuffle_sort(spark, restated, capsys):
    compacted_df = merge.compact_log(Tables(spark, restated).log(AD_REPORT), AD_REPORT)
    compacted_df.explain()
    _, *pre_shuffle_plans = capsys.readouterr().out.split("Exchange")
    assert len(pre_shuffle_plans) == 1 and "Sort" not in pre_shuffle_plans[0]
    assert collect_tuples(compacted_df, "run_id", "version_count") == [(2, 2)]


def test_scope_check_shuffles_stats_only_for_quarantined_rows(
    spark, restated, wide_steps, output_dir
):
    table_quality.report_scope_violations(spark, restated, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert collect_tuples(warehouse.read("clean_report_rows"), "run_id") == [(2,)]
    assert collect_tuples(
        warehouse.read("quarantined_report_rows"), "run_id", "errors"
    ) == [(1, ["unlisted_parent"])]
    assert (wide_steps("Exchange"), wide_steps("Sort")) == (1, 1)


def test_partitioned_write_starts_before_input_is_exhausted(
    spark, tmp_path, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(
        replace("days", make_file_write_probe(spark, tmp_path), ["bucket"])
    )
    assert collect_tuples(
        warehouse.read("days").filter("saw_files").limit(1), "saw_files"
    ) == [(True,)]


def test_incremental_sync_does_not_shuffle_or_sort_records(
    spark, restated, wide_steps, output_dir
):
    incremental.sync_from_saved_state(spark, restated, output_dir, cuts=())
    increment_df = Warehouse(spark, output_dir).read(f"increment_{AD_REPORT.name}")
    assert collect_tuples(increment_df, "entity_id", "stats[0].field_value") == [
        ("d1", 3)
    ]
    assert (wide_steps("Exchange"), wide_steps("Sort")) == (0, 0)


def test_each_incremental_sync_partitions_pages_across_all_cores(
    spark, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    batch_stats = []
    fetched_at = "timestamp(IF(id < 1000, '2025-12-24', '2025-12-25')) AS fetched_at"
    pages_df = spark.range(
        1000 * (num_cores + 1), numPartitions=num_cores + 1
    ).selectExpr("id AS page_id", fetched_at)
    pages_df.write.parquet(str(tmp_path / "landed_pages.parquet"))

    def record_batch_stats(batch_df, warehouse, _):
        partition_ids = [
            partition_id
            for _, partition_id in batch_df.select(
                "page_id", F.spark_partition_id()
            ).collect()
        ]
        batch_stats.append((len(partition_ids), len(set(partition_ids)) >= num_cores))
        warehouse.commit(replace("increment_counts", spark.range(0)))

    monkeypatch.setattr(incremental, "run_increment", record_batch_stats)
    incremental.sync_from_saved_state(spark, str(tmp_path), cuts=["2025-12-25"])
    assert batch_stats == [(1000, True), (1000 * num_cores, True)]
