"""Physical plan tests for properties that only matter at scale and could otherwise regress unnoticed."""

import pytest
from pyspark.sql import functions as F

from adreport.operators.hierarchy import look_up
from adreport.operators.keys import latest_by_key
from adreport.operators.ordering import build_ordered_groups
from adreport.operators.pages import parse_typed_records
from adreport.plans import merge, paging, performance, reports
from adreport.sinks.stream_tables import get_stream_table
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, ADS


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1_000,
        }
    )

    def get_plan_lines(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()

    return get_plan_lines


def steps(plan, name):
    return [line for line in plan if name in line]


def test_all_streams_are_parsed_in_one_scan_without_shuffle_or_python_udf(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        parse_typed_records(spark.read.parquet(f"{odd_dir}/landed_pages.parquet"))
    )
    assert len(steps(plan, "FileScan")) == 1 and "".join(plan).count("parseJson") == 1
    assert not steps(plan, "Exchange") and not steps(plan, "Python")


@pytest.mark.parametrize("job", [paging.broken_page_chains, paging.missing_requests])
def test_filters_do_not_reparse_json_body(spark, odd_dir, plan_of, job):
    assert not steps(steps(plan_of(job(spark, odd_dir)), "Filter "), "parseJson")


def test_versions_are_projected_and_partially_deduplicated_before_single_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(Tables(spark, odd_dir).metrics(AD_REPORT, "SPEND"))
    (shuffle,) = steps(plan, "Exchange")
    assert "WindowGroupLimit" in plan[plan.index(shuffle) + 1]
    assert not steps(plan[: plan.index(shuffle)], "stats#")


def test_lookup_prunes_unused_nested_fields(spark, odd_dir, plan_of):
    (scan,) = steps(
        plan_of(Tables(spark, odd_dir).current(ADS).select("id", "assets.asset_id")),
        "FileScan",
    )
    assert scan.endswith("id:string,assets:struct<asset_id:string>>")


def test_date_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    (scan,) = steps(
        plan_of(reports.scoped_report_extract(spark, odd_dir)),
        "campaign_report_records",
    )
    assert "GreaterThanOrEqual(start_time" in scan and "LessThan(start_time" in scan


def test_month_filter_prunes_report_table_partitions(spark, odd_dir, plan_of):
    warehouse = Warehouse(spark)
    warehouse.commit(
        get_stream_table(warehouse, AD_REPORT).replace(
            Tables(spark, odd_dir).current(AD_REPORT)
        )
    )
    (scan,) = steps(
        plan_of(warehouse.read(AD_REPORT.name).filter("month = '2025-11-01'")),
        "FileScan",
    )
    assert "PartitionFilters: [isnotnull(month" in scan


def test_log_compaction_uses_one_scan_and_no_join(spark, odd_dir, plan_of):
    plan = plan_of(merge.compact_log(Tables(spark, odd_dir).log(AD_REPORT), AD_REPORT))
    assert len(steps(plan, "FileScan")) == 1 and not steps(plan, "Join")


def test_rollup_levels_do_not_rescan_log(spark, odd_dir, plan_of):
    plan = plan_of(reports.metric_rollup(spark, odd_dir))
    assert not steps(plan, "ad_report_records") and not steps(plan, "Window")


def test_top_ads_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert steps(
        plan_of(performance.top_ads_per_account(spark, odd_dir)),
        "row_number(), 10, Partial",
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS row", "IF(id < 30000, 0, id) AS owner"
    )
    owners = latest_by_key(
        spark.range(90_000).selectExpr("id", "rand() AS version"), ["id"], ["version"]
    )
    totals = (
        look_up(facts, "owner", owners, "version")
        .groupBy("owner")
        .agg(F.sum("row"), F.max("version"))
    )
    totals.collect()
    assert steps(plan_of(totals), "skew=true")


@pytest.mark.usefixtures("tiny_groups")
def test_skewed_group_is_numbered_across_multiple_tasks(spark):
    df = spark.range(9_000).selectExpr("id", "IF(id < 6000, NULL, id DIV 3) AS owner")
    numbered = (
        build_ordered_groups(df, ["owner"], ["id"])
        .with_row_number("number")
        .with_previous(before=F.col("id"))
    )
    skewed_rows = (
        numbered.rows.withColumn("task", F.spark_partition_id())
        .filter("owner IS NULL")
        .collect()
    )
    assert all(
        (row.number, row.before) == (row.id + 1, row.id - 1 if row.id else None)
        for row in skewed_rows
    )
    assert len(skewed_rows) == 6000 and len({row.task for row in skewed_rows}) > 2
