import json
from decimal import Decimal
from functools import reduce

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from adreport.operators.catalog import Catalog, discover
from adreport.operators.stream_maps import StreamMap
from adreport.plans import sync
from adreport.plans.mapping import tidy_unarchived
from adreport.sinks.warehouse import Warehouse
from adreport.sources.pages import write_page_files
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, AD_SETS, ADS, METRICS, STREAMS
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    page,
    query,
    collect_rows,
    run,
    make_api_report_record,
    collect_tuples,
    write_tables,
)


def get_valid_report_records(data_dir, stream):
    records = [
        record
        for record in brute_force.records(data_dir, stream)
        if None not in record.key
    ]
    if not stream.is_report:
        return records
    windows = {row["run_id"]: row for row in query(data_dir, "FROM run_windows")}
    parent_ids = {
        record.fields["id"] for record in brute_force.records(data_dir, stream.parent)
    }
    return [
        record
        for record in records
        if record.fields["stats"] is not None
        and record.fields["entity_type"] == stream.entity_type
        and record.fields["entity_id"] == record.page.parent_id
        and record.page.parent_id in parent_ids
        and (window := windows.get(record.page.run_id))
        and window["window_start"]
        <= record.fields["start_time"].date()
        < window["window_end"]
    ]


def expected_table(data_dir, stream):
    latest_records = brute_force.get_latest_records(
        get_valid_report_records(data_dir, stream)
    )
    rows = [
        record.columns("account_id", "fetched_at", *stream.fields)
        for record in latest_records
    ]
    for row in rows if stream.is_report else ():
        row["stats"] = [
            entry for entry in row["stats"] if entry and entry["field_type"] in METRICS
        ]
    return rows


def expected_summary(data_dir):
    summary = []
    for stream in STREAMS:
        by_account = brute_force.group_by(
            expected_table(data_dir, stream), lambda row: row["account_id"]
        )
        for account_id, rows in by_account.items():
            days = [row["start_time"].date() for row in rows if stream.is_report]
            summary.append(
                {
                    "stream_name": stream.name,
                    "account_id": account_id,
                    "row_count": len(rows),
                    "last_fetched_at": max(row["fetched_at"] for row in rows),
                    "first_day": min(days, default=None),
                    "last_day": max(days, default=None),
                }
            )
    return summary


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.name)
def test_stream_table_has_latest_valid_record_per_key(spark, data_dir, stream):
    rows = collect_rows(getattr(sync, f"sync_{stream.name}")(spark, data_dir))
    assert rows
    assert_same_rows(
        list(map(brute_force.with_parsed_geo, rows)), expected_table(data_dir, stream)
    )


def test_full_sync_returns_summary_and_quarantines_rejected_records(
    spark, data_dir, output_dir
):
    assert_same_rows(
        sync.full_sync(spark, data_dir, output_dir), expected_summary(data_dir)
    )

    accepted = {
        record.order[1:]
        for stream in STREAMS
        for record in get_valid_report_records(data_dir, stream)
    }
    rejected = [
        {"page_id": landed_page.page_id, "position": position}
        for landed_page in brute_force.pages(data_dir)
        for position in (
            range(len(landed_page.elements)) if landed_page.is_usable else [None]
        )
        if (landed_page.page_id, position) not in accepted
    ]
    assert_same_rows(
        Warehouse(spark, output_dir).read("quarantine").select("page_id", "position"),
        rejected,
    )


def test_full_sync_supports_jsonl_pages(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    write_page_files(tables.pages(), tmp_path / "landed_pages.jsonl")
    tables.runs().write.parquet(str(tmp_path / "sync_runs.parquet"))
    assert_same_rows(sync.full_sync(spark, tmp_path), expected_summary(odd_dir))


def test_invalid_input_is_quarantined_with_reason(spark, tmp_path, output_dir):
    def make_report_page(record, **columns):
        return page(
            "ads_daily_report",
            {"rows": [record]},
            **{"parent_id": record["entity_id"], **columns},
        )

    valid_record = make_api_report_record("d1", "2025-01-01", {"CLICKS": 1, "SKIPS": 2})
    pages = [
        page("ads", {"ads": [{"id": "d1", "name": 7}, {"name": "no id"}, 5]}),
        page("ads", "<html>"),
        page("ads", {"ads": "none"}),
        page("audiences", {}),
        make_report_page(valid_record),
        make_report_page(
            valid_record | {"end_time": "2025-01-03T00:00:00Z", "stats": []}
        ),
        make_report_page(valid_record | {"stats": None}),
        make_report_page(valid_record | {"entity_type": "CAMPAIGN", "stats": []}),
        make_report_page(valid_record | {"stats": []}, parent_id="d2"),
        make_report_page(valid_record | {"stats": []}, run_id=2),
        make_report_page(make_api_report_record("d1", "2025-12-31", {})),
        make_report_page(make_api_report_record("d9", "2025-01-01", {})),
    ]
    input_dir = write_tables(
        tmp_path, landed_pages=pages, sync_runs=[run(1), run(2, start_date="soon")]
    )
    sync.full_sync(spark, input_dir, output_dir)
    read_table = Warehouse(spark, output_dir).read

    payload_by_reason = dict(collect_tuples(read_table("quarantine"), "reason", "sent"))
    assert list(payload_by_reason) == [
        "invalid_json",
        "no_container",
        "no_stats",
        "no_window",
        "not_an_object",
        "not_requested",
        "null_key",
        "outside_window",
        "unknown_stream",
        "unlisted_parent",
        "wrong_entity_type",
    ]
    assert (payload_by_reason["invalid_json"], payload_by_reason["not_an_object"]) == (
        "<html>",
        "5",
    )
    assert json.loads(payload_by_reason["unlisted_parent"])["entity_id"] == "d9"
    assert collect_tuples(
        read_table("warnings").filter("rule != 'not_one_day'"), "path", "rule", "sent"
    ) == [
        ("$", "wrong_type", "5"),
        ("$.id", "missing", None),
        ("$.name", "wrong_type", "7"),
        ("$.stats", "null_value", "null"),
        ("$.stats[1].field_type", "unknown_metric", '"SKIPS"'),
    ]
    assert collect_tuples(
        read_table("warnings").filter("rule = 'not_one_day'"), "page_id"
    ) == [(pages[5]["page_id"],)]
    assert collect_tuples(read_table("run_problems"), "run_id", "problem") == [
        (2, "bad_start_date")
    ]
    assert collect_tuples(read_table("ads_daily_report"), "stats.field_value") == [
        ([],),
        ([Decimal(1)],),
    ]


def test_rerun_overwrites_existing_tables(spark, tmp_path, output_dir):
    for campaign_id in ("old", "new"):
        pages = [page("campaigns", {"campaigns": {"id": campaign_id}})]
        campaigns_df = sync.sync_campaigns(
            spark, write_tables(tmp_path / campaign_id, landed_pages=pages), output_dir
        )
    assert collect_tuples(campaigns_df, "id") == [("new",)]
    assert collect_tuples(
        Warehouse(spark, output_dir, version=1).read("campaigns"), "id"
    ) == [("old",)]


def test_stream_sync_preserves_quarantined_rows_of_other_streams(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path, landed_pages=[page("campaigns", None), page("ads", None)]
    )
    for job in (sync.sync_campaigns, sync.sync_ads, sync.sync_campaigns):
        job(spark, input_dir, output_dir)
    quarantine_df = Warehouse(spark, output_dir).read("quarantine")
    assert collect_tuples(quarantine_df, "stream_name") == [("ads",), ("campaigns",)]


def test_sync_applies_hooks_and_stream_maps(spark, tmp_path):
    campaigns = [{"id": "c1", "name": " a \n b "}, {"id": "c2", "status": "ARCHIVED"}]
    reports = [
        make_api_report_record(campaign["id"], "2025-03-01", {}, "CAMPAIGN")
        for campaign in campaigns
    ]
    pages = [
        page("campaigns", {"campaigns": campaigns}),
        page("campaign_daily_report", {"rows": reports}),
    ]
    settings = sync.SyncSettings(
        catalog=Catalog({"campaigns": ["name"], "campaign_daily_report": "*"}),
        hooks={"campaigns": tidy_unarchived},
        stream_maps=[
            StreamMap("campaigns", alias="loud", columns={"name": "upper(name)"})
        ],
        page_format="parquet",
    )
    pages_dir = f"{write_tables(tmp_path, landed_pages=pages)}/landed_pages.parquet"
    warehouse = sync.run_sync(spark, pages_dir, None, settings)
    assert collect_tuples(warehouse.read("loud"), "id", "name") == [("c1", "A B")]
    assert collect_tuples(warehouse.read("campaign_daily_report"), "entity_id") == [
        ("c1",)
    ]


def test_failed_write_tasks_leave_no_partial_output(spark, odd_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    hooks = {
        stream.name: lambda df: df.mapInArrow(fail_first_attempt, df.schema)
        for stream in STREAMS
    }
    settings = sync.SyncSettings(
        Tables(spark, odd_dir).runs(), hooks=hooks, page_format="parquet"
    )
    warehouse = sync.run_sync(spark, f"{odd_dir}/landed_pages.parquet", None, settings)
    assert_same_rows(sync.sync_summary(warehouse), expected_summary(odd_dir))


@pytest.mark.parametrize(
    "setting", [{"metrics": ["clicks"]}, {"hooks": {"campaign": tidy_unarchived}}]
)
def test_sync_settings_reject_unknown_metrics_and_streams(setting):
    with pytest.raises(ValueError):
        sync.SyncSettings(**setting)


def test_catalog_sync_writes_only_selected_fields_and_keys(spark, data_dir, output_dir):
    ad_ids = {record.fields["id"] for record in brute_force.records(data_dir, ADS)}
    reports = [
        record
        for record in brute_force.records(data_dir, AD_REPORT)
        if record.key[0] in ad_ids
    ]
    records_by_field_paths = {
        "id name campaign_id budget.micro_amount budget.currency targets.language": brute_force.get_latest_records(
            brute_force.records(data_dir, AD_SETS)
        ),
        "entity_id start_time end_time entity_status stats": brute_force.get_latest_records(
            reports
        ),
    }
    expected = [
        {
            "stream_name": records[0].page.stream_name,
            "field_path": path,
            "row_count": len(records),
            "filled_count": sum(
                reduce(
                    lambda value, name: value and value[name],
                    path.split("."),
                    record.fields,
                )
                is not None
                for record in records
            ),
        }
        for paths, records in records_by_field_paths.items()
        for path in paths.split()
    ]
    assert_same_rows(sync.sync_selected_catalog(spark, data_dir, output_dir), expected)

    warehouse = Warehouse(spark, output_dir)
    assert warehouse.tables == ["ad_sets", "ads_daily_report", "quarantine", "warnings"]
    ad_sets_df = warehouse.read("ad_sets")
    assert (
        dict(ad_sets_df.dtypes)["budget"]
        == "struct<micro_amount:bigint,currency:string>"
    )
    assert "status" not in ad_sets_df.columns


def test_pruning_preserves_null_structs(spark, odd_dir):
    log_df = Tables(spark, odd_dir).log(AD_SETS)
    pruned_df = Catalog({"ad_sets": ["budget.type"]}).prune(log_df, AD_SETS)
    is_null = F.col("budget").isNull()
    assert pruned_df.filter(is_null).count() == log_df.filter(is_null).count() > 0


@pytest.mark.parametrize(
    "selection",
    [
        {},
        {"audiences": "*"},
        {"ads": ["colour"]},
        {"ad_sets": ["budget.limit"]},
        {"ads": ["name.first"]},
    ],
)
def test_catalog_rejects_invalid_selection(selection):
    with pytest.raises(ValueError):
        Catalog(selection)


def test_discovered_catalog_selects_all_fields(spark, odd_dir):
    catalog = Catalog(discover())
    for stream in STREAMS:
        log_df = Tables(spark, odd_dir).log(stream)
        assert catalog.prune(log_df, stream).dtypes == log_df.dtypes
