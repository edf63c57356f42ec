"""Tests for hooks, catalogs, stream maps and replication keys in the sinks. Tax IDs and addresses are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest

from adreport.plans import exports, incremental, sync
from adreport.plans.settings import SyncSettings
from adreport.sinks.warehouse import Warehouse
from adreport.streams import AD_ACCOUNTS, ADS, CAMPAIGN_REPORT, CAMPAIGNS
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    utc_datetime,
    make_log_row,
    page,
    collect_rows,
    run,
    make_api_report_record,
    collect_tuples,
    write_tables,
)


def test_sync_settings_apply_to_both_sinks(spark, data_dir):
    expected = []
    for record in brute_force.records(
        data_dir, AD_ACCOUNTS, CAMPAIGNS, CAMPAIGN_REPORT
    ):
        stream, fields = record.page.stream, dict(record.fields)
        is_inactive = stream == CAMPAIGNS and fields["status"] != "ACTIVE"
        if None in record.key or fields.get("stats", []) is None or is_inactive:
            continue
        if stream == AD_ACCOUNTS:
            tax_id = fields["tax_id"]
            fields["tax_id_hash"] = (
                None if tax_id is None else sha256(tax_id.encode()).hexdigest()
            )
        if stream.is_report:
            fields["campaign_id"] = record.page.parent_id
        row = {
            "output_name": "active_campaigns" if stream == CAMPAIGNS else stream.name,
            "record_key": record.key[0],
            "record_time": fields["start_time" if stream.is_report else "created_at"],
            "tax_id_hash": fields.get("tax_id_hash"),
            "campaign_id": fields.get("campaign_id"),
            "field_names": ",".join(
                sorted(fields.keys() - {"tax_id", "billing_address", "entity_name"})
            ),
            "data": [
                entry and entry["field_value"] for entry in fields.get("stats", [])
            ],
        }
        expected += [row | {"sink": sink} for sink in ("json_lines", "packed")]
    actual = collect_rows(exports.sync_configured_export(spark, data_dir))
    for row in actual:
        row["data"] = [
            entry and entry["field_value"]
            for entry in brute_force.parse(row["data"]).get("stats", [])
        ]
    assert_same_rows(actual, expected)


def test_masked_fields_are_not_written_to_any_table(spark, tmp_path, output_dir):
    account = {"id": "a", "tax_id": "HIDDEN", "billing_address": {"street": "HIDDEN"}}
    invalid_accounts = [
        account | {"id": None},
        account | {"tax_id": ["HIDDEN"], "billing_address": "HIDDEN"},
    ]
    pages = [
        page("ad_accounts", [account, *invalid_accounts]),
        page("ad_accounts", '{"tax_id": "HIDDEN", "cut'),
        page("campaigns", account),
        page("campaigns", {"campaigns": {"id": "c1"}}),
        page(
            "campaign_daily_report",
            {"rows": make_api_report_record("c1", "2025-03-01", {})},
            parent_id="asked",
        ),
    ]
    input_dir = write_tables(tmp_path, landed_pages=pages)
    exports.sync_configured_export(spark, input_dir, output_dir)
    settings = SyncSettings(
        **vars(exports.SHAREABLE_SETTINGS) | {"page_format": "parquet"}
    )
    synced_warehouse = sync.run_sync(
        spark, f"{input_dir}/landed_pages.parquet", None, settings
    )
    assert collect_tuples(
        synced_warehouse.read("campaign_daily_report"), "campaign_id"
    ) == [("asked",)]
    for warehouse in (Warehouse(spark, output_dir), synced_warehouse):
        assert (
            warehouse.read("quarantine").count() == 3 and "ads_jsonl" not in warehouse
        )
        assert not [
            table
            for table in warehouse.tables
            if "HIDDEN" in str(collect_rows(warehouse.read(table)))
        ]


def test_incremental_syncs_resume_from_saved_state(spark, data_dir, output_dir):
    cutoffs = ("2025-11-15", "2026-01-01")
    batches = brute_force.group_by(
        brute_force.records(data_dir),
        lambda record: (
            sum(record.page.fetched_at >= utc_datetime(cutoff) for cutoff in cutoffs),
            record.page.account_id,
        ),
    )
    expected, bookmarks = [], {}
    for sync_index in range(3):
        latest_records = [
            record
            for key, records in batches.items()
            if key[0] == sync_index
            for record in brute_force.get_latest_records(records)
        ]
        groups = brute_force.group_by(
            latest_records, lambda record: (record.page.stream, record.page.account_id)
        )
        for stream, account_id in {*groups, *bookmarks}:
            replication_key = "created_at" if stream == ADS else stream.bookmark_field
            old_bookmark = bookmarks.get((stream, account_id))
            timestamps = [
                record.fields[replication_key] for record in groups[stream, account_id]
            ]
            emitted = [
                ts
                for ts in timestamps
                if ts and (old_bookmark is None or ts >= old_bookmark)
            ]
            bookmarks[stream, account_id] = max(emitted, default=old_bookmark)
            expected.append(
                {
                    "sync_no": sync_index + 1,
                    "stream_name": stream.name,
                    "account_id": account_id,
                    "replication_key": replication_key,
                    "old_bookmark": old_bookmark,
                    "new_bookmark": bookmarks[stream, account_id],
                    "emitted_rows": len(emitted),
                    "skipped_rows": len(timestamps)
                    - len(emitted)
                    - timestamps.count(None),
                    "undated_rows": timestamps.count(None),
                }
            )
    assert_same_rows(
        incremental.sync_from_saved_state(spark, data_dir, output_dir, cutoffs),
        expected,
    )
    written_counts = Counter(
        collect_tuples(
            Warehouse(spark, output_dir).read("increment_ads"), "sync_no", "account_id"
        )
    )
    expected_ads = (row for row in expected if row["stream_name"] == "ads")
    assert written_counts == Counter(
        {
            (row["sync_no"], row["account_id"]): row["emitted_rows"]
            for row in expected_ads
        }
    )


def test_rebuilt_state_applies_only_to_matching_replication_key(
    spark, tmp_path, output_dir
):
    ads = [
        {"id": day, "created_at": day, "updated_at": day}
        for day in ("2025-02-01", "2025-04-01")
    ]
    existing_rows = [make_log_row(id="d1", updated_at=utc_datetime("2025-03-01"))]
    input_dir = write_tables(
        tmp_path,
        sync_runs=[run()],
        ad_records=existing_rows,
        landed_pages=[page("ads", {"ads": ads})],
    )
    incremental.state_bookmarks(spark, input_dir, output_dir)
    for replication_key in ("updated_at", "created_at"):
        incremental.sync_from_saved_state(
            spark, input_dir, output_dir, (), [f"ads={replication_key}"]
        )
    emitted = collect_tuples(
        Warehouse(spark, output_dir).read("increment_ads"), "sync_no", "id"
    )
    assert emitted == [(1, "2025-04-01"), (2, "2025-02-01"), (2, "2025-04-01")]


@pytest.mark.parametrize(
    "setting", ["ads=modified", "ads=name", "audiences=updated_at"]
)
def test_invalid_replication_key_is_rejected(spark, odd_dir, setting):
    with pytest.raises(ValueError):
        incremental.sync_from_saved_state(spark, odd_dir, replication_keys=[setting])
