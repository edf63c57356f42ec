import pytest
from pyspark.sql import functions as F

from adreport.plans import incremental, merge, refresh, sync
from adreport.plans.upkeep import compact_warehouse
from adreport.sinks.growing_tables import BUCKETS_CONF
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, ENTITY_STREAMS, REPORT_STREAMS
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    utc_datetime,
    run_sql_definition,
    make_log_row,
    make_report_log_row,
    page,
    read_table,
    collect_rows,
    run,
    make_api_report_record,
    collect_tuples,
    write_tables,
)


def expected_merge(data_dir, streams, *extra_columns):
    merged = []
    for stream in streams:
        columns, table = (*stream.keys, "account_id", "fetched_at", *extra_columns), {}
        log = read_table(data_dir, stream.log_table)
        for row in sorted(log, key=lambda row: (row["fetched_at"], row["record_id"])):
            row |= brute_force.extract_metrics(row)
            key = tuple(row[name] for name in stream.keys)
            table[key] = {name: row[name] for name in columns} | {"action": "untouched"}
        landed = brute_force.records(data_dir, stream)
        for record in brute_force.get_latest_records(
            r for r in landed if r.fields.get("stats", []) is not None
        ):
            stored = table.get(record.key)
            if stored and record.page.fetched_at < stored["fetched_at"]:
                stored["action"] = "stale"
            else:
                action = "replaced" if stored else "inserted"
                table[record.key] = record.columns(*columns) | {"action": action}
        merged += [
            row | {"stream_name": stream.name}
            for key, row in table.items()
            if None not in key
        ]
    return merged


def test_entity_upsert_replaces_stored_rows_unless_update_is_stale(spark, data_dir):
    expected = expected_merge(data_dir, ENTITY_STREAMS, "name", "status", "updated_at")
    assert_same_rows(merge.upsert_landed_entities(spark, data_dir), expected)


def test_report_upsert_replaces_stored_rows_unless_update_is_stale(spark, data_dir):
    expected = expected_merge(data_dir, REPORT_STREAMS, "impressions", "spend")
    assert_same_rows(merge.upsert_landed_reports(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "streams"),
    [
        (merge.upsert_landed_entities, ENTITY_STREAMS),
        (merge.upsert_landed_reports, REPORT_STREAMS),
    ],
)
def test_upsert_is_idempotent(spark, odd_dir, output_dir, job, streams):
    job(spark, odd_dir, output_dir)
    before = Warehouse(spark, output_dir)
    job(spark, odd_dir, output_dir)
    for stream in streams:
        assert_same_rows(
            Warehouse(spark, output_dir).read(stream.name),
            collect_rows(before.read(stream.name)),
        )


def test_upsert_writes_only_delta_rows_until_compaction(spark, tmp_path, output_dir):
    days = ("2025-01-31", "2025-02-01", "2025-02-02")
    stored = [
        make_report_log_row(f"d{i}", day, {"SPEND": 1})
        for i in range(1000)
        for day in days
    ]
    restated = page(
        "ads_daily_report",
        {"rows": [make_api_report_record("d1", "2025-02-01", {"SPEND": 2})]},
    )
    input_dir = write_tables(
        tmp_path, ad_report_records=stored, landed_pages=[restated]
    )
    merged_df = merge.upsert_landed_reports(spark, input_dir, output_dir)
    assert collect_tuples(merged_df, "spend", "action") == [(1, "untouched")] * 2999 + [
        (2, "replaced")
    ]
    before, after = (
        set(Warehouse(spark, output_dir, version).folders(AD_REPORT.name))
        for version in (1, 2)
    )
    assert before < after and spark.read.parquet(*after - before).count() == 1

    unused_dirs = tuple(
        folder
        for (folder,) in collect_tuples(compact_warehouse(spark, output_dir), "*")
    )
    compacted = Warehouse(spark, output_dir)
    retained_partitions = [
        folder.split("/")[-2] for folder in after if not folder.startswith(unused_dirs)
    ]
    assert retained_partitions == ["month=2025-01-01"]
    assert not any(
        folder.startswith(unused_dirs) for folder in compacted.folders(AD_REPORT.name)
    )
    expected = collect_rows(
        Warehouse(spark, output_dir, 2).read(AD_REPORT.name).drop("bucket")
    )
    assert_same_rows(compacted.versions(AD_REPORT.name).drop("bucket"), expected)

    compact_warehouse(spark, output_dir, rows_per_bucket=600)
    merge.upsert_landed_reports(spark, input_dir, output_dir)
    rebucketed = Warehouse(spark, output_dir)
    assert len(rebucketed.partitions(AD_REPORT.name)) == 2 * 4
    assert_same_rows(rebucketed.read(AD_REPORT.name).drop("bucket"), expected)


def test_upsert_matches_key_when_account_changes(spark, settings, tmp_path):
    settings({BUCKETS_CONF: 1000})
    stored = [
        make_log_row(id="moves", account_id="old"),
        make_log_row(id="stays", account_id="other"),
    ]
    landed = [page("ads", {"ads": {"id": "moves"}}, account_id="new")]
    merged_df = merge.upsert_landed_entities(
        spark, write_tables(tmp_path, ad_records=stored, landed_pages=landed)
    )
    assert collect_tuples(merged_df, "id", "account_id") == [
        ("moves", "new"),
        ("stays", "other"),
    ]


def test_upsert_preserves_previously_quarantined_rows(spark, tmp_path, output_dir):
    pages = [page("ads", None) for _ in range(3)]
    sync.sync_ads(
        spark, write_tables(tmp_path / "synced", landed_pages=pages[:1]), output_dir
    )
    for name, landed in {"first": pages[:2], "second": pages[2:]}.items():
        merge.upsert_landed_entities(
            spark, write_tables(tmp_path / name, landed_pages=landed), output_dir
        )
    quarantine_df = Warehouse(spark, output_dir).read("quarantine")
    assert collect_tuples(quarantine_df, "page_id") == [(p["page_id"],) for p in pages]


def test_recompaction_preserves_all_rows(spark, odd_dir, output_dir):
    merge.compact_report_history(spark, odd_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    log_df = warehouse.read("compacted_ad_report_records")
    assert collect_tuples(
        merge.compact_log(log_df, AD_REPORT), "record_id"
    ) == collect_tuples(log_df, "record_id")
    unkeyed_df = warehouse.read("unkeyed_report_rows").filter(
        F.col("stream_name") == AD_REPORT.name
    )
    version_count = log_df.agg(F.sum("version_count")).first()[0]
    record_ids = {row["record_id"] for row in read_table(odd_dir, AD_REPORT.log_table)}
    assert version_count + unkeyed_df.count() == len(record_ids)


def test_full_refresh_drops_deleted_entities_and_ignores_incomplete_runs(
    spark, tmp_path, output_dir
):
    runs = [
        run(1, "2025-06-01"),
        run(2, "2025-06-02"),
        run(3, "2025-06-03", finished_at=None),
    ]
    ads = [
        make_log_row(id="kept"),
        make_log_row(id="deleted"),
        make_log_row(id="kept", run_id=2),
        make_log_row(id="half", run_id=3),
    ]
    snapshots = []
    for run_count in (1, 3):
        input_dir = write_tables(
            tmp_path / str(run_count), sync_runs=runs[:run_count], ad_records=ads
        )
        snapshots.append(refresh.full_refresh_entities(spark, input_dir, output_dir))
    assert [collect_tuples(df, "id", "run_id") for df in snapshots] == [
        [("deleted", 1), ("kept", 1)],
        [("kept", 2)],
    ]


@pytest.mark.parametrize(
    "loaded_first", ["started_at < '2025-11-15'", "started_at >= '2025-11-15'"]
)
def test_window_refreshes_can_be_applied_in_any_order(
    spark, data_dir, output_dir, loaded_first
):
    tables = Tables(spark, data_dir)
    initial_runs_df = tables.runs().filter(loaded_first)
    refresh.refresh_windows(
        Warehouse(spark, output_dir), AD_REPORT, tables.log(AD_REPORT), initial_runs_df
    )
    refreshed_df = refresh.replace_report_windows(spark, data_dir, output_dir)
    assert_same_rows(
        refreshed_df, run_sql_definition(data_dir, "replace_report_windows")
    )


def test_window_refresh_clears_deleted_month_and_preserves_other_accounts(
    spark, tmp_path, output_dir
):
    runs = [
        run(1, "2025-06-01"),
        run(2, "2025-06-02", start_date="2025-02-01", end_date="2025-04-01"),
    ]
    report_rows = [
        *(make_report_log_row("d1", f"2025-0{month}-15", {}) for month in (1, 2, 3)),
        make_report_log_row("d2", "2025-03-15", {}, account_id="other"),
        make_report_log_row("d1", "2025-03-16", {}, run_id=2),
    ]
    for step, run_count in enumerate((1, 2, 2)):
        input_dir = write_tables(
            tmp_path / str(step),
            sync_runs=runs[:run_count],
            ad_report_records=report_rows,
        )
        refreshed_df = refresh.replace_report_windows(spark, input_dir, output_dir)
    assert collect_tuples(refreshed_df, "entity_id", "start_time") == [
        ("d1", utc_datetime("2025-01-15")),
        ("d1", utc_datetime("2025-03-16")),
        ("d2", utc_datetime("2025-03-15")),
    ]
    initial_dirs, final_dirs = (
        Warehouse(spark, output_dir, version).folders("refreshed_ads_daily_report")
        for version in (1, 3)
    )
    retained_rows = [
        spark.read.parquet(folder).first()
        for folder in set(initial_dirs) & set(final_dirs)
    ]
    assert sorted((row.entity_id, row.start_time.month) for row in retained_rows) == [
        ("d1", 1),
        ("d2", 3),
    ]


def expected_increment(data_dir):
    emitted = []
    for stream in ENTITY_STREAMS:
        log = brute_force.group_by(
            read_table(data_dir, stream.log_table), lambda row: row["account_id"]
        )
        landed = brute_force.group_by(
            brute_force.records(data_dir, stream), lambda record: record.page.account_id
        )
        for account_id, records in landed.items():
            old_bookmark = max(
                filter(None, (row["updated_at"] for row in log[account_id])),
                default=None,
            )
            rows = [
                record.columns(
                    "updated_at", "id", "stream_name", "account_id", "status"
                )
                for record in brute_force.get_latest_records(records)
                if (updated_at := record.fields["updated_at"])
                and (old_bookmark is None or updated_at >= old_bookmark)
            ]
            rows.sort(key=lambda row: (row["updated_at"], row["id"]))
            for seq, row in enumerate(rows, start=1):
                emitted.append(
                    dict(
                        row,
                        old_bookmark=old_bookmark,
                        seq=seq,
                        new_bookmark=rows[-1]["updated_at"],
                    )
                )
    return emitted


def test_incremental_sync_emits_changes_since_bookmark_in_order(spark, data_dir):
    expected = expected_increment(data_dir)
    assert expected
    assert_same_rows(incremental.incremental_entity_sync(spark, data_dir), expected)


@pytest.mark.usefixtures("tiny_groups")
def test_incremental_sync_sequence_is_unchanged_when_account_spans_partitions(
    spark, sample_dir
):
    assert_same_rows(
        incremental.incremental_entity_sync(spark, sample_dir),
        expected_increment(sample_dir),
    )


def test_incremental_sync_resumes_from_saved_bookmark(spark, tmp_path, output_dir):
    def run_incremental_sync(batch_name, **updated_at_by_id):
        ads = [
            {"id": ad_id, "updated_at": day} for ad_id, day in updated_at_by_id.items()
        ]
        input_dir = write_tables(
            tmp_path / batch_name, landed_pages=[page("ads", {"ads": ads})]
        )
        return collect_tuples(
            incremental.incremental_entity_sync(spark, input_dir, output_dir),
            "seq",
            "id",
        )

    assert run_incremental_sync("first", late="2025-03-01", early="2025-02-01") == [
        (1, "early"),
        (2, "late"),
    ]
    assert run_incremental_sync("second", early="2025-02-15", undated=None) == []
    warehouse = Warehouse(spark, output_dir)
    assert collect_tuples(warehouse.read("bookmarks"), "bookmark") == [
        (utc_datetime("2025-03-01"),)
    ]
    assert collect_tuples(warehouse.read("quarantine"), "reason") == [
        ("no_updated_at",)
    ]
