"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adreport.operators import keys
from adreport.sinks.growing_tables import BUCKETS_CONF
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streaming import monitors, runner, spend, upserts
from adreport.streaming.runner import read_file_stream
from adreport.streams import (
    AD_SETS,
    ADS,
    CHAIN_KEY,
    ENTITY_STREAMS,
    REPORT_KEY,
    REPORT_STREAMS,
)
from tests.support import brute_force
from tests.support.tables import (
    SCHEMAS,
    assert_same_rows,
    run_sql_definition,
    make_log_row,
    make_report_log_row,
    page,
    read_table,
    collect_tuples,
    write_rows,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path, output_dir):
    """Write batches of rows to the source directory, running the job to completion after each one."""
    source_dir = tmp_path / "inbox"

    def process_batches(start_job, table, *batches):
        for rows in batches:
            write_rows(
                source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, rows
            )
            start_job(
                read_file_stream(spark, source_dir, SCHEMAS[table], "parquet"),
                output_dir,
            ).awaitTermination()
        return Warehouse(spark, output_dir)

    return process_batches


@pytest.fixture
def replay(feed, odd_dir, settings):
    """Replay a full table as two overlapping batches, the second containing only one account."""
    settings({BUCKETS_CONF: 16})

    def replay_table(start_job, table):
        rows = read_table(odd_dir, table)
        account_rows = [row for row in rows if row["account_id"] == "a1"]
        first_batch = [row for row in rows if row["account_id"] != "a1"] + account_rows[
            : len(account_rows) // 2
        ]
        return feed(
            start_job, table, first_batch, account_rows[len(account_rows) // 3 :]
        )

    return replay_table


def expected_report_figures(data_dir):
    records = brute_force.records(data_dir, *REPORT_STREAMS)
    latest_records = brute_force.get_latest_records(
        record for record in records if record.fields["stats"] is not None
    )
    lineage = ("stream_name", "page_id", "account_id", "fetched_at")
    return [
        record.columns(*REPORT_KEY, *lineage, "impressions", "clicks", "spend")
        for record in latest_records
    ]


def expected_entity_states(data_dir):
    records = brute_force.records(data_dir, *ENTITY_STREAMS)
    columns = (
        "stream_name",
        "id",
        "page_id",
        "account_id",
        "fetched_at",
        "name",
        "status",
        "updated_at",
    )
    return [
        latest.columns(*columns)
        | {"first_seen": min(record.page.fetched_at for record in versions)}
        for versions in brute_force.group_by(
            records, lambda record: (record.page.stream_name, record.key)
        ).values()
        for latest in brute_force.get_latest_records(versions)
    ]


def expected_landing_health(data_dir):
    delivery_counts = Counter(
        row["page_id"] for row in read_table(data_dir, "landed_pages")
    )
    pages_by_stream_hour = brute_force.group_by(
        brute_force.pages(data_dir),
        lambda p: (
            p.stream_name,
            p.fetched_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    return [
        {
            "stream_name": stream_name,
            "hour_start": hour_start,
            "deliveries": sum(delivery_counts[p.page_id] for p in pages),
            "page_count": len(pages),
            "unusable_pages": sum(not p.is_usable for p in pages),
            "empty_pages": sum(p.is_usable and not p.elements for p in pages),
            "record_count": sum(len(p.records) for p in pages),
            "body_bytes": sum(len((p.body or "").encode()) for p in pages),
        }
        for (stream_name, hour_start), pages in pages_by_stream_hour.items()
    ]


def expected_chain_states(data_dir):
    states = []
    for chain, pages in brute_force.group_by(
        brute_force.pages(data_dir), lambda p: p.chain
    ).items():
        pages.sort(key=lambda p: p.order)
        pages_by_token = {p.request_token: p for p in pages if p.is_usable}
        visited, token, state = {}, None, "waiting"
        while state == "waiting" and token in pages_by_token:
            visited[token] = len(pages_by_token[token].records)
            token = pages_by_token[token].next_token
            state = (
                "complete"
                if token is None
                else "looping" if token in visited else "waiting"
            )
        summary = {
            "state": state,
            "pages_walked": len(visited),
            "record_count": sum(visited.values()),
        }
        states.append(
            dict(
                zip(CHAIN_KEY, chain),
                **summary,
                waiting_for=token if state == "waiting" else None,
            )
        )
    return states


def expected_listing_states(data_dir):
    pages, states = brute_force.pages(data_dir), []
    first_pages = (p for p in pages if p.is_usable and p.request_token is None)
    first_pages_by_chain = brute_force.group_by(first_pages, lambda p: p.chain)
    for report in REPORT_STREAMS:
        for listing in (p for p in pages if p.stream == report.parent):
            for parent_id in {record.fields["id"] for record in listing.records} - {
                None,
                "",
            }:
                on_time_timestamps = [
                    report_page.fetched_at
                    for report_page in first_pages_by_chain[
                        listing.run_id, report.name, listing.account_id, parent_id
                    ]
                    if timedelta(0)
                    <= report_page.fetched_at - listing.fetched_at
                    <= timedelta(hours=2)
                ]
                states.append(
                    {
                        **listing.columns("page_id", "stream_name"),
                        "parent_id": parent_id,
                        "listed_at": listing.fetched_at,
                        "answered_at": min(on_time_timestamps, default=None),
                        "timed_out": not on_time_timestamps,
                    }
                )
    return states


def test_report_upsert_keeps_latest_record_per_day(replay, odd_dir):
    warehouse = replay(upserts.upsert_reports, "landed_pages")
    assert_same_rows(
        upserts.report_figures(warehouse), expected_report_figures(odd_dir)
    )
    rejected = collect_tuples(warehouse.read("quarantine"), "page_id", "position")
    assert len(rejected) == len(set(rejected)) > 0


def test_entity_upsert_keeps_latest_record_per_id(replay, odd_dir):
    warehouse = replay(upserts.upsert_entities, "landed_pages")
    assert_same_rows(upserts.entity_states(warehouse), expected_entity_states(odd_dir))


def test_landing_health_counts_all_deliveries_and_distinct_pages(feed, odd_dir):
    rows = read_table(odd_dir, "landed_pages")
    warehouse = feed(monitors.monitor_landing, "landed_pages", rows[:500], rows[500:])
    assert_same_rows(
        monitors.landing_health(warehouse), expected_landing_health(odd_dir)
    )


def test_chain_states_use_latest_responses(replay, odd_dir):
    expected = expected_chain_states(odd_dir)
    assert {row["state"] for row in expected} == {"complete", "looping", "waiting"}
    assert_same_rows(
        monitors.chain_states(replay(monitors.monitor_chains, "landed_pages")), expected
    )


def test_listings_match_reports_regardless_of_arrival_order(replay, odd_dir):
    warehouse = replay(monitors.monitor_report_lag, "landed_pages")
    assert_same_rows(
        monitors.listing_states(warehouse), expected_listing_states(odd_dir)
    )


@pytest.mark.usefixtures("tiny_groups")
def test_listings_match_reports_when_requests_span_tasks(feed, odd_dir):
    warehouse = feed(
        monitors.monitor_report_lag, "landed_pages", read_table(odd_dir, "landed_pages")
    )
    assert_same_rows(
        monitors.listing_states(warehouse), expected_listing_states(odd_dir)
    )


def test_account_totals_count_each_ad_day_once(replay, odd_dir):
    warehouse = replay(spend.total_account_days, "ad_report_records")
    assert_same_rows(
        spend.account_days(warehouse),
        run_sql_definition(odd_dir, "account_daily_totals"),
    )


def make_budget_watcher(tables):
    ads = tables.current(ADS)
    ad_sets = tables.current(AD_SETS)
    return lambda stream_df, output_dir: spend.watch_budgets(
        stream_df, ads, ad_sets, output_dir
    )


def test_active_alerts_match_final_spend(spark, replay, odd_dir):
    expected = run_sql_definition(odd_dir, "budget_alerts")
    assert expected
    warehouse = replay(make_budget_watcher(Tables(spark, odd_dir)), "ad_report_records")
    assert_same_rows(spend.budget_alerts(warehouse), expected)


def test_restatement_withdraws_alert(spark, feed, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        ad_records=[make_log_row(id="d1", ad_set_id="s1")],
        ad_set_records=[
            make_log_row(
                id="s1", budget={"type": "LIFETIME", "micro_amount": 10_000_000}
            )
        ],
    )
    original = make_report_log_row("d1", "2025-05-01", {"SPEND": 10})
    restated = make_report_log_row(
        "d1", "2025-05-01", {"SPEND": 8}, fetched="2025-06-02"
    )
    warehouse = feed(
        make_budget_watcher(Tables(spark, input_dir)),
        "ad_report_records",
        [original],
        [restated],
    )
    assert collect_tuples(
        spend.budget_alerts(warehouse), "threshold_percent", "total_spend"
    ) == [(80, 8.0)]
    events = collect_tuples(
        warehouse.read("budget_alert_events"), "commit_no", "event", "threshold_percent"
    )
    assert events == [(1, "raised", 80), (1, "raised", 100), (2, "withdrawn", 100)]


@pytest.fixture
def six_ads(spark, tmp_path):
    """Return a budget watcher for three ad sets of two ads each, and four days of rows totaling 80% of each budget."""
    budget = {"type": "LIFETIME", "micro_amount": 10_000_000}
    input_dir = write_tables(
        tmp_path / "data",
        ad_records=[make_log_row(id=f"d{i}", ad_set_id=f"s{i % 3}") for i in range(6)],
        ad_set_records=[make_log_row(id=f"s{i}", budget=budget) for i in range(3)],
    )
    report_rows = [
        make_report_log_row(f"d{i}", f"2025-05-0{day}", {"SPEND": 1})
        for i in range(6)
        for day in range(1, 5)
    ]
    return make_budget_watcher(Tables(spark, input_dir)), report_rows


def test_micro_batch_looks_up_each_ad_once(feed, monkeypatch, six_ads):
    (watcher, report_rows), original_look_up, row_counts = six_ads, spend.look_up, []

    def spy_look_up(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_look_up(df, *args, **kwargs)

    monkeypatch.setattr(spend, "look_up", spy_look_up)
    alerts = spend.budget_alerts(feed(watcher, "ad_report_records", report_rows))
    assert collect_tuples(alerts, "ad_set_id", "total_spend") == [
        ("s0", 8.0),
        ("s1", 8.0),
        ("s2", 8.0),
    ]
    assert set(row_counts) == {6}


def test_budget_join_uses_shuffled_hash_join_above_broadcast_limit(
    feed, monkeypatch, capsys, six_ads
):
    (watcher, report_rows), original_reached_thresholds = (
        six_ads,
        spend.reached_thresholds,
    )

    def spy_reached_thresholds(ad_days, percents):
        ad_days.explain()
        return original_reached_thresholds(ad_days, percents)

    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 2)
    monkeypatch.setattr(spend, "reached_thresholds", spy_reached_thresholds)
    alerts = spend.budget_alerts(feed(watcher, "ad_report_records", report_rows))
    assert collect_tuples(alerts, "ad_set_id", "total_spend") == [
        ("s0", 8.0),
        ("s1", 8.0),
        ("s2", 8.0),
    ]
    plan = capsys.readouterr().out
    assert (plan.count("ShuffledHashJoin"), plan.count("SortMergeJoin")) == (2, 0)


@pytest.fixture
def partitions_read(monkeypatch):
    """Track which partitions are read from each table."""
    partitions_by_table = defaultdict(set)
    original_folders = Warehouse.folders

    def spy_folders(warehouse, table, partitions=None):
        paths = original_folders(warehouse, table, partitions)
        partitions_by_table[table] |= {path.rpartition("/")[2] for path in paths}
        return paths

    monkeypatch.setattr(Warehouse, "folders", spy_folders)
    return partitions_by_table


def test_alerts_are_exact_and_read_only_affected_buckets(
    spark, feed, tmp_path, partitions_read
):
    budget = {"type": "LIFETIME", "micro_amount": 100_000_000}
    input_dir = write_tables(
        tmp_path / "data",
        ad_records=[make_log_row(id=f"d{i}", ad_set_id=f"s{i}") for i in range(50)],
        ad_set_records=[make_log_row(id=f"s{i}", budget=budget) for i in range(50)],
    )
    watcher = make_budget_watcher(Tables(spark, input_dir))
    below_threshold_rows = [
        make_report_log_row(f"d{i}", "2025-05-01", {"SPEND": "79.99999999999999"})
        for i in range(50)
    ]
    assert spend.budget_alerts(
        feed(watcher, "ad_report_records", below_threshold_rows)
    ).isEmpty()
    partitions_read.clear()
    warehouse = feed(
        watcher,
        "ad_report_records",
        [make_report_log_row("d7", "2025-05-02", {"SPEND": "1e-14"})],
    )
    assert len(partitions_read["budgeted_ad_days"]) == 1
    assert collect_tuples(
        spend.budget_alerts(warehouse), "ad_set_id", "threshold_percent"
    ) == [("s7", 80)]


@pytest.mark.parametrize(
    ("monitor", "log"),
    [
        (monitors.monitor_chains, "chain_pages"),
        (monitors.monitor_report_lag, "report_events"),
        (monitors.monitor_landing, "counted_pages"),
    ],
)
def test_late_pages_read_only_affected_run_partitions(
    feed, monkeypatch, partitions_read, output_dir, monitor, log
):
    monkeypatch.setattr(runner, "MAX_APPENDS", 0)
    pages = [page("ads", {"ads": [{"id": "d1"}]}, run_id=1024 * i) for i in range(6)]
    feed(monitor, "landed_pages", pages)
    monkeypatch.setattr(runner, "MAX_APPENDS", 2)
    partitions_read.clear()
    assert feed(monitor, "landed_pages", [pages[0], pages[5]]).version == 3
    assert partitions_read[log] == {"run_range=0", "run_range=5"}
    assert not list(Path(output_dir).glob("_checkpoints/*/state"))


def test_chain_state_is_written_only_on_change(feed, monkeypatch):
    monkeypatch.setattr(runner, "MAX_APPENDS", 2)
    first_page = page("ads", {"ads": [{"id": "d1"}], "next_page": "t"})
    last_page = page("ads", {"ads": [{"id": "d2"}]}, request_token="t")
    warehouse = feed(
        monitors.monitor_chains, "landed_pages", [first_page], [first_page], [last_page]
    )
    changes = warehouse.read("chain_state_changes")
    assert collect_tuples(
        changes, "commit_no", "state", "record_count", "waiting_for"
    ) == [
        (1, "waiting", 1, "t"),
        (3, "complete", 2, None),
    ]
    assert len(warehouse.folders("chain_pages")) == 1


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_its_commit", "after_its_commit"]
)
def test_failed_micro_batch_is_counted_exactly_once(
    feed, monkeypatch, output_dir, published
):
    original_publish = Warehouse.publish

    def failing_publish(warehouse, **progress):
        if published:
            original_publish(warehouse, **progress)
        raise OSError("made-up failure")

    batch = [page("ads", {"ads": [{"id": "d1"}]})]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", failing_publish)
        feed(monitors.monitor_landing, "landed_pages", batch)
    assert Path(output_dir, "commits").exists() == published

    health = monitors.landing_health(
        feed(monitors.monitor_landing, "landed_pages", batch)
    )
    assert collect_tuples(health, "deliveries", "page_count", "record_count") == [
        (2, 1, 1)
    ]
