"""Tests for fetching built-in and declared streams from recorded API responses."""

import json
from itertools import count
from urllib.parse import urlencode

import pytest

from adreport.cli import main
from adreport.declarations import parse_declaration
from adreport.operators.requests import DEFAULT_BASE_URL
from adreport.plans import fetch
from adreport.sinks.warehouse import Warehouse
from adreport.streams import (
    AD_REPORT,
    AD_SETS,
    ENTITY_STREAMS,
    METRICS,
    REPORT_KEY,
    REPORT_STREAMS,
)
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    utc_datetime,
    query,
    read_table,
    run,
    collect_tuples,
    write_tables,
)


def fetch_pages_sequentially(data_dir, list_streams, reports):
    """Fetch pages one at a time. ``reports`` holds (stream used for parsing, parent stream, entity type) tuples."""
    responses = {
        row["response_id"]: row for row in read_table(data_dir, "api_responses")
    }
    responses_by_request = brute_force.group_by(
        map(responses.get, sorted(responses)), lambda row: (row["run_id"], row["url"])
    )
    windows = {row["run_id"]: row for row in query(data_dir, "FROM run_windows")}

    def paginate(run_id, stream, account, parent_id, parameters):
        token, seen_tokens = None, set()
        for page_no in count():
            seen_tokens.add(token)
            query_string = urlencode(
                parameters + [(stream.token_parameter, token)] * bool(token)
            )
            url = f"{DEFAULT_BASE_URL}/{account}{stream.path}{'?' * bool(query_string)}{query_string}"
            attempts = responses_by_request[run_id, url][:5]
            terminal = [
                row
                for row in attempts
                if (row["status_code"] or 500) < 500 and row["status_code"] != 429
            ]
            if not terminal or terminal[0]["status_code"] != 200:
                return
            envelope = (
                run_id,
                stream.name,
                account,
                parent_id,
                token,
                page_no,
                terminal[0]["responded_at"],
            )
            yield (
                page := brute_force.Page(
                    terminal[0]["response_id"], *envelope, terminal[0]["body"]
                )
            )
            if not page.is_usable or (token := page.next_token) in seen_tokens:
                return

    for sync_run in read_table(data_dir, "sync_runs"):
        for account in {
            part.strip(" ") for part in (sync_run["ad_account_ids"] or "").split(",")
        } - {""}:
            list_pages = [
                page
                for stream in list_streams
                for page in paginate(sync_run["run_id"], stream, account, None, [])
            ]
            yield from list_pages
            for stream, parent, entity_type in (
                reports if (window := windows.get(sync_run["run_id"])) else ()
            ):
                entity_ids = {
                    record.key[0]
                    for page in list_pages
                    if page.stream == parent
                    for record in page.records
                }
                period = [
                    (f"report_{bound}", f"{window[f'window_{bound}']}T00:00:00Z")
                    for bound in ("start", "end")
                ]
                base_parameters = [
                    ("entity_ids_type", entity_type),
                    ("entity_type", entity_type),
                    *period,
                    ("granularity", "DAY"),
                ]
                for entity_id in entity_ids - {None, ""}:
                    parameters = [
                        *base_parameters,
                        ("entity_ids", entity_id),
                        *(("fields", name) for name in METRICS),
                    ]
                    yield from paginate(
                        sync_run["run_id"], stream, account, entity_id, parameters
                    )


def test_fetched_pages_match_sequential_client(spark, sample_dir):
    reports = [(report, report.parent, report.entity_type) for report in REPORT_STREAMS]
    pages = fetch.fetch_api_pages(spark, sample_dir)
    reference_pages = fetch_pages_sequentially(sample_dir, ENTITY_STREAMS, reports)
    expected = [
        page.columns(*pages.columns)
        for page in reference_pages
        if page.body is not None
    ]
    assert len({row["stream_name"] for row in expected}) == 6
    assert_same_rows(pages.filter("body IS NOT NULL"), expected)
    assert pages.select("page_id").distinct().count() == pages.count() > len(expected)


def test_declared_report_is_fetched_and_loaded(spark, sample_dir):
    windows = {row["run_id"]: row for row in query(sample_dir, "FROM run_windows")}
    valid_records = [
        record
        for page in fetch_pages_sequentially(
            sample_dir, [AD_SETS], [(AD_REPORT, AD_SETS, "AD_SET")]
        )
        for record in page.records
        if page.parent_id
        and None not in record.key
        and record.fields["stats"] is not None
        if (record.fields["entity_type"], record.key[0]) == ("AD_SET", page.parent_id)
        if windows[page.run_id]["window_start"]
        <= record.key[1].date()
        < windows[page.run_id]["window_end"]
    ]
    columns = (
        *REPORT_KEY,
        "run_id",
        "account_id",
        "fetched_at",
        "entity_name",
        "entity_status",
        "stats",
    )
    expected = [
        record.columns(*columns)
        for record in brute_force.get_latest_records(valid_records)
    ]
    for row in expected:
        row["stats"] = [
            entry for entry in row["stats"] if entry and entry["field_type"] in METRICS
        ]
    assert expected
    assert_same_rows(fetch.sync_declared_stream(spark, sample_dir), expected)


def test_declared_list_stream_resumes_and_syncs_via_cli(spark, tmp_path, output_dir):
    declaration = {
        "name": "lists",
        "schema": "code STRING, size BIGINT",
        "keys": ["code"],
        "parameters": {"n": "2"},
    }
    (tmp_path / "streams.json").write_text(json.dumps([declaration]))
    bodies = {
        "": {"lists": [{"code": "a", "size": 1}], "next_page": "p 2"},
        "&offset=p+2": {"lists": [{"code": "a", "size": 2}], "next_page": 3},
        "&offset=3": {"lists": [{"code": "b", "size": "big"}]},
    }
    envelope = {
        "run_id": 1,
        "responded_at": utc_datetime("2025-06-01"),
        "status_code": 200,
    }
    responses = [
        {
            "response_id": response_id,
            "url": f"{DEFAULT_BASE_URL}/acct/lists?n=2{url_suffix}",
            "body": json.dumps(body),
            **envelope,
        }
        for response_id, (url_suffix, body) in enumerate(bodies.items())
    ]
    options = [
        "--data-dir",
        str(tmp_path),
        "--streams",
        str(tmp_path / "streams.json"),
        "--output-dir",
    ]
    for recorded_responses in (responses[:1], responses):
        write_tables(tmp_path, sync_runs=[run()], api_responses=recorded_responses)
        main(["fetch", *options, output_dir])
    write_tables(
        tmp_path / "fetched",
        sync_runs=[run()],
        landed_pages=read_table(output_dir, "landed_pages"),
    )
    main(["sync", *options, output_dir, "--data-dir", str(tmp_path / "fetched")])
    assert collect_tuples(
        Warehouse(spark, output_dir).read("lists"), "code", "size"
    ) == [("a", 2), ("b", None)]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "change",
    [
        {"name": "ads"},
        {"name": "it's"},
        {"parent": "audiences"},
        {"parent": "ads_daily_report"},
        {"keys": ["id"]},
        {"schema": "entity_id STRING", "keys": ["entity_id"]},
        {"schema": "entity_id DOUBLE"},
        {"colour": "red"},
    ],
)
def test_invalid_declaration_is_rejected(change):
    valid_declaration = {
        "name": "ad_set_days",
        "like": "ads_daily_report",
        "parent": "ad_sets",
        "entity_type": "AD_SET",
    }
    assert parse_declaration(valid_declaration).parent == AD_SETS
    with pytest.raises(ValueError):
        parse_declaration(valid_declaration | change)
