"""Tests for API fetching. The API, URLs and credentials are fake, and no network requests are made."""

import io
import json
from base64 import b64decode
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext

from adreport.plans import fetch, paging, requests, sync
from adreport.sinks.warehouse import Warehouse
from adreport.sources.api import LiveApi
from adreport.streams import METRICS
from adreport.workers import api_client
from adreport.workers.api_client import ApiClient, ApiSettings, Response
from tests.support.tables import run, make_api_report_record, collect_tuples, write_rows

API_SETTINGS = ApiSettings(
    "https://api.test/v",
    "https://login.test",
    "app",
    "s3cret",
    "r3fresh",
    backoff_seconds=0,
)
REQUEST = {
    "url": "https://api.test/v/a/ads",
    "request_token": None,
    "token_parameter": "offset",
}


def make_scripted_client(*responses, lifetime=3600):
    """Return a client that receives the given responses in order, and a list that records its requests."""
    sent_requests, queue = [], list(responses)

    def transport(url, headers, form):
        sent_requests.append((url, headers["Authorization"], form))
        if form:
            return Response(
                200,
                json.dumps(
                    {"access_token": f"t{len(sent_requests)}", "expires_in": lifetime}
                ),
            )
        return queue.pop(0)

    return (
        ApiClient(replace(API_SETTINGS, transport=transport, attempts=3)),
        sent_requests,
    )


def test_access_token_is_reused_across_pages():
    bodies = ['{"next_page": "a+b"}', '{"next_page": 20}', '{"next_page": 0}']
    client, sent_requests = make_scripted_client(
        *(Response(200, body) for body in bodies)
    )
    pages = [
        (page["page_no"], page["request_token"], page["body"])
        for page in client.pages(REQUEST)
    ]
    assert pages == list(zip(range(3), (None, "a+b", "20"), bodies))
    (_, auth_header, form), *page_requests = sent_requests
    assert b64decode(auth_header.removeprefix("Basic ")) == b"app:s3cret"
    assert form == {"grant_type": "refresh_token", "refresh_token": "r3fresh"}
    queries = ("", "?offset=a%2Bb", "?offset=20")
    assert page_requests == [
        (REQUEST["url"] + query, "Bearer t1", None) for query in queries
    ]


@pytest.mark.parametrize(("lifetime", "first_status"), [(60, 503), (3600, 401)])
def test_access_token_is_refreshed_when_near_expiry_or_rejected(lifetime, first_status):
    client, sent_requests = make_scripted_client(
        Response(first_status), Response(200), lifetime=lifetime
    )
    assert client.get("https://api.test").status == 200
    assert [auth_header for _, auth_header, form in sent_requests if not form] == [
        "Bearer t1",
        "Bearer t3",
    ]


def test_rate_limited_request_honors_retry_after(monkeypatch):
    delays = []
    monkeypatch.setattr(api_client.time, "sleep", delays.append)
    client, _ = make_scripted_client(
        Response(429, retry_after=30), Response(0), Response(200, "{}")
    )
    assert client.get("https://api.test").body == "{}"
    assert delays == [30, 0]


@pytest.mark.parametrize("statuses", [[404], [500, 502, 503]])
def test_permanently_failed_request_yields_page_without_body(statuses):
    client, _ = make_scripted_client(
        *(Response(status, '{"next_page": 1}') for status in statuses)
    )
    assert [(page["body"], page["http_status"]) for page in client.pages(REQUEST)] == [
        (None, statuses[-1])
    ]


def test_pagination_stops_on_token_cycle():
    client, _ = make_scripted_client(
        *(Response(200, json.dumps({"next_page": token})) for token in "aba")
    )
    assert len(list(client.pages(REQUEST))) == 3


def test_auth_failure_raises_without_leaking_secrets():
    settings = replace(API_SETTINGS, transport=lambda *args: Response(400))
    with pytest.raises(PermissionError) as exc_info:
        ApiClient(settings).get("https://api.test")
    assert not any(
        secret in f"{exc_info.value} {settings}" for secret in ("s3cret", "r3fresh")
    )


def test_send_http_maps_successes_and_errors_to_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        if "busy" in request.full_url:
            raise HTTPError(request.full_url, 429, "busy", {"Retry-After": "7"}, None)
        if "down" in request.full_url:
            raise URLError("down")
        echo = f"{request.get_method()} {request.data} {request.get_header('Authorization')}"
        response = io.BytesIO(echo.encode())
        response.status = 200
        return response

    monkeypatch.setattr(api_client, "urlopen", fake_urlopen)
    send = api_client.send_http
    assert send("https://up.test", {"Authorization": "x"}, {"a": "b c"}) == Response(
        200, "POST b'a=b+c' x"
    )
    assert send("https://busy.test", {}, None) == Response(429, retry_after=7)
    assert send("https://down.test", {}, None) == Response(0)


def make_fake_api(failing_offset=None):
    """Return settings for a fake API.

    Each account has one campaign and three pages of ads, and each entity has one report day.
    """
    template = make_api_report_record("", "2025-03-01", dict.fromkeys(METRICS, 1))

    def transport(url, headers, form):
        if form:
            return Response(200, '{"access_token": "t"}')
        account, _, stream = urlsplit(url).path.removeprefix("/v/").partition("/")
        query = dict(parse_qsl(urlsplit(url).query))
        offset = int(query.get("offset", 0))
        entity = {
            "entity_id": query.get("entity_ids"),
            "entity_type": query.get("entity_type"),
        }
        bodies = {
            "": {"id": account},
            "campaigns": {"campaigns": [{"id": f"{account} & co"}]},
            "ad_sets": {"ad_sets": []},
            "ads": {
                "ads": [{"id": f"{account}-{offset}"}, {"id": ""}],
                "next_page": (offset + 1) % 3,
            },
            "aggregate_reports": {"rows": [template | entity]},
        }
        return (
            Response(503)
            if offset == failing_offset
            else Response(200, json.dumps(bodies[stream]))
        )

    return replace(API_SETTINGS, transport=transport, connections=3)


def test_retried_fetch_task_does_not_duplicate_pages(spark, tmp_path):
    base_transport = make_fake_api().transport

    def flaky_transport(url, headers, form):
        if "offset=2" in url and TaskContext.get().attemptNumber() == 0:
            raise MemoryError("made-up loss of an executor")
        return base_transport(url, headers, form)

    write_rows(
        tmp_path / "sync_runs.parquet", "sync_runs", [run(1, ad_account_ids="a,b")]
    )
    pages_df = fetch.fetch_api_pages(
        spark, tmp_path, LiveApi(replace(API_SETTINGS, transport=flaky_transport))
    )
    assert collect_tuples(pages_df, "count(*)", "count(DISTINCT page_id)") == [(20, 20)]


def test_crashed_fetch_preserves_completed_batches(spark, tmp_path):
    class CrashingApi(LiveApi):
        waves = 0

        def fetch(self, *args):
            self.waves += 1
            if self.waves == 4:
                raise MemoryError("made-up loss of the application")
            return super().fetch(*args)

    write_rows(
        tmp_path / "sync_runs.parquet", "sync_runs", [run(1, ad_account_ids="a,b")]
    )
    with pytest.raises(MemoryError):
        fetch.fetch_api_pages(
            spark, tmp_path, CrashingApi(make_fake_api(), requests_per_wave=4), tmp_path
        )
    assert 12 < spark.read.parquet(f"{tmp_path}/landed_pages.parquet").count() < 20
    pages_df = fetch.fetch_api_pages(
        spark, tmp_path, LiveApi(make_fake_api()), tmp_path
    )
    assert collect_tuples(pages_df, "count(*)", "count(DISTINCT page_id)") == [(20, 20)]


def test_fetch_resumes_after_outage_and_pages_can_be_synced(spark, tmp_path):
    runs = [
        run(1, ad_account_ids="a, b,a"),
        run(2, start_date="junk"),
        run(3, ad_account_ids=None),
    ]
    write_rows(tmp_path / "sync_runs.parquet", "sync_runs", runs)

    fetch.fetch_api_pages(
        spark, tmp_path, LiveApi(make_fake_api(failing_offset=1)), tmp_path
    )
    broken_df = paging.broken_page_chains(spark, tmp_path)
    assert collect_tuples(broken_df, "stream_name", "account_id") == [
        ("ads", "a"),
        ("ads", "acct"),
        ("ads", "b"),
    ]
    failed_df = Warehouse(spark, tmp_path).read("failed_requests")
    assert collect_tuples(failed_df, "request_token", "http_status") == [("1", 503)] * 3

    pages_df = fetch.fetch_api_pages(
        spark, tmp_path, LiveApi(make_fake_api()), tmp_path
    )
    assert collect_tuples(
        pages_df, "count(*)", "count(DISTINCT page_id)", "count(body)"
    ) == [(29, 29, 26)]
    assert Warehouse(spark, tmp_path).read("failed_requests").isEmpty()
    # The run with an invalid date fetches entity lists but no reports.
    keys = ("run_id", "stream_name", "account_id")
    first_pages_df = pages_df.filter("parent_id IS NULL AND request_token IS NULL")
    assert collect_tuples(first_pages_df, *keys) == collect_tuples(
        requests.list_request_manifest(spark, tmp_path), *keys
    )
    assert pages_df.filter("run_id = 2 AND parent_id IS NOT NULL").isEmpty()
    assert paging.broken_page_chains(spark, tmp_path).isEmpty()
    assert paging.missing_requests(spark, tmp_path).filter("run_id = 1").isEmpty()
    # Every account also returns the ad with an empty ID, which counts as one extra ad but has no report.
    assert collect_tuples(
        sync.full_sync(spark, tmp_path).groupBy("stream_name").sum("row_count"), "*"
    ) == [
        ("ad_accounts", 3),
        ("ads", 10),
        ("ads_daily_report", 6),
        ("campaign_daily_report", 2),
        ("campaigns", 3),
    ]
