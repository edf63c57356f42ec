"""Jobs that fetch and land the API pages for configured sync runs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adreport.declarations import read_declarations
from adreport.folders import Folder, materialize, scratch_scope
from adreport.operators.catalog import Catalog
from adreport.operators.chains import page_links, token_usage
from adreport.operators.keys import join_on, latest_by_key, union_all
from adreport.operators.pages import in_streams, extract_request_events
from adreport.operators.requests import (
    build_endpoint_url,
    build_list_requests,
    build_report_requests,
)
from adreport.operators.runs import explode_run_accounts, get_run_windows
from adreport.plans.settings import SyncSettings
from adreport.plans.sync import run_sync
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.api import FETCHED_SCHEMA, PageSource
from adreport.sources.pages import read_pages
from adreport.sources.recording import RecordedApi
from adreport.sources.tables import Tables
from adreport.streams import CHAIN_KEY, STREAMS, Stream

AD_SET_REPORT_PATH = Path(__file__).parent / "config" / "ad_set_report.json"


def _find_pending_requests(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per request and page token with no valid page yet. A null token is the first page."""
    tokens = materialize(token_usage(links))
    started_chains = tokens.filter("token IS NULL AND answered_by > 0").select(
        *CHAIN_KEY
    )
    pending_tokens = tokens.filter("issued_by IS NOT NULL AND answered_by = 0")
    resumed_requests = join_on(
        requests, pending_tokens.select(*CHAIN_KEY, "token"), CHAIN_KEY
    )
    return union_all(
        [join_on(requests, started_chains, CHAIN_KEY, "anti"), resumed_requests]
    )


def _split_into_batches(
    requests: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    requests = materialize(requests)
    num_batches = math.ceil(requests.count() / batch_size) if batch_size else 1
    if num_batches <= 1:
        yield requests
        return
    batched = requests.withColumn(
        "wave", F.pmod(F.xxhash64(*CHAIN_KEY), F.lit(num_batches))
    )
    batched = materialize(batched.orderBy("wave"))
    yield from (
        batched.filter(F.col("wave") == batch_id).drop("wave")
        for batch_id in range(num_batches)
    )


def _fetch_and_write_pages(
    requests: DataFrame, streams: Sequence[Stream], api: PageSource, pages_dir: str
) -> None:
    landed_pages = read_pages(requests.sparkSession, pages_dir, "parquet")
    last_page_id, existing_page_count = landed_pages.agg(
        F.max("page_id"), F.count_if(in_streams(streams))
    ).first()
    if existing_page_count:
        existing_pages = join_on(
            landed_pages.filter(in_streams(streams)),
            requests.select("run_id").distinct(),
            ["run_id"],
            "semi",
        )
        requests = _find_pending_requests(
            requests,
            page_links(existing_pages, token_member=api.token_member, streams=streams),
        )
    else:
        requests = requests.withColumn("token", F.lit(None).cast("string"))
    next_page_id = max(last_page_id or 0, 0) + 1
    for batch in _split_into_batches(
        requests.withColumnRenamed("token", "request_token"), api.requests_per_wave
    ):
        observation = Observation()
        pages = api.fetch(batch, streams, next_page_id).observe(
            observation, F.max("page_id").alias("last")
        )
        pages.write.mode("append").parquet(pages_dir)
        next_page_id = max(next_page_id, (observation.get["last"] or 0) + 1)


def _build_report_urls(
    parents: DataFrame, runs: DataFrame, report: Stream, base_url: str
) -> DataFrame:
    requests = build_report_requests(
        parents.filter(in_streams([report])),
        get_run_windows(runs),
        report.entity_type,
        parameter_hook=lambda default_params: {
            **default_params,
            **dict(report.parameters),
        },
    )
    requests = requests.withColumns(
        {"stream_name": F.lit(report.name), "parent_id": F.col("entity_id")}
    )
    return requests.select(
        *CHAIN_KEY,
        F.concat_ws("?", build_endpoint_url(base_url, [report]), "query_string").alias(
            "url"
        ),
    )


@scratch_scope()
def fetch_runs(
    runs: DataFrame,
    api: PageSource,
    pages_dir: str,
    streams: Sequence[Stream] = STREAMS,
) -> None:
    """Send the API requests for all runs and append the pages to ``pages_dir``.

    Entity lists are fetched first, because each listed ad and campaign needs a report request if its run
    has valid dates. Report requests are distributed across all connections to avoid skew from large
    accounts. Requests are sent in batches, each written before the next starts. A rerun fetches only
    missing pages and resumes interrupted pagination from the last valid page.
    """
    spark = runs.sparkSession
    Folder(spark, pages_dir).create()
    entity_streams = [stream for stream in streams if not stream.is_report]
    accounts = explode_run_accounts(runs).selectExpr(
        "run_id", "account_id", "string(NULL) AS parent_id"
    )
    _fetch_and_write_pages(
        build_list_requests(accounts, api.base_url, entity_streams),
        entity_streams,
        api,
        pages_dir,
    )

    if report_streams := [stream for stream in streams if stream.is_report]:
        list_pages = read_pages(spark, pages_dir, "parquet").filter(
            in_streams([report.parent for report in report_streams])
        )
        request_keys = (
            extract_request_events(list_pages, streams)
            .filter("event = 'due'")
            .select(*CHAIN_KEY)
            .distinct()
        )
        parents = materialize(request_keys.withColumnRenamed("parent_id", "id"))
        requests = union_all(
            _build_report_urls(parents, runs, report, api.base_url)
            for report in report_streams
        )
        _fetch_and_write_pages(requests, report_streams, api, pages_dir)


def failed_requests(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Return requests with no successful attempt and their latest ``http_status`` (0 means no response)."""
    request_key = [*CHAIN_KEY, "request_token"]
    attempts = (
        spark.read.schema(FETCHED_SCHEMA).parquet(pages_dir).drop("body", "page_no")
    )
    attempts = attempts.selectExpr(
        "*", "coalesce(http_status = 200, true) AS succeeded"
    )
    outcomes = latest_by_key(
        attempts, request_key, ["succeeded", "fetched_at", "page_id"]
    )
    return outcomes.filter("NOT succeeded").select(
        *request_key, "fetched_at", "http_status"
    )


def _fetch_into_warehouse(
    warehouse: Warehouse,
    tables: Tables,
    api: PageSource | None,
    streams: Sequence[Stream],
) -> str:
    pages_dir = f"{warehouse.root.path}/landed_pages.parquet"
    fetch_runs(
        tables.runs(),
        api or RecordedApi(tables.responses(), tables.runs()),
        pages_dir,
        streams,
    )
    warehouse.commit(
        replace("failed_requests", failed_requests(tables.spark, pages_dir))
    )
    return pages_dir


def fetch_api_pages(
    spark: SparkSession,
    data_dir: str,
    api: PageSource | None = None,
    output_dir: str | None = None,
    streams: Sequence[Stream] = STREAMS,
) -> DataFrame:
    """Fetch every run's pages into ``landed_pages.parquet`` under ``output_dir``, and return them.

    Without an API to call, the recorded ``api_responses`` of the data folder answer. A request that fails
    for good lands without a body, and is listed in the table ``failed_requests``.
    """
    pages_dir = _fetch_into_warehouse(
        Warehouse(spark, output_dir), Tables(spark, data_dir), api, streams
    )
    return read_pages(spark, pages_dir, "parquet")


def sync_declared_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    streams_file: str | Path = AD_SET_REPORT_PATH,
) -> DataFrame:
    """Sync the last stream declared in ``streams_file`` from recorded responses and return its table."""
    known_streams = read_declarations(streams_file)
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream = known_streams[-1]
    catalog = Catalog.of(stream, known=known_streams)
    pages_dir = _fetch_into_warehouse(warehouse, tables, None, catalog.streams_to_read)
    settings = SyncSettings(tables.runs(), catalog, page_format="parquet")
    table = run_sync(spark, pages_dir, warehouse.root.path, settings).read(stream.name)
    attribute_cols = [
        name for name in stream.fields if name not in (*stream.keys, "entity_type")
    ]
    return table.select(
        *stream.keys, "run_id", "account_id", "fetched_at", *attribute_cols
    )
