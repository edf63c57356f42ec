"""Pagination audits that check every request has a response and was fetched through its last page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.functions.text import form_encode
from adreport.operators.chains import page_links, token_usage, walk_chains
from adreport.operators.keys import union_all
from adreport.operators.pages import NEXT_PAGE_FIELD, extract_request_events
from adreport.operators.requests import build_list_requests, token_parameter
from adreport.operators.runs import explode_run_accounts
from adreport.sinks.warehouse import save_table
from adreport.sources.tables import Tables
from adreport.streams import CHAIN_KEY


def broken_page_chains(
    spark: SparkSession, data_dir: str, token_member: str = NEXT_PAGE_FIELD
) -> DataFrame:
    """Find paginated requests whose landed pages do not form a complete chain.

    A chain is broken if it has no usable first page, a next-page token with no usable response (dangling),
    or a response for a token that none of its pages issued (unissued). Its data may be truncated.
    """
    links = page_links(Tables(spark, data_dir).pages(), token_member=token_member)
    is_first = F.col("token").isNull()
    has_response = F.col("answered_by") > 0
    is_issued = F.col("issued_by").isNotNull()
    return (
        token_usage(links)
        .groupBy(*CHAIN_KEY)
        .agg(
            F.sum("sent_by").alias("page_count"),
            F.sum("answered_by").alias("usable_pages"),
            F.bool_or(is_first & has_response).alias("has_first"),
            F.count_if(is_issued & ~has_response).alias("dangling_tokens"),
            F.count_if(has_response & ~is_issued & ~is_first).alias("unissued_tokens"),
        )
        .filter("NOT has_first OR dangling_tokens > 0 OR unissued_tokens > 0")
    )


def continuation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    token_member: str = NEXT_PAGE_FIELD,
) -> DataFrame:
    """Build a request to resume pagination from each next-page token that has no usable response."""
    links = page_links(Tables(spark, data_dir).pages(), token_member=token_member)
    dangling_tokens = token_usage(links).filter(
        "issued_by IS NOT NULL AND answered_by = 0"
    )
    manifest = dangling_tokens.select(
        *CHAIN_KEY,
        "token",
        F.col("issued_by").alias("after_page_id"),
        F.concat(token_parameter(), F.lit("="), form_encode("token")).alias(
            "parameter"
        ),
        F.col("sent_by").alias("failed_attempts"),
    )
    return save_table(manifest, output_dir, "continuation_requests")


def missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed run's expected requests that have no usable first page.

    A run is expected to make four list requests per account, and a report request per listed ad and campaign.
    """
    tables = Tables(spark, data_dir)
    pages = tables.pages()
    landed_runs = tables.runs().join(
        pages.select("run_id").distinct(), "run_id", "semi"
    )
    list_requests = build_list_requests(
        explode_run_accounts(landed_runs).select("run_id", "account_id")
    )
    events = union_all(
        [extract_request_events(pages), list_requests.withColumn("event", F.lit("due"))]
    )
    event = F.col("event")
    return (
        events.groupBy(*CHAIN_KEY)
        .agg(
            *(
                F.bool_or(event == name).alias(name)
                for name in ("due", "answered", "failed")
            )
        )
        .filter("due AND NOT answered")
        .selectExpr(*CHAIN_KEY, "IF(failed, 'unusable', 'not_landed') AS reason")
    )


def page_chain_walk(
    spark: SparkSession, data_dir: str, token_member: str = NEXT_PAGE_FIELD
) -> DataFrame:
    """Reconstruct page order from pagination tokens, and detect unreachable pages and cycles."""
    links = page_links(Tables(spark, data_dir).pages(), token_member=token_member)
    usable_links = links.filter("is_usable").drop("is_usable")
    return walk_chains(usable_links).select(
        "page_id", "run_id", "stream_name", "depth", "points_back"
    )
