"""Streaming monitors for ingestion health, pagination completeness and report lag.

None of these queries uses a watermark, because a page can arrive days late and must still be counted.
State is stored in partitioned tables rather than in executor memory.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adreport.folders import materialize
from adreport.operators.chains import page_links, walk_chains
from adreport.operators.keys import join_on, latest_by_key, union_all
from adreport.operators.ordering import build_ordered_groups
from adreport.operators.pages import (
    case_by_stream,
    in_streams,
    extract_request_events,
    add_page_metadata,
)
from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.layout import RUN_LAYOUT, Layout
from adreport.sinks.warehouse import Warehouse
from adreport.sources.pages import spread
from adreport.streaming.runner import (
    append_changes,
    get_current_states,
    start,
    with_commit_no,
)
from adreport.streams import CHAIN_KEY, REPORT_STREAMS

_STREAM_HOUR_KEY = ["stream_name", "hour_start"]
_HOURLY_LAYOUT = Layout(
    {"month": "trunc(hour_start, 'month')"}, keys=_STREAM_HOUR_KEY, order=["commit_no"]
)
_LISTING_KEY = ["page_id", "parent_id"]


def _update_health(pages: DataFrame, warehouse: Warehouse) -> None:
    page_metrics = {
        "page_count": F.lit(1),
        "unusable_pages": F.expr("int(problem IS NOT NULL)"),
        "empty_pages": F.expr("int(element_count = 0)"),
        "record_count": F.col("record_count"),
        "body_bytes": F.octet_length("body"),
    }
    enriched_df = add_page_metadata(spread(pages)).withColumns(
        {"hour_start": F.date_trunc("hour", "fetched_at"), **page_metrics}
    )
    metrics_df = materialize(
        enriched_df.select("run_id", "page_id", *_STREAM_HOUR_KEY, *page_metrics)
    )
    ledger = PartitionedTable(warehouse, "counted_pages", RUN_LAYOUT)
    new_df = join_on(
        metrics_df.distinct(),
        ledger.related(metrics_df, ["page_id"]),
        ["page_id"],
        "anti",
    )

    health = PartitionedTable(warehouse, "landing_health", _HOURLY_LAYOUT)
    deliveries_df = metrics_df.select(*_STREAM_HOUR_KEY, F.lit(1).alias("deliveries"))
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("deliveries", *page_metrics)
    )
    hourly_df = (
        union_all(
            [new_df, deliveries_df, health.related(deliveries_df, _STREAM_HOUR_KEY)]
        )
        .groupBy(*_STREAM_HOUR_KEY)
        .agg(*sums)
    )
    warehouse.write(
        ledger.merge(new_df.select("run_id", "page_id")),
        health.merge(with_commit_no(hourly_df, warehouse)),
    )


def monitor_landing(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count deliveries, pages, failures, empty responses, records and bytes by stream and hour.

    Counted pages are tracked in a table, and each batch reads only the partitions for its own runs.
    """
    return start(pages, "landing_health", output_dir, _update_health, interval)


def landing_health(warehouse: Warehouse) -> DataFrame:
    """Read the hourly metrics written by ``monitor_landing``."""
    return warehouse.read("landing_health").drop("commit_no", "month")


def compute_chain_states(links_df: DataFrame) -> DataFrame:
    """Classify each chain as complete, looping or waiting, using the latest usable response per token."""
    usable_df = links_df.filter("is_usable")
    latest_df = latest_by_key(
        usable_df, [*CHAIN_KEY, "request_token"], ["fetched_at", "page_id"]
    )
    latest_df = latest_df.select(
        *CHAIN_KEY, "fetched_at", "request_token", "next_token", "record_count"
    )
    visited_df = walk_chains(latest_df).filter("depth IS NOT NULL")
    state_sql = """CASE WHEN last.points_back THEN 'looping'
        WHEN last IS NOT NULL AND last.next_token IS NULL THEN 'complete' ELSE 'waiting' END"""
    return (
        union_all([visited_df, links_df.select(*CHAIN_KEY)])
        .groupBy(*CHAIN_KEY)
        .agg(
            F.count("depth").alias("pages_walked"),
            F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
            F.max_by(F.struct("next_token", "points_back"), "depth").alias("last"),
        )
        .selectExpr(
            *CHAIN_KEY,
            f"{state_sql} AS state",
            "pages_walked",
            "record_count",
            "IF(last.points_back, NULL, last.next_token) AS waiting_for",
        )
    )


def _update_chains(pages: DataFrame, warehouse: Warehouse) -> None:
    log = PartitionedTable(warehouse, "chain_pages", RUN_LAYOUT)
    incoming_df = materialize(page_links(spread(pages), "record_count"))
    states_df = materialize(
        compute_chain_states(
            incoming_df.unionByName(log.related(incoming_df, CHAIN_KEY))
        )
    )
    warehouse.write(
        log.merge(incoming_df),
        append_changes(warehouse, "chain_state_changes", states_df, CHAIN_KEY),
    )


def monitor_chains(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a row to ``chain_state_changes`` whenever a paginated request advances or completes.

    Downstream loads can wait for ``complete``. Each batch traverses only the chains its pages belong to.
    """
    return start(pages, "chain_completion", output_dir, _update_chains, interval)


def chain_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest state written by ``monitor_chains`` for each pagination chain."""
    return get_current_states(warehouse.read("chain_state_changes"), CHAIN_KEY)


def match_listings(events_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Match each ``due`` event to the first response to its request within ``timeout`` (an as-of join).

    Events are sorted newest first, with responses first on ties, so a listing matches the nearest
    preceding response. A range join would pair all listings of a request with all its responses.
    """
    is_due = F.col("event") == "due"
    events_df = events_df.withColumns(
        {"age": -F.unix_micros("fetched_at"), "is_due": is_due}
    )
    ordered = build_ordered_groups(
        events_df.distinct(), CHAIN_KEY, ["age", "is_due", "page_id"]
    )
    listings_df = ordered.with_previous(
        answer=F.when(~is_due, F.col("fetched_at"))
    ).rows.filter(is_due)
    answered_at = F.when(
        F.col("answer") <= F.col("fetched_at") + timeout, F.col("answer")
    )
    parent_stream_sql = case_by_stream(
        REPORT_STREAMS, lambda report: f"'{report.parent.name}'"
    )
    return listings_df.select(
        *_LISTING_KEY,
        "run_id",
        F.expr(parent_stream_sql).alias("stream_name"),
        F.col("fetched_at").alias("listed_at"),
        answered_at.alias("answered_at"),
        answered_at.isNull().alias("timed_out"),
    )


def _update_listings(
    pages: DataFrame, warehouse: Warehouse, timeout: timedelta
) -> None:
    monitored_streams = [*REPORT_STREAMS, *(report.parent for report in REPORT_STREAMS)]
    events_df = extract_request_events(
        spread(pages.filter(in_streams(monitored_streams)))
    )
    incoming_df = materialize(
        events_df.filter(in_streams(REPORT_STREAMS)).filter("event != 'failed'")
    )
    log = PartitionedTable(warehouse, "report_events", RUN_LAYOUT)
    listings_df = materialize(
        match_listings(
            incoming_df.unionByName(log.related(incoming_df, CHAIN_KEY)), timeout
        )
    )
    warehouse.write(
        log.merge(incoming_df),
        append_changes(warehouse, "listing_changes", listings_df, _LISTING_KEY),
    )


def monitor_report_lag(
    pages: DataFrame,
    output_dir: str,
    interval: str | None = None,
    timeout: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Match listed ads and campaigns to their reports, and flag missing or late reports.

    Lag is measured by fetch time, not arrival time. A listing is marked as timed out until a
    response fetched within ``timeout`` arrives, which adds a new row to ``listing_changes``.
    """
    return start(
        pages,
        "report_lag",
        output_dir,
        partial(_update_listings, timeout=timeout),
        interval,
    )


def listing_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest state written by ``monitor_report_lag`` for each listing."""
    return get_current_states(warehouse.read("listing_changes"), _LISTING_KEY).drop(
        "run_id"
    )
