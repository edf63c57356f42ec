"""Target tables for loads: one per stream, plus a shared quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.operators.keys import PAGE_ORDER, join_on
from adreport.operators.loading import ELEMENT_KEY
from adreport.operators.pages import in_streams
from adreport.operators.reports import report_month
from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.layout import RUN_LAYOUT, Layout
from adreport.sinks.warehouse import TableChange, Warehouse, replace
from adreport.streams import STREAMS, Stream

MONTH_PARTITIONING = {"month": "trunc(start_time, 'month')"}


def get_stream_table(
    warehouse: Warehouse,
    stream: Stream,
    alias: str | None = None,
    order_by: Sequence[str] = PAGE_ORDER,
    **min_exprs: str,
) -> PartitionedTable:
    """Return a stream's deduplicated table, bucketed by entity and, for reports, partitioned by month.

    By default the latest landed record is kept for each key. Stored rows sourced from a log have no page,
    so a landed record with the same fetch time takes precedence.
    """
    ranges = MONTH_PARTITIONING if "start_time" in stream.keys else {}
    layout = Layout(
        ranges, stream.keys[:1], keys=stream.keys, order=order_by, earliest=min_exprs
    )
    return PartitionedTable(warehouse, alias or stream.name, layout)


def replace_streams(
    warehouse: Warehouse, table: str, df: DataFrame, streams: Sequence[Stream]
) -> TableChange:
    """Overwrite the given streams' rows in a shared table, such as the quarantine.

    Loading all streams also revalidates pages from unknown streams, so their rows are overwritten too.
    """
    if table not in warehouse:
        return replace(table, df)
    retained_df = warehouse.read(table).filter(~in_streams(streams)).select(*df.columns)
    if "reason" in df.columns and set(STREAMS) <= set(streams):
        retained_df = retained_df.filter("reason != 'unknown_stream'")
    return replace(table, df.union(retained_df))


def append_quarantine(warehouse: Warehouse, rejected_df: DataFrame) -> TableChange:
    """Append rejected rows, skipping those already quarantined from an earlier delivery of the page."""
    quarantine = PartitionedTable(warehouse, "quarantine", RUN_LAYOUT)
    existing_df = quarantine.related(
        rejected_df.select("run_id", *ELEMENT_KEY), ["page_id"]
    ).select(*ELEMENT_KEY)
    return quarantine.merge(join_on(rejected_df, existing_df, ELEMENT_KEY, "anti"))


def compute_merge_actions(
    stored_df: DataFrame, incoming_df: DataFrame, stream: Stream
) -> DataFrame:
    """Compare each incoming key with all stored versions to get its ``action``: inserted, replaced or stale."""
    keys = list(stream.keys)
    latest_df = incoming_df.groupBy(*keys).agg(F.max("fetched_at").alias("incoming_at"))
    if stream.is_report:
        stored_df = stored_df.filter(
            F.col("month") >= incoming_df.agg(F.min(report_month())).scalar()
        )
    by_key = latest_df.join(
        stored_df.select(*keys, "fetched_at"), keys, "left"
    ).groupBy(*keys, "incoming_at")
    action_sql = "IF(stored_at IS NULL, 'inserted', IF(incoming_at < stored_at, 'stale', 'replaced'))"
    return by_key.agg(F.max("fetched_at").alias("stored_at")).selectExpr(
        *keys, f"{action_sql} AS action"
    )
