"""Streaming upserts into the six stream tables as page files arrive.

Spark's streaming deduplication keeps the first row per key, but these tables need the latest fetch
regardless of arrival order. Each micro-batch is therefore merged into the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adreport.functions.metrics import metric
from adreport.operators.keys import union_streams
from adreport.operators.loading import Load
from adreport.sinks.stream_tables import append_quarantine, get_stream_table
from adreport.sinks.warehouse import TableChange, Warehouse
from adreport.sources.pages import spread
from adreport.streaming.runner import start
from adreport.streams import ENTITY_STREAMS, REPORT_KEY, REPORT_STREAMS, Stream


def _merge_reports(pages: DataFrame, warehouse: Warehouse) -> None:
    load = Load(spread(pages), REPORT_STREAMS)
    warehouse.write(
        *(
            get_stream_table(warehouse, stream).merge(load.records(stream))
            for stream in REPORT_STREAMS
        ),
        append_quarantine(warehouse, load.quarantine()),
    )


def upsert_reports(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into both report tables, writing only the latest rows from each micro-batch."""
    return start(pages, "report_upsert", output_dir, _merge_reports, interval)


def report_figures(warehouse: Warehouse) -> DataFrame:
    """Return the main metrics and source page of every row in the two report tables."""
    metrics = [metric(name) for name in ("IMPRESSIONS", "CLICKS", "SPEND")]
    columns = (*REPORT_KEY, "page_id", "account_id", "fetched_at", *metrics)
    return union_streams(
        REPORT_STREAMS, lambda stream: warehouse.read(stream.name).select(*columns)
    )


def _upsert_with_first_seen(
    warehouse: Warehouse, stream: Stream, records: DataFrame
) -> TableChange:
    table = get_stream_table(
        warehouse, stream, first_seen="least(first_seen, fetched_at)"
    )
    return table.merge(records.selectExpr("*", "fetched_at AS first_seen"))


def _merge_entities(pages: DataFrame, warehouse: Warehouse) -> None:
    load = Load(spread(pages), ENTITY_STREAMS)
    warehouse.write(
        *(
            _upsert_with_first_seen(warehouse, stream, load.records(stream))
            for stream in ENTITY_STREAMS
        ),
        append_quarantine(warehouse, load.quarantine()),
    )


def upsert_entities(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into the four entity tables, tracking when each entity was first seen."""
    return start(pages, "entity_upsert", output_dir, _merge_entities, interval)


def entity_states(warehouse: Warehouse) -> DataFrame:
    """Return the name, status and source page of every row in the four entity tables."""
    columns = (
        "id",
        "page_id",
        "account_id",
        "fetched_at",
        "name",
        "status",
        "updated_at",
        "first_seen",
    )
    return union_streams(
        ENTITY_STREAMS, lambda stream: warehouse.read(stream.name).select(*columns)
    )
